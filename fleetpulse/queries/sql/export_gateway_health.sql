SELECT partner_name, instance, gateway.reported::VARCHAR AS reported, due, delivered, scheduled,
       gateway_state, last_delivered
FROM gateway JOIN {{instances}} USING (partner_name)
WHERE gateway.reported >= DATE '2023-11-03'
