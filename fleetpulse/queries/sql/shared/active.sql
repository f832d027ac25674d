SELECT partner_name AS partner, partner_name, partner_short_name
FROM partners
WHERE status = 'Active'
