SELECT partner_name, instance, date::VARCHAR AS date, count_initial_replications
FROM {{initial_replications}} JOIN {{instances}} USING (partner_name)
WHERE count_initial_replications > 0
