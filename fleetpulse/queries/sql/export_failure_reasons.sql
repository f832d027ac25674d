SELECT partner_name, instance, metric AS failure_type, sum(count)::BIGINT AS count
FROM {{replication_failure_reasons}} JOIN {{instances}} USING (partner_name)
GROUP BY ALL
