SELECT partner_name, partner_short_name, metric, sum(count)::BIGINT AS count
FROM {{recent_telemetry}}
WHERE metric LIKE 'replication:main:%:failure:reason:%'
GROUP BY ALL
