SELECT *, (row_number() OVER (ORDER BY count DESC NULLS FIRST, metric))::INTEGER AS position
FROM (SELECT metric, sum(count)::BIGINT AS count FROM {{replication_failure_reasons}} GROUP BY ALL)
QUALIFY position <= 10000
