WITH events AS (
    SELECT *, coalesce(count, 0) AS n FROM {{recent_telemetry}}
    WHERE starts_with(metric, 'replication:')
)
SELECT partner_name, partner_short_name, period_start,
       sum(if(metric LIKE '%:main:%:success', n, 0))::BIGINT AS replication_success_count,
       sum(if(metric LIKE '%:main:%:failure', n, 0))::BIGINT AS replication_failure_count,
       sum(if(metric LIKE '%:main:%:denied', n, 0))::BIGINT AS replication_denied_count,
       sum(if(metric LIKE '%:failure:reason:error', n, 0))::BIGINT AS replication_error_count
FROM events
GROUP BY ALL
