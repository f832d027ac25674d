WITH seen AS (
    SELECT partner_name, day, last(j->>'$.version.app' ORDER BY created, id) AS app_version
    FROM {{history}}
    JOIN (SELECT partner_name, min(id) AS url_id FROM urls GROUP BY ALL) USING (url_id)
    WHERE doctype = 'monitoring' AND created IS NOT NULL AND (j->>'$.version.app') IS NOT NULL
    GROUP BY ALL
),
syncs AS (
    SELECT partner_name, period_start, metric, coalesce(count, 0) AS n
    FROM telemetry JOIN {{active}} USING (partner)
    WHERE period_start IS NOT NULL
      AND (metric LIKE 'replication:main:%:success' OR metric LIKE 'replication:main:%:failure')
)
SELECT app_version, count(DISTINCT syncs.partner_name) AS n_partners,
       sum(if(ends_with(metric, ':success'), n, 0))::BIGINT AS successes,
       sum(if(ends_with(metric, ':failure'), n, 0))::BIGINT AS failures,
       failures / nullif(successes + failures, 0) AS failure_rate
FROM syncs
ASOF LEFT JOIN seen ON seen.partner_name = syncs.partner_name AND period_start >= day
GROUP BY app_version
