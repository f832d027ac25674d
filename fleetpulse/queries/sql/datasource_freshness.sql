WITH listed AS (
    SELECT id, url_id, created, unnest({{elements: j}}) AS item
    FROM {{history}} WHERE doctype = 'dashboard_datasource'
),
timed AS (
    SELECT id, url_id, created,
           nullif({{integer: item->>'refresh_interval'}}, 0)::HUGEINT * 1000000 AS period,
           epoch_us(created) - epoch_us({{iso_instant: item->>'date_last_refresh'}}) AS age
    FROM listed
)
SELECT timed.id AS snapshot_id, created, partner_name,
       count(*) AS total_datasources,
       count(*) FILTER (age <= period) AS successful_refresh,
       count(*) FILTER (age > period AND age <= 5 * period) AS potential_failed_refresh,
       count(*) FILTER (age > 5 * period) AS failed_refresh,
       count(*) FILTER (age > period) // count(*) AS percent_failed_refresh,
       count(*) FILTER (age > period) / count(*) AS overdue_ratio
FROM timed LEFT JOIN urls ON urls.id = url_id
GROUP BY timed.id, created, partner_name
HAVING count(period) > 0
