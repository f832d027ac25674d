WITH labelled AS (
    SELECT id AS url_id, partner_name AS owner, replace(url, 'https://', '') AS instance FROM urls
), worker_sync AS (
    SELECT partner_name, instance, count(DISTINCT chw_id)::DOUBLE AS workers,
           avg(days_since_last_sync) AS mean_days
    FROM {{last_sync}} JOIN (SELECT DISTINCT owner, instance FROM labelled) ON owner = partner_name
    GROUP BY ALL
), fleet_tasks AS (
    SELECT day, sum(completed)::DOUBLE AS completed, sum(failed)::DOUBLE AS failed
    FROM {{tasks_by_state}} GROUP BY day
)
SELECT 'sentinel_backlog' AS metric, partner_name, instance,
       'reported="' || reported || '"' AS labels, max(sentinel_backlog)::DOUBLE AS value
FROM {{sentinel_backlog}} JOIN labelled USING (url_id)
WHERE reported >= DATE '2023-11-03'
GROUP BY ALL
UNION ALL
SELECT 'worker_sync_' || gauge, partner_name, instance, '', value
FROM worker_sync UNPIVOT INCLUDE NULLS (value FOR gauge IN (workers, mean_days))
UNION ALL
SELECT 'fleet_tasks_' || gauge, NULL, NULL, 'day="' || day || '"', value
FROM fleet_tasks UNPIVOT INCLUDE NULLS (value FOR gauge IN (completed, failed))
