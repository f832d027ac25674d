SELECT view_name, first(start_date ORDER BY start_date DESC NULLS FIRST) AS last_refresh,
       (DATE '2024-01-31' - {{utc_date: last_refresh}})::INTEGER AS days_since_refresh
FROM refresh_log
WHERE starts_with(view_name, 'fleet_report') AND length(view_name) > length('fleet_report')
GROUP BY view_name
