WITH forms AS (
    SELECT partner_name, split_part(metric, ':', 3) AS form_name,
           list_sort(list(coalesce(sum, 0) / count)
                     FILTER (ends_with(metric, ':user_edit_time') AND count <> 0)) AS times
    FROM {{recent_telemetry}}
    WHERE starts_with(metric, 'enketo:') AND contains(metric, ':add:')
    GROUP BY ALL
)
SELECT partner_name, form_name,
       times[(len(times) + 9) // 10] AS p10_ms,
       times[(len(times) + 1) // 2] AS p50_ms,
       times[(9 * len(times) + 9) // 10] AS p90_ms
FROM forms
