SELECT partner_name, partner_short_name, split_part(metric, ':', 3) AS form_name,
       coalesce(sum(if(ends_with(metric, ':render'), count, 0)), 0)::BIGINT AS load_count,
       coalesce(sum(if(ends_with(metric, ':save'), count, 0)), 0)::BIGINT AS complete_count
FROM {{recent_telemetry}}
WHERE starts_with(metric, 'enketo:') AND contains(metric, ':add:')
GROUP BY ALL
