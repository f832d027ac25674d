WITH newest AS (
    SELECT * FROM devices JOIN {{active}} USING (partner)
    QUALIFY row_number() OVER (
        PARTITION BY partner, user_name
        ORDER BY period_start DESC NULLS FIRST, telemetry_doc_id DESC NULLS FIRST,
                 user_agent DESC NULLS FIRST) = 1
),
stricter AS (
    SELECT DISTINCT partner_name, j->>'_id' AS telemetry_doc_id, 71 AS required
    FROM {{active_users_meta}} WHERE (j->>'$.metadata.versions.app') = 'unknown'
)
SELECT partner_name, user_name,
       try_cast(regexp_extract(user_agent, 'Chrome/(\d{2,3})', 1) AS INTEGER) AS chrome_version,
       coalesce(required, 52) AS required_chrome_version
FROM newest LEFT JOIN stricter USING (partner_name, telemetry_doc_id)
WHERE chrome_version < required_chrome_version
