SELECT partner_name, user_name, {{integer: storage_free}} // 1000000 AS free_storage_mb
FROM devices JOIN {{active}} USING (partner)
WHERE free_storage_mb <= 250
QUALIFY row_number() OVER (
    PARTITION BY partner_name, user_name
    ORDER BY period_start DESC NULLS FIRST, telemetry_doc_id DESC NULLS FIRST, free_storage_mb) = 1
