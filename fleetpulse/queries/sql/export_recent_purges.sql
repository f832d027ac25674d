SELECT partner_name, instance, completion_date,
       round(epoch(age(TIMESTAMP '2024-01-31', completion_date)) / 86400)::INTEGER AS days,
       duration_minutes, skipped_contacts, error
FROM {{purge_logs}} JOIN {{instances}} USING (partner_name)
QUALIFY row_number() OVER (
    PARTITION BY partner_name
    ORDER BY completion_date DESC, instance, duration_minutes NULLS LAST,
             skipped_contacts NULLS LAST, error NULLS LAST) <= 5
