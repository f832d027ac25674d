SELECT DISTINCT partner_name, instance, user_name, free_storage_mb
FROM {{low_disk_users}} JOIN {{instances}} USING (partner_name)
