SELECT partner_name, instance, max(users_past_replication_limit) AS user_count
FROM {{replication_limit}} JOIN {{instances}} USING (partner_name)
GROUP BY ALL
