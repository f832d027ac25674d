WITH RECURSIVE uses AS (
    SELECT DISTINCT partner_name, user_name, device_id
    FROM devices JOIN {{active}} USING (partner)
    WHERE user_name IS NOT NULL
),
reaches(partner_name, user_name, other) AS (
    SELECT partner_name, user_name, user_name FROM uses
    UNION
    SELECT r.partner_name, r.user_name, b.user_name
    FROM reaches r
    JOIN uses a ON a.partner_name = r.partner_name AND a.user_name = r.other
    JOIN uses b ON b.partner_name = r.partner_name AND b.device_id = a.device_id
)
SELECT r.partner_name, r.user_name, min(other) AS group_id,
       count(DISTINCT other) AS n_users, count(DISTINCT device_id) AS n_devices
FROM reaches r JOIN uses ON uses.partner_name = r.partner_name AND uses.user_name = r.other
GROUP BY ALL
