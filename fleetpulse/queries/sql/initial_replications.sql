SELECT partner_name, DATE '2023-12-02' + step::INTEGER AS date,
       (SELECT count(device_id) FROM devices
        WHERE devices.partner = partner_name
          AND period_start = DATE '2023-12-02' + step::INTEGER) AS count_initial_replications
FROM {{active}}, range(61) AS steps(step)
