SELECT * FROM telemetry JOIN {{active}} USING (partner)
WHERE period_start >= DATE '2023-12-03'
