SELECT partner_name, partner_short_name, day, task,
       count(*) FILTER (state = 'Ready') AS ready,
       count(*) FILTER (state = 'Draft') AS draft,
       count(*) FILTER (state = 'Cancelled') AS cancelled,
       count(*) FILTER (state = 'Completed') AS completed,
       count(*) FILTER (state = 'Failed') AS failed
FROM {{build_task_extract}} JOIN partners USING (partner_name)
WHERE authored_at >= TIMESTAMP '2023-12-02'
GROUP BY ALL
