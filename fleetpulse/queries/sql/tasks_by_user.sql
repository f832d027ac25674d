WITH counts AS (
    SELECT partner_name, partner_short_name, chw, task, count(state) AS docs,
           count(*) FILTER (state = 'Cancelled') AS cancelled,
           count(*) FILTER (state = 'Completed') AS completed
    FROM {{build_task_extract}} JOIN partners USING (partner_name)
    WHERE authored_at >= TIMESTAMP '2023-12-02'
    GROUP BY ALL
)
SELECT *, round_even(cancelled / nullif(docs, 0) * 100, 0)::INTEGER AS cancelled_perc,
       round_even(completed / nullif(docs, 0) * 100, 0)::INTEGER AS completed_perc
FROM counts
