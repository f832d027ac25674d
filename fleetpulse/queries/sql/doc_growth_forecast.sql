WITH points AS (
    SELECT url_id, epoch_us(created) - epoch_us(TIMESTAMP '2024-01-31 12:00:00') AS micros,
           micros / 86400e6 AS x, {{integer: j->>'$.couchdb.main.doc_count'}} AS y
    FROM {{history}} WHERE doctype = 'monitoring' AND created IS NOT NULL
)
SELECT url_id, count(*) AS n_points,
       if(max(micros) - min(micros) >= 86400e6, regr_slope(y, x), NULL) AS docs_per_day,
       regr_intercept(y, x) + 30 * docs_per_day AS forecast_docs
FROM points
WHERE y IS NOT NULL
GROUP BY url_id
