SELECT message, count(*) AS n_reports, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM {{feedback_messages}}
WHERE message IS NOT NULL
GROUP BY message
QUALIFY n_reports * 100 >= n_total
