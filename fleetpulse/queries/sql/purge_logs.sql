SELECT partner_name, {{iso_instant: j->>'date'}} AS completion_date,
       CASE WHEN regexp_full_match(j->>'duration', '-?\d+(\.\d+)?([eE][+-]?\d+)?')
            THEN try_cast(round_even((j->>'duration')::DOUBLE / 1000 / 60, 0) AS BIGINT)
            END AS duration_minutes,
       j->>'skipped_contacts' AS skipped_contacts, j->>'error' AS error
FROM {{active_docs}}
WHERE starts_with(j->>'_id', 'purgelog:') AND completion_date > TIMESTAMP '2023-12-02 12:00:00'
