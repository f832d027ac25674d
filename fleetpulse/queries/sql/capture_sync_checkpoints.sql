WITH readings AS (
    SELECT partner_name, {{utc_date: observed_at}} AS created, split_part(source, '/', 2) AS source,
           {{integer: split_part(seq, '-', 1)}} AS number, observed_at
    FROM progress JOIN {{active}} USING (partner)
    WHERE seq <> '0' AND source IS NOT NULL
)
SELECT partner_name, created, source, seq, false AS inserted FROM checkpoints
UNION ALL
SELECT partner_name, created, source, number, true
FROM readings ANTI JOIN checkpoints USING (partner_name, created, source)
WHERE number IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY partner_name, created, source ORDER BY observed_at, number) = 1
