SELECT *,
       CASE WHEN error IS NULL AND json_type({{parsed: body}}) = 'OBJECT' THEN body::JSON END AS j
FROM (SELECT DISTINCT * FROM responses WHERE resource = ARG)
