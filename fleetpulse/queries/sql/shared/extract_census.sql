SELECT extract_name, partner_name, day, count(*) AS n_rows, count(DISTINCT doc_id) AS n_documents
FROM (
    SELECT 'build_task_extract' AS extract_name, partner_name, day, doc_id
    FROM {{build_task_extract}}
    UNION ALL
    SELECT 'build_error_extract', partner_name, day, doc_id FROM {{build_error_extract}}
)
GROUP BY ALL
