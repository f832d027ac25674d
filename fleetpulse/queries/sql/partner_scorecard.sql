WITH figures AS (
    SELECT partner_name, docs AS n_tasks, completed FROM {{tasks_by_user}}
    UNION ALL BY NAME
    SELECT partner_name, invalid_doc_count FROM {{invalid_docs}}
    UNION ALL BY NAME
    SELECT partner_name, replication_success_count, replication_failure_count
    FROM {{replication_by_status}}
    UNION ALL BY NAME
    SELECT partner_name, chw_id AS worker FROM {{last_sync}}
    UNION ALL BY NAME
    SELECT partner_name, chw_id AS lapsed FROM {{lapsed_workers}}
    UNION ALL BY NAME
    SELECT partner_name, chrome_version FROM {{outdated_browsers}}
    UNION ALL BY NAME
    SELECT partner_name, free_storage_mb FROM {{low_disk_users}}
    UNION ALL BY NAME
    SELECT partner_name, error FROM {{purge_logs}}
)
SELECT partner_name, partner_short_name,
       coalesce(sum(n_tasks), 0)::BIGINT AS tasks,
       coalesce(sum(completed), 0)::BIGINT AS tasks_completed,
       coalesce(sum(invalid_doc_count), 0)::BIGINT AS invalid_docs,
       coalesce(sum(replication_success_count), 0)::BIGINT AS syncs_succeeded,
       coalesce(sum(replication_failure_count), 0)::BIGINT AS syncs_failed,
       count(DISTINCT worker) AS workers,
       count(DISTINCT lapsed) AS lapsed_workers,
       count(chrome_version) AS outdated_browsers,
       count(free_storage_mb) AS low_disk_users,
       count(error) AS failed_purges
FROM {{active}} LEFT JOIN figures USING (partner_name)
GROUP BY ALL
