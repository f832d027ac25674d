WITH analysed AS (
    SELECT run_id, url_id, url, access_level > 2 AS sees_users
    FROM {{scrape_status}} JOIN urls ON urls.id = url_id
    WHERE outcome = 'ok' AND access_level > 1
),
metrics AS (
    SELECT run_id, url_id, url, 'ok' AS status,
           if(sees_users, n_users, 0)::VARCHAR AS numberOfUsers,
           if(sees_users, n_roles, 0)::VARCHAR AS numberOfRoles,
           if(sees_users, n_offline_users, 0)::VARCHAR AS numberOfOfflineUser,
           is_declarative::VARCHAR AS isDeclarativeConfig,
           purging_enabled::VARCHAR AS enabledPurging,
           if(uhc_enabled, 'true', 'disabled') AS uhcEnabled,
           settings_revs::VARCHAR AS appSettingRevs,
           coalesce(form_revs, 0)::VARCHAR AS formRevs,
           coalesce(n_contact_forms::VARCHAR, 'unknown') AS numberOfContactForms,
           coalesce(n_app_forms::VARCHAR, 'unknown') AS numberOfAppForms,
           coalesce(n_dhis_data_sets::VARCHAR, 'false') AS dhisDataSourceCount,
           coalesce(n_json_forms::VARCHAR, 'false') AS countOfJsonForms,
           coalesce(n_contact_types::VARCHAR, 'n/a') AS numberOfConfigurableHierarchyContactTypes,
           coalesce(n_targets::VARCHAR, 'n/a') AS numberOfTargets,
           coalesce(n_task_schedules::VARCHAR, 'n/a') AS numberOfTaskSchedulesNonDeclarative,
           coalesce(n_replications::VARCHAR, 'n/a') AS countOfJsonReplications,
           coalesce(n_registrations::VARCHAR, 'n/a') AS countOfJsonRegistrations,
           coalesce(n_patient_reports::VARCHAR, 'n/a') AS countOfJsonPatient_reports,
           coalesce(n_schedules::VARCHAR, 'n/a') AS countOfJsonSchedules,
           coalesce(n_outbound::VARCHAR, 'n/a') AS countOfOutboundPushes
    FROM analysed
    JOIN {{user_counts}} USING (run_id, url_id)
    JOIN {{feature_flags}} USING (run_id, url_id)
    JOIN {{form_inventory}} USING (run_id, url_id)
    JOIN {{config_counts}} USING (run_id, url_id)
)
SELECT * FROM (UNPIVOT metrics ON COLUMNS(* EXCLUDE (run_id, url_id)) INTO NAME field VALUE value)
UNION ALL
SELECT run_id, url_id, 'permission.' || permission, if(sees_users, n_users, 0)::VARCHAR
FROM analysed JOIN {{permission_users}} USING (run_id, url_id)
UNION ALL
SELECT run_id, url_id, 'transitions.' || transition, if(enabled, 'true', '')
FROM analysed JOIN {{transition_flags}} USING (run_id, url_id)
