SELECT run_id, url_id,
       len({{elements: config->'contact_types'}}) AS n_contact_types,
       len({{elements: config->'dhis_data_sets'}}) AS n_dhis_data_sets,
       len({{entries: config->'forms'}}) AS n_json_forms,
       nullif(len({{elements: config->'$.tasks.targets.items'}}), 0) AS n_targets,
       nullif(len({{elements: config->'$.tasks.schedules'}}), 0) AS n_task_schedules,
       nullif(len({{elements: config->'replications'}}), 0) AS n_replications,
       nullif(len({{elements: config->'registrations'}}), 0) AS n_registrations,
       nullif(len({{elements: config->'patient_reports'}}), 0) AS n_patient_reports,
       nullif(len({{elements: config->'schedules'}}), 0) AS n_schedules,
       nullif(len({{entries: config->'outbound'}}), 0) AS n_outbound,
       {{revision: j->>'_rev'}} AS settings_revs
FROM {{settings_documents}}
WHERE config IS NOT NULL
