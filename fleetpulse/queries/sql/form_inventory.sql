WITH listings AS (
    SELECT run_id, url_id, {{elements: j->'rows'}} AS listed
    FROM {{answers: 'forms'}} WHERE j IS NOT NULL
),
totals AS (
    SELECT run_id, url_id,
           count(*) FILTER (starts_with(form->>'id', 'form:contact:')) AS contact,
           count(*) FILTER (NOT starts_with(form->>'id', 'form:contact:')) AS app,
           try_cast(sum({{revision: form->>'$.value.rev'}}) AS BIGINT) AS revisions
    FROM (SELECT run_id, url_id, unnest(listed) AS form FROM listings)
    WHERE json_type(form, '$.id') = 'VARCHAR' AND NOT ends_with(form->>'id', '____tombstone')
    GROUP BY ALL
)
SELECT run_id, url_id,
       if(listed IS NULL, NULL, coalesce(contact, 0)) AS n_contact_forms,
       if(listed IS NULL, NULL, coalesce(app, 0)) AS n_app_forms,
       if(listed IS NULL, NULL, if(app IS NULL, 0, revisions)) AS form_revs
FROM listings LEFT JOIN totals USING (run_id, url_id)
