SELECT url_id, partner_name, created AS last_monitored,
       CASE WHEN regexp_matches(j->>'$.version.app', '^\d*\.\d*\.')
            THEN replace(j->>'$.version.app', '.', ',') END AS core_version
FROM {{latest: 'monitoring'}} JOIN urls ON urls.id = url_id
