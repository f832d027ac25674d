SELECT url_id, url, partner_name, created AS analysed_at
FROM {{latest: 'analysis'}} JOIN urls ON urls.id = url_id
WHERE (j->>'isDeclarativeConfig') = 'true'
