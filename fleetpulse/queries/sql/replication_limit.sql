SELECT s.id AS snapshot_id, created, partner_name,
       coalesce({{integer: j->>'$.replication_limit.count'}}, 0) AS users_past_replication_limit
FROM {{history}} s LEFT JOIN urls ON urls.id = url_id
