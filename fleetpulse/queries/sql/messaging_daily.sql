WITH counted AS (
    SELECT *, coalesce({{integer: j->>'$.couchdb.main.doc_count'}}, 0) AS n_docs,
           j->'$.messaging.outgoing.state' AS states
    FROM {{history}} WHERE doctype = 'monitoring'
),
compared AS (
    SELECT *,
           lag(n_docs, 1, 0) OVER (PARTITION BY url_id ORDER BY created NULLS LAST, id) AS earlier
    FROM counted
)
SELECT url_id, partner_name, day AS reported,
       coalesce({{integer: states->>'due'}}, 0) AS due,
       coalesce({{integer: states->>'muted'}}, 0) AS muted,
       coalesce({{integer: states->>'failed'}}, 0) AS failed,
       coalesce({{integer: states->>'delivered'}}, 0) AS delivered,
       coalesce({{integer: states->>'scheduled'}}, 0) AS scheduled,
       coalesce({{integer: j->>'$.replication_limit.count'}}, 0) AS users_past_replication_limit,
       try(n_docs - earlier) AS delta_of_doc
FROM compared JOIN urls ON urls.id = url_id
QUALIFY row_number() OVER (
    PARTITION BY coalesce(partner_name, url), day ORDER BY created, compared.id) = 1
