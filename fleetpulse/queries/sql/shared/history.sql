SELECT id, url_id, doctype, created, {{utc_date: created}} AS day, {{parsed: doc}} AS j
FROM snapshots
