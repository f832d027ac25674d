SELECT * FROM {{history}}
WHERE doctype = ARG
QUALIFY row_number() OVER (PARTITION BY url_id ORDER BY created DESC NULLS FIRST, id DESC) = 1
