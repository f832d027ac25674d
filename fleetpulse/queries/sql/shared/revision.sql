coalesce(try_cast(regexp_extract(ARG, '^[0-9]+') AS BIGINT), 0)
