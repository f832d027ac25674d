CASE WHEN regexp_full_match(ARG, '-?[0-9]+') THEN try_cast(ARG AS BIGINT) END
