CASE WHEN regexp_matches(ARG, '^\d{4}-\d\d-\d\d') AND ARG NOT LIKE '0000%'
     THEN try_cast(left(ARG, 10) AS DATE) END
