CASE WHEN regexp_matches(ARG, '^\d+\.\d+\.\d+')
     THEN string_split(regexp_extract(ARG, '^\d+\.\d+\.\d+'), '.')::HUGEINT[] END
