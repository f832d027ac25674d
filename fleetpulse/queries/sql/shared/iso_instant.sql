CASE WHEN ARG LIKE '0000%' THEN NULL
     WHEN regexp_full_match(ARG, '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)')
     THEN make_timestamp(epoch_us(try_cast(ARG AS TIMESTAMPTZ)))
     WHEN regexp_full_match(ARG, '\d{4}-\d\d-\d\d(T[\d:.]+)?')
     THEN try_cast(ARG AS TIMESTAMP) END
