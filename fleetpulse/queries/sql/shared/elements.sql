CASE WHEN json_type(ARG) = 'ARRAY' THEN json_extract(ARG, '$[*]') END
