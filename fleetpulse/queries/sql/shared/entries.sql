CASE WHEN json_type(ARG) = 'OBJECT'
     THEN list_zip(json_keys(ARG), json_extract(ARG, '$.*'))::STRUCT(name VARCHAR, item JSON)[] END
