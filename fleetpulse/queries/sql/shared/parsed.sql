CASE WHEN json_valid(ARG) THEN ARG::JSON END
