coalesce(ARG::VARCHAR NOT IN ('null', 'false', '0', '0.0', '-0.0', '""'), false)
