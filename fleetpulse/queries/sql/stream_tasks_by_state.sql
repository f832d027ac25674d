SELECT * EXCLUDE (partner_short_name) FROM {{tasks_by_state}}
