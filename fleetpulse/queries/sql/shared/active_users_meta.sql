SELECT partner_name, {{parsed: doc}} AS j
FROM users_meta JOIN {{active}} USING (partner)
