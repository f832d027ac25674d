SELECT partner_name, partner_short_name, {{parsed: doc}} AS j
FROM docs JOIN {{active}} USING (partner)
