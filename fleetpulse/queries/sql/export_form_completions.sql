SELECT partner_name, instance, form_name, load_count, complete_count
FROM {{form_completions}} JOIN {{instances}} USING (partner_name)
