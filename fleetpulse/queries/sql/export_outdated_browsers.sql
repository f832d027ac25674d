SELECT partner_name, instance, user_name, chrome_version, required_chrome_version
FROM {{outdated_browsers}} JOIN {{instances}} USING (partner_name)
