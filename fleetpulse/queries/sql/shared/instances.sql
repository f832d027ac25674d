SELECT partner_name, replace(url, 'https://', '') AS instance FROM urls
