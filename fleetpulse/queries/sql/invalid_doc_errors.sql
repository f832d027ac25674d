SELECT partner_name, partner_short_name, day, item->>'code' AS code, count(item->>'code') AS count
FROM (SELECT *, unnest({{elements: j->'errors'}}) AS item FROM {{recent_invalid_records}})
GROUP BY ALL
