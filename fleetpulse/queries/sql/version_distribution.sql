WITH running AS (
    SELECT {{release: j->>'$.version.app'}} AS numbers
    FROM {{latest: 'monitoring'}} JOIN urls ON urls.id = url_id
)
SELECT numbers[1]::BIGINT AS major, count(*) AS n_instances,
       count(*) FILTER (numbers = (SELECT max(numbers) FROM running)) AS n_on_latest
FROM running
GROUP BY major
