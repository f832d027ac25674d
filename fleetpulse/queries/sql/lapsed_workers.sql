SELECT * FROM {{last_sync}} WHERE last_sync BETWEEN DATE '2023-12-03' AND DATE '2024-01-01'
