"""Entry points that run each analysis or job on a directory of tables: `query(spark, data_dir)`.

Queries that write output use a new warehouse under the session's shared directory. To work
with a persistent warehouse, use `fleetpulse.plans` and `fleetpulse.streaming`.
"""
