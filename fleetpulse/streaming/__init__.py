"""Streaming queries that update warehouse tables as files arrive in the source folder.

No query uses a watermark: phones can sync weeks late or have clocks set years ahead, so any
watermark would drop valid rows. Each query checkpoints to the warehouse and writes
idempotently, so a restart causes no data loss or duplicates.
"""
