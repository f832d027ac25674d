SELECT * EXCLUDE (inserted) FROM {{capture_sync_checkpoints}}
