"""Explicit schemas for the input tables. Schema inference is never used."""

# Tables in each partner's store. The fleet-wide tables prepend a `partner` column.
TENANT_SCHEMAS = {
    "docs": "doc string",
    "users_meta": "doc string",
    "telemetry": "period_start date, metric string, count bigint, sum double",
    "devices": (
        "telemetry_doc_id string, period_start date, user_name string, device_id string, "
        "user_agent string, storage_free string"
    ),
    "submissions": "uuid string, chw string",
    "progress": "seq string, source string, observed_at timestamp",
}

SCHEMAS = {
    "partners": "partner_name string, partner_short_name string, port int, status string",
    "urls": (
        "id bigint, url string, partner_name string, dashboard_client_id string, "
        "enabled boolean, access_level smallint"
    ),
    "responses": (
        "run_id bigint, url_id bigint, fetched_at timestamp, resource string, http_status int, "
        "content_type string, error string, body string"
    ),
    "snapshots": "id bigint, url_id bigint, doctype string, created timestamp, doc string",
    "checkpoints": "partner_name string, created date, seq bigint, source string",
    "refresh_log": (
        "view_name string, create_or_refresh string, start_date timestamp, elapsed_us bigint"
    ),
    "gateway": (
        "partner_name string, reported date, due bigint, delivered bigint, scheduled bigint, "
        "gateway_state string, last_delivered string"
    ),
    **{name: f"partner string, {columns}" for name, columns in TENANT_SCHEMAS.items()},
}
