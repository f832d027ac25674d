"""Pure-Python reference implementations for results that SQL alone cannot express."""

import json
from collections import defaultdict
from datetime import datetime

from fleetpulse.operators import exports
from fleetpulse.operators.gauges import GAUGE, LABEL
from fleetpulse.queries.statements import statement, load_sql_statements
from tests.support import sort_rows, collect_sorted_rows, run_sql


def canonicalize_json(text: str) -> str:
    """Return JSON text with normalized key order, whitespace and number formatting."""
    return json.dumps(json.loads(text, parse_float=_normalize_number), sort_keys=True)


def _normalize_number(text: str):
    return int(float(text)) if float(text).is_integer() else float(text)


def brute_force_redaction(text: str) -> tuple[str, int | None, str]:
    doc = json.loads(text)
    removed_paths = []
    key_counts = []
    for wrapper in ("app_settings", "settings"):
        for path in ("contact_summary", "purge.fn", "tasks.rules"):
            *parents, key = f"{wrapper}.{path}".split(".")
            node = doc
            for parent in parents:
                node = node[parent] if isinstance(node.get(parent), dict) else {}
            if key in node:
                del node[key]
                removed_paths.append(f"{wrapper}.{path}")
        if isinstance(doc.get(wrapper), dict):
            key_counts.append(len(doc[wrapper]))
    return (
        ",".join(removed_paths),
        next(iter(key_counts), None),
        canonicalize_json(json.dumps(doc)),
    )


def expected_snapshots(source_dir) -> list[tuple]:
    """Return expected `(run_id, url_id, doctype, created, doc)` rows, with analysis values as strings."""

    def query_by_scrape(sql):
        return {
            row[:2]: row[2:] for row in collect_sorted_rows(run_sql(source_dir, sql))
        }

    def query_valid_responses(resource, value_expr):
        return query_by_scrape(
            f"""SELECT run_id, url_id, {value_expr} FROM ({statement("answers", repr(resource))})
                JOIN ({statement("validate_responses")}) USING (run_id, url_id, resource)
                WHERE verdict = 'ok' AND (resource = 'monitoring' OR n_items IS NOT NULL)"""
        )

    created = query_by_scrape(
        "SELECT run_id, url_id, max(fetched_at) FROM responses GROUP BY ALL"
    )
    bodies = {
        "monitoring": query_valid_responses("monitoring", "body"),
        "dashboard_datasource": query_valid_responses(
            "datasources", "j->'$.data.datasources'"
        ),
    }
    settings = query_by_scrape(statement("settings_documents"))
    analyses = defaultdict(dict)
    for *key, field, value in collect_sorted_rows(
        run_sql(source_dir, statement("analysis_doc"))
    ):
        analyses[tuple(key)][field] = value

    expected = []
    for key, (outcome, _, status) in query_by_scrape(
        statement("scrape_status")
    ).items():
        docs = {
            doctype: by_scrape[key][0]
            for doctype, by_scrape in bodies.items()
            if key in by_scrape
        }
        if key in analyses:
            docs["analysis"] = json.dumps(analyses[key])
            docs["settings"] = brute_force_redaction(settings[key][1])[2]
        if outcome != "ok":
            docs = {"error": json.dumps({"status": status})}
        expected += [
            (*key, name, *created[key], canonicalize_json(doc))
            for name, doc in docs.items()
        ]
    return sort_rows(expected)


def normalize_snapshots(snapshots) -> list[tuple]:
    def normalize_doc(doctype, doc):
        if doctype == "analysis":
            fields = json.loads(doc).items()
            doc = json.dumps(
                {k: v if isinstance(v, str) else json.dumps(v) for k, v in fields}
            )
        return canonicalize_json(doc)

    rows = collect_sorted_rows(
        snapshots, "run_id", "url_id", "doctype", "created", "doc"
    )
    return [(*row[:4], normalize_doc(row[2], row[4])) for row in rows]


def brute_force_samples(
    source_dir, gateway_sql: str = statement("export_gateway_health")
):
    def format_label(value) -> str:
        if isinstance(value, datetime):
            return f"{value:%Y-%m-%d %H:%M:%S}"
        escapes = str.maketrans({"\\": "\\\\", '"': '\\"', "\n": "\\n"})
        return "" if value is None else str(value).translate(escapes)

    queries = {
        name: sql
        for name, sql in load_sql_statements().items()
        if name.startswith("export_")
    }
    queries["export_gateway_health"] = gateway_sql
    assert len(queries) == len(exports.EXPORTS)
    samples = []
    for name, sql in queries.items():
        export = getattr(exports, name.removeprefix("export_").upper())
        for row in run_sql(source_dir, sql).to_pylist():
            labels = ",".join(
                f'{key}="{format_label(row[key])}"'
                for key in sorted(export.columns(LABEL))
            )
            for gauge in export.columns(GAUGE):
                value = None if row[gauge] is None else float(row[gauge])
                metric = f"{export.prefix}_{gauge}"
                samples.append(
                    (metric, row["partner_name"], row["instance"], labels, value)
                )
    return sort_rows(samples)
