"""Generate a deliberately corrupted copy of a sample fleet. All corruption is synthetic."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import TABLES, append_to_table

EDGE_CASE_VALUES = [
    None,
    True,
    False,
    0,
    -7,
    12.0,
    2.5,
    2**63 - 1,
    -(2**63),
    2**63,
    "",
    " 12",
    "12\n",
    "+12",
    "007",
    "१२",
    "true",
    "unknown",
    "task",
    'a\\b "c"\nd',
    "\U0001f4f1",
    "～",
    "2024-02-30T00:00:00Z",
    "0000-01-01T00:00:00Z",
    "2025-03-31T18:00:00+05:45",
    "2024-01-15",
    "03.012.0",
    "..",
    '{"message": "inner", "code": "inner", "title": "inner"}',
    "[1, 2]",
    [],
    [None, 3, "x", [], {"code": 5}],
    {},
    {"other": 1},
]

_JSON_COLUMNS = {
    "docs": "doc",
    "users_meta": "doc",
    "snapshots": "doc",
    "responses": "body",
}
_NULLABLE_COLUMNS = {
    "snapshots": ["created"],
    "responses": ["http_status", "content_type"],
    "submissions": ["uuid", "chw"],
    "devices": [
        "telemetry_doc_id",
        "period_start",
        "user_name",
        "device_id",
        "user_agent",
    ],
    "telemetry": ["period_start", "metric", "count", "sum"],
    "progress": ["seq", "source"],
}
_UNIQUE_KEY_TABLES = ("partners", "urls", "snapshots", "checkpoints")


def write_corrupted_fleet(source_dir: Path, target_dir: Path, seed: int = 7) -> None:
    """Copy each table into three shuffled files, injecting bad values, nulls and duplicate rows."""
    for table_name in TABLES:
        table = pq.read_table(source_dir / f"{table_name}.parquet")
        rows = [
            copy
            for row in table.to_pylist()
            for copy in _corrupt_row(table_name, row, seed)
        ]
        random.Random(seed).shuffle(rows)
        for part in range(3):
            append_to_table(
                target_dir,
                table_name,
                pa.Table.from_pylist(rows[part::3], table.schema),
            )


def _corrupt_row(table_name: str, row: dict, seed: int) -> list[dict]:
    # Seed by row content so that duplicates are corrupted identically and remain duplicates.
    rng = random.Random(f"{seed}{row}")
    if table_name in ("partners", "urls"):
        return [row] if rng.random() > 0.05 else []
    for column in _NULLABLE_COLUMNS.get(table_name, []):
        if rng.random() < 0.02:
            row[column] = None
    if table_name == "telemetry" and rng.random() < 0.02:
        row["sum"] = rng.choice([float("nan"), float("inf"), -1.5])
    if row.get(_JSON_COLUMNS.get(table_name)):
        row[_JSON_COLUMNS[table_name]] = _corrupt_json(
            row[_JSON_COLUMNS[table_name]], rng
        )
    should_duplicate = table_name not in _UNIQUE_KEY_TABLES and rng.random() < 0.05
    return [row] * (3 if should_duplicate else 1)


def _corrupt_json(text: str, rng: random.Random) -> str:
    def mutate(value):
        if rng.random() < 0.04:
            return rng.choice(EDGE_CASE_VALUES)
        if isinstance(value, dict):
            return {
                key: mutate(item) for key, item in value.items() if rng.random() > 0.01
            }
        return [mutate(item) for item in value] if isinstance(value, list) else value

    try:
        value = mutate(json.loads(text))
    except ValueError:
        return text
    text = json.dumps(
        value, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.3
    )
    if rng.random() < 0.05:
        text = text.replace('"task"', '"t\\u0061sk"').replace(
            '"errors"', '"\\u0065rrors"'
        )
    if rng.random() < 0.02:
        return rng.choice(
            [text[:-1], text + "}", text + " x", f"{text},{text}", f"[{text}"]
        )
    return f" {text}\n" if rng.random() < 0.1 else text
