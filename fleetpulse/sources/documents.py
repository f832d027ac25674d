"""Typed tables extracted from the tenants' mixed JSON collections, `docs` and `users_meta`.

JSON parsing dominates the cost of every tenant report, so each document kind declares a minimal
schema and a marker substring that filters out most other documents before parsing.
"""

import math
import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import scalars
from fleetpulse.functions.dates import to_utc
from fleetpulse.functions.json import (
    may_contain,
    may_contain_at_least,
    parse_json,
    with_json,
)
from fleetpulse.sources.scratch import Scratch


@dataclass(frozen=True)
class DocumentKind:
    """Matching rules and output columns for one kind of document in `table`.

    `marker` is a substring present in every such document, and `schema` maps each top-level field
    to read to its type. `matches` and `columns` take the parsed document. `dated_by` names the
    epoch-millisecond field used to skip old documents before parsing.
    """

    name: str
    table: str
    marker: str
    schema: Mapping[str, str]
    matches: Callable[[Column], Column]
    columns: Callable[[Column], Sequence[Column]]
    dated_by: str | None = None

    def may_match(self, raw_json: Column, since: datetime | None) -> Column:
        """Build a prefilter that rejects only documents of other kinds or dated before `since`."""
        has_marker = may_contain(raw_json, self.marker)
        if since is None or self.dated_by is None:
            return has_marker
        return has_marker & may_contain_at_least(
            raw_json, self.dated_by, math.floor(to_utc(since).timestamp()) * 1000
        )


def _task_columns(doc: Column) -> list[Column]:
    authored_at = scalars.epoch_instant(doc["authoredOn"])
    return [
        doc["_id"].alias("doc_id"),
        F.date_trunc("second", authored_at).alias("authored_at"),
        F.to_date(authored_at).alias("day"),
        doc["emission"]["title"].alias("task"),
        doc["state"].alias("state"),
        doc["user"].alias("chw"),
    ]


TASKS = DocumentKind(
    name="tasks",
    table="docs",
    marker='"task"',
    schema={
        "_id": "string",
        "type": "string",
        "authoredOn": "string",
        "user": "string",
        "state": "string",
        "emission": "struct<title: string>",
    },
    matches=lambda doc: doc["type"] == "task",
    columns=_task_columns,
    dated_by="authoredOn",
)

# Documents of any type that have errors. `error_codes` has one nullable entry per error.
FAULTY_DOCS = DocumentKind(
    name="faulty_docs",
    table="docs",
    marker='"errors"',
    schema={
        "_id": "string",
        "type": "string",
        "reported_date": "string",
        "errors": "array<struct<code: string>>",
    },
    matches=lambda doc: F.array_size(doc["errors"]) > 0,
    columns=lambda doc: [
        doc["_id"].alias("doc_id"),
        doc["type"].alias("doc_type"),
        F.to_date(scalars.epoch_instant(doc["reported_date"])).alias("day"),
        doc["errors"]["code"].alias("error_codes"),
    ],
    dated_by="reported_date",
)

# The date a submitted record was last replicated to the server.
REPLICATIONS = DocumentKind(
    name="replications",
    table="docs",
    marker='"latest_replication_date"',
    schema={"type": "string", "doc_id": "string", "latest_replication_date": "string"},
    matches=lambda doc: (doc["type"] == "info")
    & doc["latest_replication_date"].isNotNull(),
    columns=lambda doc: [
        doc["doc_id"].alias("uuid"),
        scalars.written_date(doc["latest_replication_date"]).alias("synced_on"),
    ],
)

LOGINS = DocumentKind(
    name="logins",
    table="docs",
    marker='"user-settings"',
    schema={"type": "string", "contact_id": "string", "name": "string"},
    matches=lambda doc: doc["type"] == "user-settings",
    columns=lambda doc: [
        doc["contact_id"].alias("chw_id"),
        doc["name"].alias("chw_username"),
    ],
)

PURGES = DocumentKind(
    name="purges",
    table="docs",
    marker='"purgelog:',
    schema=dict.fromkeys(
        ["_id", "date", "duration", "skipped_contacts", "error"], "string"
    ),
    matches=lambda doc: doc["_id"].startswith("purgelog:"),
    columns=lambda doc: [
        scalars.iso_instant(doc["date"]).alias("completion_date"),
        scalars.number(doc["duration"]).alias("duration_ms"),
        doc["skipped_contacts"].alias("skipped_contacts"),
        doc["error"].alias("error"),
    ],
)


def _feedback_columns(doc: Column) -> list[Column]:
    # `info.message` is usually set. The JSON is reparsed for the raw `info` only when it is null.
    raw_info = parse_json(F.col("doc"), "struct<info: string>")["info"]
    message = F.coalesce(doc["info"]["message"], raw_info)
    return [
        doc["_id"].alias("uuid"),
        doc["meta"]["user"]["name"].alias("username"),
        scalars.written_date(doc["meta"]["time"]).alias("reported"),
        doc["meta"]["source"].alias("source"),
        message.alias("message"),
    ]


FEEDBACK = DocumentKind(
    name="feedback",
    table="users_meta",
    marker='"feedback"',
    schema={
        "_id": "string",
        "type": "string",
        "meta": "struct<time: string, source: string, user: struct<name: string>>",
        "info": "struct<message: string>",
    },
    matches=lambda doc: doc["type"] == "feedback",
    columns=_feedback_columns,
)

# Telemetry uploads that report their app version as `unknown`.
UNVERSIONED_UPLOADS = DocumentKind(
    name="unversioned_uploads",
    table="users_meta",
    marker='"unknown"',
    schema={"_id": "string", "metadata": "struct<versions: struct<app: string>>"},
    matches=lambda doc: doc["metadata"]["versions"]["app"] == "unknown",
    columns=lambda doc: [doc["_id"].alias("telemetry_doc_id")],
)

RECORDS = DocumentKind(
    name="records",
    table="docs",
    marker='"data_record"',
    schema=dict.fromkeys(["_id", "type", "reported_date"], "string"),
    matches=lambda doc: doc["type"] == "data_record",
    columns=lambda doc: [
        doc["_id"].alias("record_id"),
        scalars.epoch_instant(doc["reported_date"]).alias("reported_at"),
    ],
)

# All `info` documents. Unlike `REPLICATIONS`, keeps undated ones and returns a full timestamp.
INFOS = DocumentKind(
    name="infos",
    table="docs",
    marker='"info"',
    schema=REPLICATIONS.schema,
    matches=lambda doc: doc["type"] == "info",
    columns=lambda doc: [
        doc["doc_id"].alias("record_id"),
        scalars.iso_instant(doc["latest_replication_date"]).alias("synced_at"),
    ],
)

# The document kinds that reports are built from.
KINDS = {
    kind.name: kind
    for kind in (
        TASKS,
        FAULTY_DOCS,
        REPLICATIONS,
        LOGINS,
        PURGES,
        FEEDBACK,
        UNVERSIONED_UPLOADS,
    )
}


def get_document_kinds(table: str) -> list[DocumentKind]:
    """Return the document kinds in a tenant table, or an empty list for a non-JSON table."""
    return [kind for kind in KINDS.values() if kind.table == table]


def extract(
    docs: DataFrame, kind: DocumentKind, since: datetime | None = None
) -> DataFrame:
    """Return one typed row per document of `kind`. `docs` has the columns `partner_name, doc`.

    `since` is only a pruning hint: the caller must still filter out earlier documents.
    """
    doc = F.col("parsed")
    matched_df = _parse(docs, [kind], since).filter(kind.matches(doc))
    return matched_df.select("partner_name", *kind.columns(doc))


def extract_single_pass(
    docs: DataFrame,
    kinds: Sequence[DocumentKind],
    scratch: Scratch,
    since: datetime | None = None,
) -> dict[str, DataFrame]:
    """Return the `extract` result for each of `kinds`, keyed by name, scanning `docs` once."""
    doc = F.col("parsed")
    matched_kinds = F.array(*[F.when(kind.matches(doc), kind.name) for kind in kinds])
    struct_columns = [
        F.when(F.col("kind") == kind.name, F.struct(*kind.columns(doc))).alias(
            kind.name
        )
        for kind in kinds
    ]
    tagged_df = (
        _parse(docs, kinds, since)
        .withColumn("kind", F.explode(matched_kinds))
        .dropna(subset="kind")
    )
    stored_df = scratch.store(
        tagged_df.select("partner_name", *struct_columns, "kind"), "kind"
    )
    return {
        kind.name: stored_df.filter(F.col("kind") == kind.name).select(
            "partner_name", f"{kind.name}.*"
        )
        for kind in kinds
    }


def _parse(
    docs: DataFrame, kinds: Sequence[DocumentKind], since: datetime | None
) -> DataFrame:
    field_types = {name: type_ for kind in kinds for name, type_ in kind.schema.items()}
    fields_ddl = ", ".join(f"`{name}`: {type_}" for name, type_ in field_types.items())
    raw_json = F.col("doc")
    candidates_df = docs.filter(
        reduce(operator.or_, [kind.may_match(raw_json, since) for kind in kinds])
    )
    return with_json(candidates_df, "parsed", "doc", f"struct<{fields_ddl}>")
