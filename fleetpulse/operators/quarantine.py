"""Find tenant documents that reports skip because they lack valid JSON, an ID or a timestamp."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import scalars
from fleetpulse.functions.json import with_json

_DOCS_FIELDS = "date: string, authoredOn: string, reported_date: string"
_SCHEMAS = {
    "docs": f"struct<_id: string, type: string, {_DOCS_FIELDS}, latest_replication_date: string>",
    "users_meta": "struct<_id: string, type: string, meta: struct<time: string>>",
}


def quarantined_documents(docs: DataFrame, users_meta: DataFrame) -> DataFrame:
    """Return each distinct invalid `doc` per table and partner, with its `reason` and `n_rows`.

    `reason` is the first failed check: `no_document`, `bad_json`, `no_id`, then `no_time` and
    `bad_time` for document types that reports need a timestamp for. Valid documents are filtered
    out before the shuffle.
    """
    doc = F.col("parsed")
    invalid_df = _find_invalid_documents(
        docs, "docs", _docs_timestamp_error(doc)
    ).union(
        _find_invalid_documents(
            users_meta, "users_meta", _feedback_timestamp_error(doc)
        )
    )
    return invalid_df.groupBy(invalid_df.columns).agg(F.count("*").alias("n_rows"))


def _find_invalid_documents(
    df: DataFrame, table: str, timestamp_error: Column
) -> DataFrame:
    reason = (
        F.when(F.col("doc").isNull(), "no_document")
        .when(F.col("parsed").isNull(), "bad_json")
        .when(F.col("parsed._id").isNull(), "no_id")
        .otherwise(timestamp_error)
    )
    parsed = with_json(df, "parsed", "doc", _SCHEMAS[table])
    columns = (
        F.lit(table).alias("table_name"),
        "partner_name",
        "doc",
        reason.alias("reason"),
    )
    return parsed.select(*columns).dropna(subset="reason")


def _docs_timestamp_error(doc: Column) -> Column:
    doc_type = doc["type"]
    replicated_at = doc["latest_replication_date"]
    never_replicated = replicated_at.eqNullSafe("unknown")
    return (
        F.when(
            doc["_id"].startswith("purgelog:"),
            _timestamp_error(doc["date"], scalars.iso_instant),
        )
        .when(
            doc_type == "task",
            _timestamp_error(doc["authoredOn"], scalars.epoch_instant),
        )
        .when(
            doc_type == "data_record",
            _timestamp_error(doc["reported_date"], scalars.epoch_instant),
        )
        .when(
            (doc_type == "info") & ~never_replicated,
            _timestamp_error(replicated_at, scalars.written_date),
        )
    )


def _feedback_timestamp_error(doc: Column) -> Column:
    return F.when(
        doc["type"] == "feedback",
        _timestamp_error(doc["meta"]["time"], scalars.written_date),
    )


def _timestamp_error(timestamp: Column, parse: Callable[[Column], Column]) -> Column:
    return F.when(timestamp.isNull(), "no_time").when(
        parse(timestamp).isNull(), "bad_time"
    )
