"""Shared Spark helpers for corpus tables, tokenization, row packing and intermediate storage."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.session import configure, overridden
from fleetpulse.sources.scratch import Scratch

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Rows with the same key are duplicates. `version` distinguishes different texts that share an id.
DOCUMENT_KEY = ["doc_id", "version"]

# Python workers run outside the JVM's memory limit and need many times the batch size in memory.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "3m"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def configure_corpus_session(spark: SparkSession) -> SparkSession:
    """Configure the session, using small Arrow batches unless a batch size is already set."""
    spark.conf.set(_BATCH_SETTING, spark.conf.get(_BATCH_SETTING, _BATCH_SIZE))
    return configure(spark)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from `data_dir` with its declared schema."""
    return (
        configure_corpus_session(spark)
        .read.schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Split text into words without normalizing them. Null text gives an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def document_key() -> list[Column]:
    """Build the `DOCUMENT_KEY` columns from `doc_id` and `text`."""
    return [F.col("doc_id").cast("long"), F.xxhash64("text").alias("version")]


def pack_row(without: str | None = None) -> Column:
    """Pack all columns into the struct `row` to avoid name collisions with an operator's columns.

    The column `without` keeps its position but is blanked, for `unpack_rows` to repopulate.
    """
    row = F.struct("*")
    return (row.withField(without, F.lit("")) if without else row).alias("row")


def pack_with_document_key(documents: DataFrame) -> DataFrame:
    """Select `DOCUMENT_KEY` and the packed `row` for each document."""
    return documents.select(*document_key(), pack_row())


def unpack_rows(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpack `row` into columns and add `extra_columns`, overwriting any with the same name."""
    row = F.col("row")
    for name in extra_columns:
        row = row.withField(name, F.col(name))
    return df.select(row.alias("row")).select("row.*")


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample up to `limit` labelled documents by id hash and return their `text` and `label`.

    `labels` has `doc_id` and `label`. Rows with a null in either column or no matching document are
    ignored, and the maximum label is used if an id has several. The limit keeps the sampled labels
    small enough to broadcast, which avoids shuffling the texts.
    """
    matched_labels = labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    non_null_labels = matched_labels.select("doc_id", "label").dropna()
    sampled_labels = (
        non_null_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    texts = documents.select(
        "doc_id", null_to_empty(F.make_valid_utf8("text")).alias("text")
    )
    return texts.join(F.broadcast(sampled_labels), "doc_id").select("text", "label")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Scratch]:
    """Yield a scratch directory for a multi-step job.

    A step's shuffle files are cleaned up as soon as its result is materialized.
    """
    with overridden(configure_corpus_session(spark), _SHUFFLE_CLEANUP_CONF), Scratch(
        spark
    ) as scratch:
        yield scratch
