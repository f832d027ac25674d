"""Convert raw documents to token IDs for training: filter, deduplicate, mix and encode.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. Its
result is materialized before the next stage starts, so losing an executor only requires
recomputing part of one stage.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import mixing, pieces, simhash, substrings, toxicity
from fleetpulse.llm.corpus import pack_row, read_table, unpack_rows
from fleetpulse.llm.queries import toxicity_model
from fleetpulse.session import build_session
from fleetpulse.sources.scratch import Scratch, materialize
from fleetpulse.sources.tables import require_folder
from fleetpulse.sources.warehouse import StoredTable


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic rows using a model trained on the labelled documents in `sf_dir`.

    All rows are kept if there are no labels. Each row is scored on its text alone, independently
    of other rows. Null or empty text is scored by the model's bias. Empty input gives empty output.
    """
    scored_df = toxicity.score_toxicity(
        docs.select("text", pack_row()), toxicity_model(spark, sf_dir)
    )
    return unpack_rows(scored_df.filter(F.col("score") < toxicity.THRESHOLD))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping one row with the lowest ID in each group.

    All texts without words, including null and empty ones, form a single group. Exact duplicate
    rows are reduced to one. Empty input gives empty output.
    """
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in earlier documents, and drop rows that lose all their words.

    Rows with nothing to remove, including those with null or empty text, are unchanged.
    Duplicate rows are trimmed identically. Empty input gives empty output.
    """
    cleaned_df = substrings.remove_duplicate_spans(
        docs.select("doc_id", "text", pack_row(without="text"))
    )
    has_removals = F.col("n_removed") > 0
    n_chars = F.when(has_removals, F.length("text")).otherwise(F.col("row.n_chars"))
    filtered_df = cleaned_df.filter(
        ~has_removals | (F.col("n_removed") < F.col("n_words"))
    )
    return unpack_rows(filtered_df.withColumn("n_chars", n_chars), "text", "n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to two times to match the source weights. Copies share the same ID.

    Null or empty text gets only the copies given to every row of its source. Duplicate rows are
    sampled together. Empty input gives empty output.
    """
    return mixing.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return `doc_id`, `lang`, `source`, `n_tokens` and `ids`.

    `ids` ends with the EOS ID, which is the only token for null or empty text. Duplicate rows are
    preserved. Empty input gives empty output.
    """
    encoded_df = pieces.encode(docs, pieces.Vocabulary())
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    return encoded_df.select("doc_id", "lang", "source", n_tokens, "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Only the final result stays materialized."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Run all stages, checkpoint each to `output_dir`, and return the results by stage name.

    Completed stages are skipped, so an interrupted job resumes where it stopped. An output
    directory is therefore tied to one corpus: use a new one if the corpus changes.
    """
    output_root = require_folder(spark, output_dir, "output")
    docs = read_table(spark, sf_dir, "documents")
    results = {}
    for name, stage in STAGES:
        table = StoredTable(spark, f"{output_root}/{name}")
        docs = (
            table.read()
            if table.exists()
            else table.replace(stage(spark, docs, sf_dir))
        )
        results[name] = docs
    return results


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print the row count after each stage."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="an existing folder, which gets one table per stage"
    )
    args = parser.parse_args(argv)
    for name, df in run_with_checkpoints(
        build_session(), args.corpus, args.output
    ).items():
        print(f"{name}\t{df.count()}")


if __name__ == "__main__":
    main()
