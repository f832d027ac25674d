"""Entry points that run each operator on a directory of corpus tables with production settings.

Large outputs such as texts and token ids are reported as SHA-256 digests, so that two runs can be
compared cheaply. The classifiers hold out one fold of the labels for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import (
    languages,
    mixing,
    pieces,
    quality_classifier,
    quality_rules,
    simhash,
    substrings,
    toxicity,
    urls,
)
from fleetpulse.llm.corpus import read_table, words, workspace
from fleetpulse.sources.scratch import materialize

# (number of folds, index of the fold held out from training)
QUALITY_HOLDOUT = (5, 0)
TOXICITY_HOLDOUT = (4, 2)
LANGUAGE_HOLDOUT = (5, 0)

URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

# DuckDB reference implementation of `substring_dedup` for tests. It checks every word window.
SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, count(*) OVER ahead AS width, string_agg(word, ' ') OVER ahead AS wording
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, width = 13 AND min(doc_id) OVER (PARTITION BY wording) < doc_id AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS cut
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (cut) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT cut), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans seen in earlier documents and return word counts and a digest of the rest."""
    deduped_df = substrings.remove_duplicate_spans(_read_texts(spark, data_dir))
    kept_digest = _sha256(F.array_join(words("text"), " "))
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", kept_digest.alias("kept_sha256")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups_df = simhash.near_duplicate_groups(_read_texts(spark, data_dir))
    hex_fingerprint = F.format_string("%016x", "fingerprint").alias("fingerprint")
    return groups_df.select("doc_id", hex_fingerprint, "component_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained using only positive labels."""
    texts_df = _read_texts(spark, data_dir)
    labels_df = read_table(spark, data_dir, "labels")
    positive_labels_df = labels_df.filter(
        (F.col("quality") == 1) & ~in_fold(*QUALITY_HOLDOUT)
    )
    with workspace(spark) as scratch:
        lexicon = quality_classifier.fit_lexicon(texts_df, positive_labels_df)
        features_df = scratch.store(
            quality_classifier.with_features(texts_df, lexicon).drop("text")
        )
        positives_df = features_df.join(positive_labels_df, "doc_id", "left_semi")
        model = quality_classifier.fit_quality(features_df, positives_df)
        scored_df = materialize(
            quality_classifier.score_quality(features_df, model).drop("features")
        )
    return _select_predictions(scored_df, QUALITY_HOLDOUT, quality_classifier.THRESHOLD)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = pieces.Vocabulary()
    decoded_df = pieces.decode(
        pieces.encode(_read_texts(spark, data_dir), vocabulary), vocabulary
    )
    return decoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _sha256("decoded").alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules."""
    return quality_rules.evaluate_quality(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's source target and the number of words it contributes to the mix."""
    sized_df = mixing.with_size(read_table(spark, data_dir, "documents"))
    n_sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    with workspace(spark) as scratch:
        allocated_df = mixing.allocate_copies(
            scratch.store(sized_df.select("doc_id", "source", "size"))
        )
        return materialize(
            allocated_df.select(
                "doc_id",
                "size",
                "source_size",
                "target",
                n_sampled_words,
                "copies",
                "source",
            )
        )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's URL components, the matching rule and whether the URL is allowed."""
    return urls.classify_urls(
        read_table(spark, data_dir, "pages"), urls.create_rule_table(spark, URL_RULES)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it is rejected."""
    scored_df = toxicity.score_toxicity(
        _read_texts(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return _select_predictions(scored_df, TOXICITY_HOLDOUT, toxicity.THRESHOLD)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and confidence score."""
    train_df = read_table(spark, data_dir, "documents").filter(
        ~in_fold(*LANGUAGE_HOLDOUT)
    )
    with workspace(spark) as scratch:
        model = languages.fit_languages(train_df, scratch)
        predictions_df = languages.identify_languages(
            _read_texts(spark, data_dir), model
        )
    is_held_out = in_fold(*LANGUAGE_HOLDOUT).alias("held_out")
    return predictions_df.select("doc_id", is_held_out, "lang_pred", "score")


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents in `data_dir`, excluding the held-out fold."""
    train_df = read_table(spark, data_dir, "labels").filter(~in_fold(*TOXICITY_HOLDOUT))
    return toxicity.fit_toxicity(
        _read_texts(spark, data_dir), train_df.withColumnRenamed("toxic", "label")
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether `doc_id` is in `fold`. Any tool with CRC-32 can reproduce the split."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _select_predictions(
    scored_df: DataFrame, holdout: tuple[int, int], threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", in_fold(*holdout).alias("held_out"), "score", predicted
    )


def _sha256(text: Column | str) -> Column:
    return F.sha2(text, 256)
