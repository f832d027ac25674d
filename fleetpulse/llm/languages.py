"""Language identification with word-to-n-gram backoff (Jauhiainen et al., 2016).

A word in the vocabulary of any language is scored by its log frequency in each language. An
out-of-vocabulary (OOV) word is scored by the mean log frequency of its character n-grams, backing
off to shorter n-grams until one matches. A text gets the language with the highest mean word score.

The model counts every word of every labelled text and is stored as tables. The most frequent words
are broadcast, up to a size limit, so most words are scored map-side. The rest are counted per
document and joined, and each distinct OOV word is split into n-grams only once. Tasks tokenize and
pre-aggregate whole Arrow batches, so neither texts nor individual occurrences are ever shuffled.
"""

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.algorithms.joins import join_lookup
from fleetpulse.algorithms.ordering import get_last_per_key
from fleetpulse.functions.evaluation import evaluate_once
from fleetpulse.llm.batches import (
    SLICE_BYTES,
    lengths_to_offsets,
    slice_by_size,
    split_text_batches,
)
from fleetpulse.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    null_to_empty,
    configure_corpus_session,
    workspace,
)
from fleetpulse.sources.scratch import Scratch, materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4

# Pseudocount for a feature unseen in a language, relative to the total count over all languages.
SMOOTHING_COUNT = 0.5

# Size limit for the broadcast vocabulary. Does not affect results.
BROADCAST_BYTES = 16 << 20
_BROADCAST_WORD_BYTES = 48

# A task merges its partial counts whenever it has buffered more than this many rows.
_MAX_BUFFERED_COUNTS = 1 << 20

_SPACE = ord(" ")

# Log frequencies are stored as fixed-point integers so that sums do not depend on row order.
_UNITS_PER_NAT = 10_000


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: `languages` by descending training size, and `words` and `grams` tables.

    Each `feature` in those tables has a `gains` array: per language, its log frequency minus that
    of an unseen feature.
    """

    languages: list[str]
    words: DataFrame
    grams: DataFrame


def fit_languages(labelled: DataFrame, scratch: Scratch) -> LanguageModel:
    """Fit a model on the full `text` of every row with a non-null `lang` and store it in `scratch`.

    Duplicate rows are all counted. A language is included if any of its texts contains a letter, so
    empty input yields a model with no languages. Only language names are collected to the driver.
    """
    configure_corpus_session(labelled.sparkSession)
    schema = "lang string, feature string, n bigint"
    texts = labelled.dropna(subset="lang").select("lang", _sanitize_text())
    words = scratch.store(_sum_feature_counts(texts.mapInArrow(_count_words, schema)))
    language_totals = (
        words.groupBy("lang").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "lang")
    )
    languages = [row.lang for row in language_totals.collect()]
    ngrams = scratch.store(_sum_feature_counts(words.mapInArrow(_count_ngrams, schema)))
    return LanguageModel(
        languages,
        scratch.store(
            _compute_feature_gains(words.withColumn("order", F.lit(0)), languages)
        ),
        scratch.store(
            _compute_feature_gains(
                ngrams.withColumn("order", F.length("feature")), languages
            )
        ),
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for each row, based only on its full `text`.

    `score` is the predicted language's normalized per-word likelihood, from 1 / languages to 1.
    Ties, such as for an unseen script, go to the language with the most training text. Null texts
    and texts without letters are `UNDETERMINED` with score 0, as are all texts if the model has no
    languages. Duplicate rows get the same prediction, empty input returns no rows, and other
    columns are ignored. Time is linear in text length, and a text's words are held in memory.
    """
    undetermined = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
    )
    doc_keys = documents.select(*document_key())
    if not model.languages:
        return doc_keys.select("doc_id", F.inline(F.array(undetermined)))

    with workspace(documents.sparkSession) as scratch:
        word_counts = scratch.store(
            _count_document_words(documents, model, broadcast_bytes)
        )
        frequent_totals = word_counts.filter(F.col("feature").isNull())
        rare_counts = word_counts.dropna(subset="feature").drop("gains")
        gains = _score_words(
            scratch.store(rare_counts.select("feature").distinct()), model, scratch
        )
        rare_totals = _weight_gains(
            join_lookup(rare_counts, gains, ["feature"], "left"), model
        )
        totals = (
            frequent_totals.unionByName(rare_totals)
            .groupBy(DOCUMENT_KEY)
            .agg(F.sum("n").alias("n"), _sum_gains(model))
            .filter(F.col("n") > 0)
        )
        predictions = join_lookup(
            doc_keys, _predict_languages(totals, model), DOCUMENT_KEY, "left"
        )
        filled = predictions.withColumn("verdict", F.coalesce("verdict", undetermined))
        return materialize(filled.select("doc_id", "verdict.*"))


def _sanitize_text() -> Column:
    return null_to_empty(F.make_valid_utf8("text")).alias("text")


def _to_padded_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points, with a space around each text, and the text offsets."""
    joined = " ".join(["", *texts.to_pylist(), ""])
    offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), offsets


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all lowercased words (letters and their combining marks) and their row indices."""
    code_points, offsets = _to_padded_code_points(texts)
    lowercase_map = np.full(code_points.max() + 1, _SPACE, "<u4")
    is_mark = np.zeros(len(lowercase_map), bool)
    for code in np.flatnonzero(np.bincount(code_points)).tolist():
        category = unicodedata.category(chr(code))[0]
        if category in "LM":
            lowercase_map[code], is_mark[code] = (
                ord(chr(code).lower()[0]),
                category == "M",
            )
    normalized = lowercase_map.take(code_points)
    if is_mark.any():
        base_idx = np.maximum.accumulate(
            np.where(is_mark[code_points], 0, np.arange(len(code_points)))
        )
        normalized[normalized[base_idx] == _SPACE] = _SPACE
    in_word = normalized != _SPACE
    n_words = np.diff(np.flatnonzero(in_word[1:] > in_word[:-1]).searchsorted(offsets))
    normalized_text = pa.array([normalized.tobytes().decode("utf-32-le").strip(" ")])
    words = pc.ascii_split_whitespace(normalized_text).values[: n_words.sum()]
    return words, np.repeat(np.arange(len(texts)), n_words)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def explode_words(batch: pa.RecordBatch) -> pa.Table:
        words, rows = _tokenize(batch["text"])
        return pa.table(
            {
                "lang": batch["lang"].take(rows),
                "feature": words,
                "n": np.ones_like(rows),
            }
        )

    return _combine_partial_counts(map(explode_words, split_text_batches(batches)))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert word counts to character n-gram counts, with spaces marking word boundaries."""

    def explode_ngrams(words: pa.RecordBatch, length: int) -> pa.Table:
        code_points, offsets = _to_padded_code_points(words["feature"])
        rows = np.repeat(np.arange(len(words)), np.diff(offsets))
        in_bounds = np.arange(len(rows)) + length <= offsets[rows + 1] + 1
        starts = np.flatnonzero(in_bounds if length > 1 else code_points[:-1] != _SPACE)
        ngrams = (
            code_points[starts[:, None] + np.arange(length)].view(f"<U{length}").ravel()
        )
        counts = pa.table(words.drop_columns("feature").take(rows[starts]))
        return counts.add_column(1, "feature", pa.array(ngrams, pa.string()))

    return _combine_partial_counts(
        explode_ngrams(batch[chunk], length)
        for batch in batches
        for chunk in slice_by_size(
            pc.binary_length(batch["feature"]), SLICE_BYTES // MAX_NGRAM_LENGTH
        )
        for length in range(1, MAX_NGRAM_LENGTH + 1)
    )


def _combine_partial_counts(
    partial_counts: Iterable[pa.Table],
) -> Iterator[pa.RecordBatch]:
    """Sum `n` by key in a bounded buffer. A key may be emitted more than once."""
    buffer = []
    for counts in partial_counts:
        buffer.append(_sum_counts_by_key(counts))
        if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
            buffer = [_sum_counts_by_key(pa.concat_tables(buffer))]
            if len(buffer[0]) > _MAX_BUFFERED_COUNTS // 2:
                yield from buffer.pop().to_batches()
    if buffer:
        yield from _sum_counts_by_key(pa.concat_tables(buffer)).to_batches()


def _sum_counts_by_key(counts: pa.Table) -> pa.Table:
    keys = counts.column_names[:-1]
    summed = counts.group_by(keys, use_threads=False).aggregate([("n", "sum")])
    return summed.select([*keys, "n_sum"]).rename_columns(counts.column_names)


def _sum_feature_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("lang", "feature").agg(F.sum("n").alias("n"))


def _compute_feature_gains(counts: DataFrame, languages: list[str]) -> DataFrame:
    """Compute the count `n` and `gains` per `feature`, normalizing frequencies per `order`."""
    language_totals = counts.groupBy("order", "lang").agg(F.sum("n").alias("n_own"))
    overall = language_totals.groupBy("order").agg(F.sum("n_own").alias("n_all"))
    by_order = overall.agg(
        F.map_from_entries(F.collect_list(F.struct("order", "n_all")))
    ).scalar()
    totals = language_totals.withColumn("n_all", by_order[F.col("order")])
    log_ratio = F.log(F.col("n") / F.col("n_own") * F.col("n_all") / SMOOTHING_COUNT)
    gain = F.round(log_ratio * _UNITS_PER_NAT).cast("long")
    by_language = F.map_from_entries(F.collect_list(F.struct("lang", gain)))
    features = (
        join_lookup(counts, totals, ["order", "lang"])
        .groupBy("feature")
        .agg(F.sum("n").alias("n"), by_language.alias("gains"))
    )
    names = F.lit(languages).cast("array<string>")
    return features.withColumn(
        "gains",
        F.transform(names, lambda name: F.zeroifnull(F.try_element_at("gains", name))),
    )


def _count_document_words(
    documents: DataFrame, model: LanguageModel, broadcast_bytes: int
) -> DataFrame:
    """Return each document's rare word counts `n`, plus one aggregate row for frequent words."""
    n_frequent = broadcast_bytes // (_BROADCAST_WORD_BYTES + 8 * len(model.languages))
    frequent = (
        model.words.filter(F.octet_length("feature") <= _BROADCAST_WORD_BYTES)
        .orderBy(F.desc("n"), "feature")
        .limit(n_frequent)
        .toArrow()
    )
    gains = (
        pc.list_flatten(frequent["gains"]).to_numpy().reshape(-1, len(model.languages))
    )
    broadcast = documents.sparkSession.sparkContext.broadcast(
        (frequent["feature"], gains.T.copy())
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _count_batch_words(batch, *broadcast.value).to_batches()

    schema = (
        "doc_id bigint, version bigint, feature string, n bigint, gains array<bigint>"
    )
    return documents.select(*document_key(), _sanitize_text()).mapInArrow(
        count_partition, schema
    )


def _count_batch_words(
    batch: pa.RecordBatch, frequent: pa.ChunkedArray, gains: np.ndarray
) -> pa.Table:
    words, rows = _tokenize(batch["text"])
    word_ids = pc.index_in(words, frequent).fill_null(-1).to_numpy()
    frequent_ids = word_ids[word_ids >= 0]
    rare_idx = np.flatnonzero(word_ids < 0)
    offsets = rows[word_ids >= 0].searchsorted(np.arange(len(batch) + 1))
    sums = np.column_stack(
        [
            np.diff(lengths_to_offsets(lang_gains[frequent_ids])[offsets])
            for lang_gains in gains
        ]
    )
    frequent_totals = {
        "row": np.arange(len(batch)),
        "n": np.diff(offsets),
        "gains": pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * len(gains), sums.ravel()
        ),
    }
    rare_words = pa.table(
        {
            "row": rows[rare_idx],
            "feature": words.take(rare_idx),
            "n": np.ones_like(rare_idx),
        }
    )
    counts = pa.concat_tables(
        [_sum_counts_by_key(rare_words), pa.table(frequent_totals)],
        promote_options="default",
    )
    keys = batch.select(DOCUMENT_KEY).take(counts["row"].to_numpy())
    return pa.table(
        [*keys.columns, *counts.columns[1:]], [*DOCUMENT_KEY, *counts.column_names[1:]]
    )


def _score_words(words: DataFrame, model: LanguageModel, scratch: Scratch) -> DataFrame:
    """Look up `gains` for distinct words, backing off to the longest known n-grams if OOV."""
    word_gains = scratch.store(words.join(model.words.drop("n"), "feature", "left"))
    oov_words = word_gains.filter(F.col("gains").isNull()).select(
        F.xxhash64("feature").alias("word"), "feature", F.lit(1).alias("n")
    )
    ngrams = oov_words.mapInArrow(
        _count_ngrams, "word bigint, feature string, n bigint"
    )
    by_order = (
        _weight_gains(join_lookup(ngrams, model.grams.drop("n"), ["feature"]), model)
        .groupBy("word", F.length("feature").alias("order"))
        .agg(F.sum("n").alias("n"), _sum_gains(model))
    )
    means = F.transform("gains", lambda gain: F.call_function("div", gain, F.col("n")))
    backoff = get_last_per_key(by_order, ["word"], ["order"]).select(
        "word", means.alias("guessed")
    )
    joined = word_gains.join(backoff, F.xxhash64("feature") == F.col("word"), "left")
    return scratch.store(
        joined.select("feature", F.coalesce("gains", "guessed").alias("gains"))
    )


def _weight_gains(df: DataFrame, model: LanguageModel) -> DataFrame:
    gains = [
        F.col("gains")[index] * F.col("n") for index in range(len(model.languages))
    ]
    return df.withColumn("gains", F.array(*gains))


def _sum_gains(model: LanguageModel) -> Column:
    sums = [
        F.zeroifnull(F.sum(F.col("gains")[index]))
        for index in range(len(model.languages))
    ]
    return F.array(*sums).alias("gains")


def _predict_languages(totals: DataFrame, model: LanguageModel) -> DataFrame:
    max_gain = F.col("best")
    language = F.element_at(
        F.lit(model.languages), F.array_position("gains", max_gain).cast("int")
    )
    scale = F.col("n") * _UNITS_PER_NAT
    softmax_denominator = F.aggregate(
        "gains", F.lit(0.0), lambda acc, gain: acc + F.exp((gain - max_gain) / scale)
    )
    prediction = F.struct(
        language.alias("lang_pred"), (1 / softmax_denominator).alias("score")
    )
    with_max_gain = totals.withColumn("best", evaluate_once(F.array_max("gains")))
    return with_max_gain.select(*DOCUMENT_KEY, prediction.alias("verdict"))
