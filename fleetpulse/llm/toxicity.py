"""A toxicity classifier: FTRL-proximal logistic regression over hashed n-grams and skip-grams.

The optimiser follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
Per-coordinate learning rates let rare toxic terms be learned as fast as common words, and L1
regularisation leaves most weights at exactly zero, so the model is small enough to broadcast.

Every pass over the examples is distributed. The first counts toxic and clean examples per feature
and selects the features significantly associated with the label. The second writes the examples to
shared storage as sparse vectors of the selected features. Each update then applies one mini-batch
gradient, summed over all partitions, so the signal for a rare term is never split across separate
models and a lost executor only costs part of one update. Scoring requires no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.batches import (
    GOLDEN_GAMMA,
    SLICE_BYTES,
    lengths_to_offsets,
    mix64,
    sigmoid,
    slice_by_size,
    split_words,
    hash_words,
)
from fleetpulse.llm.corpus import sample_labelled_documents, workspace

THRESHOLD = 0.3
MAX_EXAMPLES = 50_000
SHARD_BYTES = 12 << 20

# Maximum number of model weights, which bounds the size of every collect and broadcast.
MAX_FEATURES = 1 << 18

# Critical value of the G-test (likelihood-ratio test) at the 1% significance level.
MIN_G_STATISTIC = 6.63

# Word offsets of each feature pattern: a unigram, a bigram and two skip-grams.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 2), (0, 3))

# Length of the word prefix used as a stem feature, so that inflected forms share a weight.
STEM_BYTES = 4

# Each n-gram pattern and the stems get a separate hash range, so that the many word pairs cannot
# collide with the few informative unigrams.
FAMILY_BITS = 24

_ASCII_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_OTHER_SEPARATORS = r"[^\x00-\x7f\pL\pN\pM]"
_TYPICAL_WORD_COUNT = 256

# Features are counted in blocks of 2**_BLOCK_BITS ids, using one dense array per block.
_BLOCK_BITS = 20

# Gradients are quantised to multiples of this value, so that their sum is order-independent.
_GRADIENT_UNIT = 2.0**-24

# Maximum number of tasks per update. Each task returns at most one value per feature.
_UPDATE_TASKS = 32


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. The per-coordinate learning rate is alpha / (beta + gradient norm).

    Examples are hashed into `batches` mini-batches, and each epoch runs one update per mini-batch.
    Weights fluctuate between updates, so the model averages them over the last `averaged_epochs`.
    """

    alpha: float = 30.0
    beta: float = 1.0
    l1: float = 0.7
    l2: float = 0.0
    epochs: int = 8
    batches: int = 4
    averaged_epochs: int = 2


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model holding non-zero weights and their feature ids, sorted by id."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    config: FtrlConfig = FtrlConfig(),
    max_examples: int = MAX_EXAMPLES,
    shard_bytes: int = SHARD_BYTES,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Train a model on the full text of at most `max_examples` labelled documents.

    `labels` has `doc_id` and `label` (1 for toxic, 0 for clean). Null labels are ignored,
    conflicting labels resolve to the maximum, and identical examples are deduplicated. With no
    examples, every text scores 0. The model uses at most the `max_features` most informative
    features. The result is independent of row order, partitioning and `shard_bytes`, which only
    limits how much text has its features in memory at once.
    """
    with workspace(documents.sparkSession) as scratch:
        examples = scratch.store(
            sample_labelled_documents(documents, labels, max_examples).distinct()
        )
        is_toxic = F.col("label") > 0
        n_clean, n_toxic = examples.agg(
            F.count_if(~is_toxic), F.count_if(is_toxic)
        ).first()
        if not n_clean + n_toxic:
            return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -math.inf)
        batch_id = (
            F.pmod(F.xxhash64("text"), F.lit(config.batches)).cast("int").alias("batch")
        )
        examples = examples.select("text", is_toxic.alias("toxic"), batch_id)
        feature_scores = _select_features(
            _count_features_by_block(examples, shard_bytes), n_clean, n_toxic
        )
        top_features = (
            feature_scores.orderBy(F.desc("evidence"), "feature")
            .limit(max_features)
            .toArrow()
        )
        features = np.sort(top_features["feature"].to_numpy())
        vectors = scratch.store(_vectorize_examples(examples, features), "batch")
        weights = _train_ftrl(vectors, len(features) + 1, config)
    nonzero = np.flatnonzero(weights[1:])
    return ToxicityModel(features[nonzero], weights[1:][nonzero], float(weights[0]))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace `score`, a toxicity score between 0 and 1.

    The score depends only on the full text, so duplicate rows get the same score. Null or empty
    text is scored by the bias alone, and empty input returns no rows. Each text is hashed in full,
    however long, using about 100 bytes of memory per input byte.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        (model.features, model.weights, model.bias)
    )

    @F.arrow_udf("double")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        margins = [
            _compute_margins(texts[rows], *broadcast_model.value)
            for rows in _iter_text_slices(texts)
        ]
        return pa.array(sigmoid(np.concatenate(margins)))

    return documents.withColumn("score", predict_toxicity(F.make_valid_utf8("text")))


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and id of each feature occurrence, and the word count of each text."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _OTHER_SEPARATORS, " "
    )
    words = split_words(normalized, _ASCII_SEPARATORS)
    n_words = np.diff(words.bounds)
    row = np.repeat(np.arange(len(texts)), n_words)
    hashes = hash_words(words)
    families = [
        (row, hash_words(words._replace(lengths=np.minimum(words.lengths, STEM_BYTES))))
    ]
    for pattern in NGRAM_OFFSETS:
        starts = np.flatnonzero(
            np.arange(len(row)) + pattern[-1] < words.bounds[row + 1]
        )
        ngram_hashes = hashes[starts]
        for offset in pattern[1:]:
            ngram_hashes = mix64(ngram_hashes * GOLDEN_GAMMA + hashes[starts + offset])
        families.append((row[starts], ngram_hashes))
    features = [
        (hashed >> (64 - FAMILY_BITS)).astype(np.int64) + (family << FAMILY_BITS)
        for family, (_, hashed) in enumerate(families)
    ]
    return (
        np.concatenate([rows for rows, _ in families]),
        np.concatenate(features),
        n_words,
    )


def _vectorize(
    rows: np.ndarray, features: np.ndarray, n_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build sparse (row, feature, value) arrays, weighted by the square root of term frequency.

    Length normalisation is deliberately weak, so that padding cannot hide an abusive passage.
    """
    keys, counts = np.unique(rows << 32 | features, return_counts=True)
    rows = keys >> 32
    values = np.sqrt(counts / np.sqrt(n_words[rows] * _TYPICAL_WORD_COUNT))
    return rows, keys.astype(np.int32), values.astype(np.float32)


def _vectorize_known_features(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Apply `_vectorize` to the features in `vocabulary` only, using their indices in that array."""
    rows, features, n_words = _extract_features(texts)
    indices = pc.index_in(features, pa.array(vocabulary)).fill_null(-1).to_numpy()
    return _vectorize(rows[indices >= 0], indices[indices >= 0], n_words)


def _compute_margins(
    texts: pa.Array, vocabulary: np.ndarray, weights: np.ndarray, bias: float
) -> np.ndarray:
    rows, indices, values = _vectorize_known_features(texts, vocabulary)
    return bias + np.bincount(rows, weights[indices] * values, len(texts))


def _count_features_by_block(examples: DataFrame, shard_bytes: int) -> DataFrame:
    """Count each feature's document frequency by class, per shard and feature `block`.

    A count's index is twice the feature's offset in its block, plus one for the toxic class. The
    indices are sorted, so they are delta-encoded as `gaps`, which compress much better.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in slice_by_size(pc.binary_length(batch["text"]), shard_bytes):
                yield _count_shard_features(batch[shard])

    return examples.mapInArrow(
        count_partition, "block int, gaps array<int>, counts array<int>"
    )


def _count_shard_features(shard: pa.RecordBatch) -> pa.RecordBatch:
    is_toxic = shard["toxic"].to_numpy(zero_copy_only=False)
    keys = []
    for row_slice in _iter_text_slices(shard["text"]):
        rows, features, _ = _vectorize(*_extract_features(shard["text"][row_slice]))
        keys.append(features << 1 | is_toxic[row_slice][rows])
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    blocks, indices = np.divmod(keys, 2 << _BLOCK_BITS)
    starts = np.flatnonzero(np.diff(blocks, prepend=-1))
    deltas = np.diff(indices, prepend=np.int32(0))
    deltas[starts] = indices[starts]
    offsets = np.append(starts, len(keys))
    deltas = _to_list_array(offsets, deltas)
    counts = _to_list_array(offsets, counts.astype(np.int32))
    return pa.record_batch({"block": blocks[starts], "gaps": deltas, "counts": counts})


def _select_features(block_counts: DataFrame, n_clean: int, n_toxic: int) -> DataFrame:
    """Select features whose G statistic against the labels (`evidence`) reaches `MIN_G_STATISTIC`.

    Features that occur in a single example are excluded, as they can only overfit.
    """

    def score_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(2 << _BLOCK_BITS, np.int64)
        for batch in batches:
            block_start = batch["block"][0].as_py() << _BLOCK_BITS
            for deltas, counts in zip(batch["gaps"], batch["counts"]):
                totals[deltas.values.to_numpy().cumsum()] += counts.values.to_numpy()
        candidates = np.flatnonzero(totals[::2] + totals[1::2] > 1)
        clean, toxic = totals.reshape(-1, 2)[candidates].T
        split_log_likelihood = _log_likelihood(clean, toxic) + _log_likelihood(
            n_clean - clean, n_toxic - toxic
        )
        g_statistic = 2 * (split_log_likelihood - _log_likelihood(n_clean, n_toxic))
        significant = g_statistic >= MIN_G_STATISTIC
        yield pa.record_batch(
            {
                "feature": block_start + candidates[significant],
                "evidence": g_statistic[significant],
            }
        )

    return block_counts.groupBy("block").applyInArrow(
        score_block, "feature bigint, evidence double"
    )


def _log_likelihood(n_clean: np.ndarray | int, n_toxic: np.ndarray | int) -> np.ndarray:
    """Return the log-likelihood of the class counts under their empirical distribution."""
    total = np.maximum(n_clean + n_toxic, 1)
    return sum(
        count * np.log(np.maximum(count, 1) / total) for count in (n_clean, n_toxic)
    )


def _vectorize_examples(examples: DataFrame, features: np.ndarray) -> DataFrame:
    """Encode examples as `batch`, `toxic`, `slots` and `values`. Slot 0 is the bias; `features` follow."""

    def vectorize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in _iter_text_slices(batch["text"])
        ):
            rows, indices, values = _vectorize_known_features(chunk["text"], features)
            starts = np.searchsorted(rows, np.arange(len(chunk)))
            offsets = lengths_to_offsets(np.bincount(rows, minlength=len(chunk)) + 1)
            yield pa.record_batch(
                {
                    "toxic": chunk["toxic"],
                    "slots": _to_list_array(offsets, np.insert(indices + 1, starts, 0)),
                    "values": _to_list_array(offsets, np.insert(values, starts, 1)),
                    "batch": chunk["batch"],
                }
            )

    schema = "toxic boolean, slots array<int>, values array<float>, batch int"
    return examples.mapInArrow(vectorize_partition, schema)


def _train_ftrl(vectors: DataFrame, n_weights: int, config: FtrlConfig) -> np.ndarray:
    """Run FTRL-proximal and return the averaged weights."""
    batches = [
        vectors.filter(F.col("batch") == batch_id).coalesce(_UPDATE_TASKS)
        for batch_id in range(config.batches)
    ]
    z, norm, weights = np.zeros((3, n_weights))
    weight_history = []
    for epochs_left in reversed(range(config.epochs)):
        for batch in batches:
            gradient = _compute_gradient(batch, weights)
            new_norm = np.hypot(norm, gradient)
            z = z + gradient - (new_norm - norm) / config.alpha * weights
            norm = new_norm
            weights = _proximal_weights(z, norm, config)
            if epochs_left < config.averaged_epochs:
                weight_history.append(weights)
    return np.mean(weight_history or [weights], axis=0)


def _compute_gradient(vectors: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Compute the gradient of the logistic loss at `weights`, summed over all `vectors`."""

    def sum_gradients(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = np.zeros(len(weights))
        for batch in batches:
            rows = pc.list_parent_indices(batch["slots"]).to_numpy()
            indices, values = (
                batch[name].flatten().to_numpy() for name in ("slots", "values")
            )
            scores = sigmoid(np.bincount(rows, weights[indices] * values, len(batch)))
            errors = scores - batch["toxic"].to_numpy(zero_copy_only=False)
            units += np.bincount(
                indices, np.rint(errors[rows] * values / _GRADIENT_UNIT), len(units)
            )
        nonzero = np.flatnonzero(units)
        yield pa.record_batch(
            {"slot": nonzero.astype(np.int32), "units": units[nonzero]}
        )

    partial_sums = vectors.mapInArrow(sum_gradients, "slot int, units double").toArrow()
    indices, units = (column.to_numpy() for column in partial_sums.columns)
    return np.bincount(indices, units, len(weights)) * _GRADIENT_UNIT


def _to_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Slice `texts` with a reduced size limit, since each word yields one feature per family."""
    return slice_by_size(
        pc.binary_length(texts), SLICE_BYTES // (len(NGRAM_OFFSETS) + 1)
    )


def _proximal_weights(
    z: np.ndarray, norm: np.ndarray, config: FtrlConfig
) -> np.ndarray:
    """Compute the closed-form FTRL weights, which are zero where the accumulator has |z| <= l1."""
    soft_thresholded = z - np.clip(z, -config.l1, config.l1)
    return -soft_thresholded / ((config.beta + norm) / config.alpha + config.l2)
