"""A text quality classifier trained by positive-unlabelled (PU) learning, without negative labels.

Web text is a mixture of good and bad documents, so the loss on the negatives can be estimated as
the loss on all unlabelled text minus the class prior times the loss on the positives. This estimate
is clipped at zero, because overfitting would drive it negative (Kiryo et al., 2017). The prior is
estimated from the scores, as the minimum ratio of unlabelled to positive mass above any threshold.
Training alternates between the two steps (Garg et al., 2021).

Each text is read once to extract a small feature vector: surface statistics, and the fractions of
its hashed character n-grams and words unseen in trusted texts. The positives are a bounded sample,
but every document is used as unlabelled data. The objective is the same at any scale: each pass
sums its value, gradient and Hessian over all partitions, in exact arithmetic, for one Newton step.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.batches import (
    GOLDEN_GAMMA,
    RollingHash,
    TokenizedTexts,
    lengths_to_offsets,
    get_bytes_and_offsets,
    concat_ranges,
    sigmoid,
    slice_by_size,
    split_words,
    split_text_batches,
    encode_utf8,
    hash_words,
)
from fleetpulse.llm.corpus import null_to_empty, configure_corpus_session, workspace

THRESHOLD = 0.3
MAX_POSITIVES = 20_000
MAX_PASSES = 25

# Byte classes whose frequency in a text is a feature: uppercase, digits, newlines, sentence
# punctuation, exclamation and question marks, markup, other punctuation, and UTF-8 lead bytes.
_BYTE_CLASSES = (
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b"\n",
    b".,;:",
    b"!?",
    b"#*$%&|<>",
    b"\"'()+-/=@[\\]^_`{}~",
    bytes(range(0xC0, 0x100)),
)
_REPEAT_WIDTHS = (1, 2, 3, 8)

# The lexicon has one range of hash slots for each of these byte n-gram lengths, and one for words.
_NGRAM_BYTES = (3, 5)
_N_FEATURE_FAMILIES = len(_NGRAM_BYTES) + 1
_SLOT_BITS = 21

N_FEATURES = len(_BYTE_CLASSES) + len(_REPEAT_WIDTHS) + 3 + _N_FEATURE_FAMILIES

# Weights decay towards this value, so deviating from trusted texts is penalised by default.
_PRIOR_WEIGHT = -6.0
_WEIGHT_DECAY = 1e-4
_MIN_SPREAD = 0.02
_SCORE_BINS = 1000
_TOLERANCE = 1e-4

# Inputs and per-row terms are quantised to this many bits, so that sums over a slice are exact.
_INPUT_BITS, _TERM_BITS, _SLICE_ROWS = 8, 20, 4096


class _Loss(NamedTuple):
    """The mean loss at given weights, with its gradient and Hessian (`curvature`)."""

    value: float
    gradient: np.ndarray
    curvature: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A linear model over each feature's deviation above and below the median of the positives."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def inputs(self, features: np.ndarray) -> np.ndarray:
        """Return an intercept and each feature's excess deviation per side, saturating at 1."""
        standardised = (features - self.centre) / self.spread
        excess = np.maximum(np.hstack([standardised, -standardised]) - 1, 0)
        return np.insert(_quantise(np.tanh(excess / 4), _INPUT_BITS), 0, 1, axis=1)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the probability that each feature row belongs to a high-quality text."""
        return sigmoid(self.inputs(features) @ self.weights)


def fit_lexicon(
    documents_df: DataFrame,
    trusted_df: DataFrame | None = None,
    max_positives: int = MAX_POSITIVES,
) -> np.ndarray:
    """Build a 1.5 MB bitset of the hashed n-grams and words in up to `max_positives` trusted texts.

    `trusted_df` lists the trusted `doc_id` values; if omitted, all documents are trusted. Null,
    unknown and duplicate ids are ignored. The lexicon is empty if there are no trusted texts.

    Texts are split into two folds by hash, and each text is later compared with the opposite fold.
    This prevents leakage: sampled texts would otherwise match better than other good texts.
    """
    configure_corpus_session(documents_df.sparkSession)
    sample_df = _sample_trusted_documents(documents_df, trusted_df, max_positives)

    def build_partition_bitset(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        is_seen = np.zeros(2 * _N_FEATURE_FAMILIES << _SLOT_BITS, bool)
        for batch in split_text_batches(batches):
            for slots, _ in _hash_to_slots(
                split_words(batch["text"]), batch["hash"].to_numpy() & 1
            ):
                is_seen[slots] = True
        bits = np.packbits(is_seen).view(np.int64)
        yield pa.record_batch({"index": np.flatnonzero(bits), "bits": bits[bits != 0]})

    bitsets_df = sample_df.mapInArrow(
        build_partition_bitset, "index bigint, bits bigint"
    )
    merged = bitsets_df.groupBy("index").agg(F.bit_or("bits").alias("bits")).toArrow()
    lexicon = np.zeros(2 * _N_FEATURE_FAMILIES << _SLOT_BITS >> 6, np.int64)
    lexicon[merged["index"].to_numpy()] = merged["bits"].to_numpy()
    return lexicon.view(np.uint8)


def with_features(
    documents_df: DataFrame, lexicon: np.ndarray | None = None
) -> DataFrame:
    """Add `features`, computed over the full `text`, and `text_hash`, which identifies duplicates.

    Without a `lexicon`, the features only capture surface statistics. Null text is treated as
    empty, and existing columns with these names are replaced. A long text needs tens of times its
    size in memory. Fitting and scoring read the result several times, so materialise it first.
    """
    broadcast_lexicon = documents_df.sparkSession.sparkContext.broadcast(lexicon)

    @F.arrow_udf("array<float>")
    def compute_features(texts: pa.Array, hashes: pa.Array) -> pa.Array:
        is_seen = (
            None
            if broadcast_lexicon.value is None
            else np.unpackbits(broadcast_lexicon.value)
        )
        opposite_folds = ~hashes.to_numpy() & 1
        slices = slice_by_size(pc.binary_length(texts))
        matrix = np.vstack(
            [
                _extract_features(texts[rows], opposite_folds[rows], is_seen)
                for rows in slices
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * N_FEATURES, matrix.ravel()
        )

    text_hash = F.xxhash64(null_to_empty("text"))
    features = compute_features("text", text_hash)
    return documents_df.withColumns({"features": features, "text_hash": text_hash})


def fit_quality(
    unlabelled_df: DataFrame,
    positives_df: DataFrame,
    max_positives: int = MAX_POSITIVES,
) -> QualityModel:
    """Fit the model on the `features` of all unlabelled rows and up to `max_positives` positives.

    Both inputs come from `with_features`. Positives are sampled by hash and may overlap with the
    unlabelled rows. Texts are deduplicated so that duplicates cannot dominate the fit or bias the
    class prior. The result is independent of row order and partitioning. If either input is empty,
    every text scores 0.5.
    """
    example_cols = ["text_hash", "features"]
    sample_df = (
        positives_df.select(example_cols)
        .distinct()
        .orderBy(example_cols)
        .limit(max_positives)
    )
    positive_features = _to_feature_matrix(sample_df.toArrow()["features"])
    with workspace(unlabelled_df.sparkSession) as scratch:
        features_df = scratch.store(
            unlabelled_df.select(example_cols).distinct().select("features")
        )
        if not len(positive_features) or features_df.isEmpty():
            zero_weights = np.zeros(1 + 2 * N_FEATURES)
            return QualityModel(
                np.zeros(N_FEATURES), np.ones(N_FEATURES), zero_weights, 0.5
            )
        return _minimise_risk(
            positive_features, lambda model: _aggregate_sums(features_df, model)
        )


def score_quality(features_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` from 0 to 1 based on `features`, replacing any existing column of that name."""
    return features_df.withColumn("score", _score(model))


def _sample_trusted_documents(
    documents_df: DataFrame, trusted_df: DataFrame | None, limit: int
) -> DataFrame:
    """Return `hash` and `text` for the `limit` smallest trusted text hashes, including duplicates.

    Sampling only uses ids and hashes, and `limit` bounds the broadcast, so no text is shuffled.
    """
    text = null_to_empty("text").alias("text")
    text_hash = F.xxhash64(null_to_empty("text")).alias("hash")
    if trusted_df is None:
        hashes_df = documents_df.select(text_hash)
    else:
        # Avoid a semi-join: Spark would push it below the hash projection and shuffle the texts.
        ids_df = trusted_df.select("doc_id").distinct()
        hashes_df = (
            documents_df.select("doc_id", text_hash)
            .join(ids_df, "doc_id")
            .select("hash")
        )
    sampled_hashes_df = hashes_df.distinct().orderBy("hash").limit(limit)
    return documents_df.select(text, text_hash).join(
        F.broadcast(sampled_hashes_df), "hash"
    )


def _score(model: QualityModel) -> Column:
    @F.arrow_udf("double")
    def predict_quality(features: pa.Array) -> pa.Array:
        return pa.array(model.scores(_to_feature_matrix(features)))

    return predict_quality("features")


def _minimise_risk(
    positive_features: np.ndarray, compute_sums: Callable[[QualityModel], np.ndarray]
) -> QualityModel:
    """Minimise the risk with Newton's method, re-estimating the class prior after each accepted step.

    A step that increases the risk is retried at half the step size.
    """
    initial_weights = np.zeros(1 + 2 * N_FEATURES)
    model = QualityModel(
        np.median(positive_features, 0),
        positive_features.std(0) + _MIN_SPREAD,
        initial_weights,
        0.5,
    )
    positive_inputs = model.inputs(positive_features)
    unlabelled_loss, _ = _unpack_sums(compute_sums(model))
    step_size = 1.0
    for _ in range(MAX_PASSES):
        branches = _compute_risk_branches(model, positive_inputs, unlabelled_loss)
        weights = _quantise(
            model.weights + step_size * _newton_step(*branches), _TERM_BITS
        )
        trial = replace(model, weights=weights)
        trial_loss, histogram = _unpack_sums(compute_sums(trial))
        trial_risk = max(
            branch.value
            for branch in _compute_risk_branches(trial, positive_inputs, trial_loss)
        )
        improvement = max(branch.value for branch in branches) - trial_risk
        if improvement < -_TOLERANCE:
            step_size /= 2
            continue
        model = replace(
            trial,
            prior=_estimate_class_prior(
                histogram, _histogram(trial.scores(positive_features))
            ),
        )
        unlabelled_loss = trial_loss
        step_size = min(2 * step_size, 1.0)
        if improvement < _TOLERANCE:
            break
    return model


def _compute_risk_branches(
    model: QualityModel, positive_inputs: np.ndarray, unlabelled_loss: _Loss
) -> list[_Loss]:
    """Return the regularised risk in its clipped (zero negative-class term) and unbiased forms.

    The non-negative risk is the maximum of the two. Both are convex under the logistic loss.
    """
    logits = positive_inputs @ model.weights
    sample_weight = model.prior / len(positive_inputs)
    residuals = sigmoid(-logits)
    clipped = _Loss(
        sample_weight * np.logaddexp(0, -logits).sum(),
        -sample_weight * residuals @ positive_inputs,
        sample_weight
        * (positive_inputs.T * residuals * (1 - residuals))
        @ positive_inputs,
    )
    unbiased = _Loss(
        unlabelled_loss.value - sample_weight * logits.sum(),
        unlabelled_loss.gradient - sample_weight * positive_inputs.sum(axis=0),
        unlabelled_loss.curvature,
    )
    deviation = model.weights - _PRIOR_WEIGHT * (np.arange(len(model.weights)) > 0)
    l2_terms = deviation @ deviation / 2, deviation, np.eye(len(deviation))
    return [
        _Loss(
            *[term + _WEIGHT_DECAY * penalty for term, penalty in zip(branch, l2_terms)]
        )
        for branch in (clipped, unbiased)
    ]


def _newton_step(first: _Loss, second: _Loss) -> np.ndarray:
    """Find the step minimising the maximum of two quadratics, by bisection on their mixing weight."""
    low, high = 0.0, 1.0
    for _ in range(40):
        mid = (low + high) / 2
        _, gradient, hessian = (mid * a + (1 - mid) * b for a, b in zip(first, second))
        step = -np.linalg.solve(hessian, gradient)
        first_value, second_value = (
            v + g @ step + step @ h @ step / 2 for v, g, h in (first, second)
        )
        low, high = (mid, high) if first_value > second_value else (low, mid)
    return step


def _aggregate_sums(features_df: DataFrame, model: QualityModel) -> np.ndarray:
    """Aggregate `_sums` over all partitions. Integer sums make the result independent of order."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _SLICE_ROWS):
                sums = _sums(
                    _to_feature_matrix(batch["features"][start : start + _SLICE_ROWS]),
                    model,
                )
                yield pa.record_batch({"index": np.arange(len(sums)), "sum": sums})

    partial_sums_df = features_df.mapInArrow(
        compute_partial_sums, "index bigint, sum bigint"
    )
    total = F.sum(F.col("sum").cast("decimal(28,0)")).cast("double").alias("sum")
    return (
        partial_sums_df.groupBy("index")
        .agg(total)
        .toArrow()
        .sort_by("index")["sum"]
        .to_numpy()
    )


def _sums(features: np.ndarray, model: QualityModel) -> np.ndarray:
    """Pack the rows' negative-class loss, gradient, Hessian and score histogram as integers."""
    inputs = model.inputs(features)
    logits = inputs @ model.weights
    scores = sigmoid(logits)
    scaled_inputs = inputs * 2**_INPUT_BITS
    terms = np.logaddexp(0, logits), scores, scores * (1 - scores)
    losses, gradients, hessians = (np.rint(term * 2**_TERM_BITS) for term in terms)
    parts = (
        [losses.sum()],
        gradients @ scaled_inputs,
        ((scaled_inputs.T * hessians) @ scaled_inputs).ravel(),
        _histogram(scores),
    )
    return np.concatenate(parts).astype(np.int64)


def _unpack_sums(sums: np.ndarray) -> tuple[_Loss, np.ndarray]:
    n_weights = 1 + 2 * N_FEATURES
    loss, gradient, flat_hessian, histogram = np.split(
        sums, np.cumsum([1, n_weights, n_weights * n_weights])
    )
    term_scale = 1 / (histogram.sum() * 2.0**_TERM_BITS)
    input_scale = 2.0**-_INPUT_BITS
    hessian = flat_hessian.reshape(n_weights, n_weights) * term_scale * input_scale**2
    return (
        _Loss(loss[0] * term_scale, gradient * term_scale * input_scale, hessian),
        histogram,
    )


def _quantise(values: np.ndarray, bits: int) -> np.ndarray:
    return np.rint(values * 2**bits) / 2**bits


def _histogram(scores: np.ndarray) -> np.ndarray:
    return np.bincount((scores * _SCORE_BINS).astype(int), minlength=_SCORE_BINS + 1)


def _estimate_class_prior(*histograms: np.ndarray) -> float:
    """Return the unlabelled-to-positive tail mass ratio at the threshold with the lowest upper bound."""
    unlabelled_tail, positive_tail = (
        np.cumsum(counts[::-1]) / counts.sum() for counts in histograms
    )
    error_bound = sum(math.sqrt(2 / counts.sum()) for counts in histograms)
    has_positives = positive_tail > 0
    best = np.argmin(
        (unlabelled_tail[has_positives] + error_bound) / positive_tail[has_positives]
    )
    return float(
        unlabelled_tail[has_positives][best] / positive_tail[has_positives][best]
    )


def _hash_to_slots(
    words: TokenizedTexts, folds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per feature family, each occurrence's slot in the given fold and the text offsets."""
    byte_windows = np.ndarray(len(words.data) - 7, "<u8", words.data, strides=(1,))
    starts = concat_ranges(words.starts, words.lengths)
    text_offsets = lengths_to_offsets(words.lengths)[words.bounds]
    ngram_windows = byte_windows[starts]
    families = [
        ((ngram_windows & (256**length - 1)) * GOLDEN_GAMMA, text_offsets)
        for length in _NGRAM_BYTES
    ]
    for family, (hashes, offsets) in enumerate(
        [*families, (hash_words(words), words.bounds)]
    ):
        base_slots = np.repeat(
            (folds * _N_FEATURE_FAMILIES + family) << _SLOT_BITS, np.diff(offsets)
        )
        yield base_slots + (hashes >> (64 - _SLOT_BITS)).view(np.int64), offsets


def _extract_features(
    texts: pa.Array, folds: np.ndarray, is_seen: np.ndarray | None
) -> np.ndarray:
    data, offsets = get_bytes_and_offsets(encode_utf8(texts))
    words = split_words(texts)
    n_bytes = np.maximum(np.diff(offsets), 1)
    n_words = np.diff(words.bounds)
    byte_counts = np.bincount(
        np.repeat(np.arange(len(texts)) << 8, np.diff(offsets)) + data,
        minlength=len(texts) << 8,
    ).reshape(-1, 256)
    ratios = [
        byte_counts[:, list(byte_class)].sum(axis=1) / n_bytes
        for byte_class in _BYTE_CLASSES
    ]

    row_indices = np.repeat(np.arange(len(texts)), n_words)
    hashes = hash_words(words)
    words_remaining = words.bounds[row_indices + 1] - np.arange(len(row_indices))
    repeats = [row_indices[(hashes == np.roll(hashes, -1)) & (words_remaining > 1)]]
    rolling_hash = RollingHash(hashes)
    for width in _REPEAT_WIDTHS:
        starts = np.flatnonzero(words_remaining >= width)
        keys = np.sort(
            row_indices[starts] << 40
            | (rolling_hash.of(starts, width) >> 24).view(np.int64)
        )
        repeats.append(keys[1:][keys[1:] == keys[:-1]] >> 40)
    ratios += [
        np.bincount(rows, minlength=len(texts)) / np.maximum(n_words, 1)
        for rows in repeats
    ]

    oov_rates = []
    for slots, slot_offsets in _hash_to_slots(words, folds):
        n_known = (
            0
            if is_seen is None
            else np.diff(lengths_to_offsets(is_seen[slots])[slot_offsets])
        )
        oov_rates.append(1 - n_known / np.maximum(np.diff(slot_offsets), 1))

    mean_word_bytes = np.diff(
        lengths_to_offsets(words.lengths)[words.bounds]
    ) / np.maximum(n_words, 1)
    # Good texts have a few out-of-vocabulary names and quotes. Cubing separates them from gibberish.
    columns = [
        *np.sqrt(ratios),
        *np.power(oov_rates, 3),
        np.log1p(n_words),
        np.log1p(mean_word_bytes),
    ]
    return np.column_stack(columns).astype(np.float32)


def _to_feature_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(features).to_numpy().astype(np.float64).reshape(-1, N_FEATURES)
    )
