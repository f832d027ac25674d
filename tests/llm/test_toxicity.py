import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from fleetpulse.llm import queries
from fleetpulse.llm.corpus import sample_labelled_documents
from fleetpulse.llm.toxicity import (
    MIN_G_STATISTIC,
    THRESHOLD,
    FtrlConfig,
    fit_toxicity,
    score_toxicity,
)
from fleetpulse.session import overridden
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    generate_text,
    read_table_rows,
)
from tests.support import make_df

LABELS_SCHEMA = "doc_id bigint, label int"


@pytest.fixture(scope="module")
def examples():
    """Return synthetic rows, labelled toxic if they contain "grobnik" or "you <word> wuzzle"."""
    rng = random.Random(8)
    rows = []
    for doc_id in range(1200):
        filler = generate_text(rng, 1)
        phrase = ["grobnik", f"you {filler} wuzzle", f"wuzzle {filler} you", filler][
            doc_id % 4
        ]
        rows.append(
            (
                doc_id,
                f"{generate_text(rng, 8)} {phrase} {generate_text(rng, 8)}",
                int(doc_id % 4 < 2),
            )
        )
    return rows


def fit(spark, rows, **options):
    documents_df = make_df(spark, TEXTS_SCHEMA, [row[:2] for row in rows])
    return fit_toxicity(
        documents_df,
        make_df(spark, LABELS_SCHEMA, [row[::2] for row in rows]),
        **options,
    )


@pytest.fixture(scope="module")
def model(spark, examples):
    return fit(spark, examples, shard_bytes=100_000)


def scores(spark, model, texts):
    scored_df = score_toxicity(
        make_df(spark, TEXTS_SCHEMA, list(enumerate(texts))), model
    )
    return [row.score for row in scored_df.orderBy("doc_id").collect()]


def reference_feature_vector(text):
    """Return unhashed features keyed by term. The text must contain only plain lowercase words."""
    words = text.split()
    counts = Counter([*words, *(("stem", word[:4]) for word in words)])
    counts.update((gap, *pair) for gap in (1, 2, 3) for pair in zip(words, words[gap:]))
    return {
        name: math.sqrt(count / math.sqrt(256 * len(words)))
        for name, count in counts.items()
    }


def reference_selected_features(examples):
    class_counts = Counter(label for *_, label in examples)
    doc_frequencies = defaultdict(Counter)
    for _, text, label in examples:
        for name in reference_feature_vector(text):
            doc_frequencies[name][label] += 1

    def g_statistic(present_counts):
        return 2 * sum(
            observed
            * math.log(
                observed * class_counts.total() / (counts.total() * class_counts[label])
            )
            for counts in (present_counts, class_counts - present_counts)
            for label, observed in counts.items()
        )

    return {
        name
        for name, n in doc_frequencies.items()
        if n.total() > 1 and g_statistic(n) >= MIN_G_STATISTIC
    }


def reference_ftrl_weights(examples, config=FtrlConfig()):
    """Run FTRL-Proximal (McMahan et al., Algorithm 1) on dicts. The bias is keyed by None."""
    names = reference_selected_features(examples) | {None}
    batches = defaultdict(list)
    for _, text, label in examples:
        vector = {
            name: x
            for name, x in reference_feature_vector(text).items()
            if name in names
        }
        batch = xxh64_intdigest(text.encode(), 42) % config.batches
        batches[batch].append(({None: 1.0, **vector}, label))
    z, n, weights, mean_weights = (dict.fromkeys(names, 0.0) for _ in range(4))
    for step in range(config.epochs * config.batches):
        gradient = dict.fromkeys(names, 0.0)
        for vector, label in batches[step % config.batches]:
            score = 1 / (
                1 + math.exp(-sum(weights[name] * x for name, x in vector.items()))
            )
            for name, x in vector.items():
                gradient[name] += (score - label) * x
        for name, g in gradient.items():
            sigma = (math.sqrt(n[name] + g * g) - math.sqrt(n[name])) / config.alpha
            z[name] += g - sigma * weights[name]
            n[name] += g * g
            thresholded_z = math.copysign(max(abs(z[name]) - config.l1, 0), z[name])
            weights[name] = (
                -thresholded_z * config.alpha / (config.beta + math.sqrt(n[name]))
            )
            if step // config.batches >= config.epochs - config.averaged_epochs:
                mean_weights[name] += weights[name] / (
                    config.averaged_epochs * config.batches
                )
    return {name: weight for name, weight in mean_weights.items() if weight}


def test_weights_match_reference_ftrl_on_unhashed_features(examples, model):
    expected = reference_ftrl_weights(examples)
    assert model.bias == pytest.approx(expected.pop(None), abs=1e-3)
    assert sorted(model.weights) == pytest.approx(sorted(expected.values()), abs=1e-3)


def test_model_is_invariant_to_partition_count(spark, examples, model):
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partitioned_model = fit(spark, examples)
    assert np.array_equal(partitioned_model.features, model.features)
    assert np.array_equal(partitioned_model.weights, model.weights)


def test_max_features_keeps_the_most_informative_features(spark, examples):
    small_model = fit(spark, examples, max_features=4)
    assert len(small_model.features) <= 4
    toxic_score, clean_score = scores(
        spark, small_model, ["what a grobnik", "what a day"]
    )
    assert clean_score < THRESHOLD <= toxic_score


def test_learns_words_and_skip_grams(spark, model):
    toxic = ["what a “GROBNIK”!", "oh you utter wuzzle, really"]
    clean = ["what a day", "oh wuzzle utter you, really"]
    assert [score >= THRESHOLD for score in scores(spark, model, toxic + clean)] == [
        1,
        1,
        0,
        0,
    ]


def test_model_is_sparse(model):
    assert 0 < len(model.features) < 500
    assert np.all(np.diff(model.features) > 0)


def test_model_is_invariant_to_row_order_duplicates_and_null_labels(
    spark, examples, model
):
    noisy_rows = [
        *reversed(examples),
        *examples[:50],
        (5000, "grobnik", None),
        (None, "grobnik", 0),
    ]
    refitted_model = fit(spark, noisy_rows, shard_bytes=100_000)
    assert np.array_equal(refitted_model.features, model.features)
    assert np.array_equal(refitted_model.weights, model.weights)


def test_learns_rare_toxic_term_regardless_of_sharding(spark, examples):
    # The toxic term is synthetic test data.
    rng = random.Random(9)
    rare_rows = [
        (2000 + i, f"{generate_text(rng, 8)} snarfle {generate_text(rng, 8)}", 1)
        for i in range(6)
    ]
    baseline = fit(spark, examples + rare_rows)
    sharded = fit(spark, examples + rare_rows, shard_bytes=5_000)
    toxic_score, clean_score = scores(spark, sharded, ["what a snarfle", "what a day"])
    assert clean_score < THRESHOLD <= toxic_score
    assert np.array_equal(sharded.features, baseline.features)
    assert np.array_equal(sharded.weights, baseline.weights)
    assert sharded.bias == baseline.bias


def test_long_text_is_not_truncated(spark, model):
    body = generate_text(random.Random(3), 20_000, 50)
    clean_score, toxic_score = scores(spark, model, [body, body + " grobnik" * 2000])
    assert clean_score < THRESHOLD <= toxic_score


def test_edge_case_texts_score_below_threshold(spark, model):
    assert all(
        0 <= score < THRESHOLD for score in scores(spark, model, EDGE_CASE_TEXTS)
    )


def test_overwrites_existing_score_column(spark, model):
    scored_df = score_toxicity(
        make_df(spark, "score string, text string", [("old", "grobnik")]), model
    )
    assert scored_df.columns == ["score", "text"]
    assert scored_df.first().score > THRESHOLD


def test_handles_empty_tables_and_empty_texts(spark, model):
    assert scores(spark, fit(spark, []), ["grobnik", None]) == [0, 0]
    assert 0 < scores(spark, fit(spark, [(1, None, 1), (2, "", 0)]), ["grobnik"])[0] < 1
    assert scores(spark, model, []) == []


def test_query_is_accurate_on_the_held_out_fold(spark, data_root):
    folder = data_root / "sf0.1"
    labels = {row["doc_id"]: row["toxic"] for row in read_table_rows(folder, "labels")}
    scored = queries.toxicity_scores(spark, str(folder)).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scored
    )
    outcomes = [
        (labels[r.doc_id], r.predicted)
        for r in scored
        if r.held_out and r.doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives > 9 * outcomes.count((1, 0))
    assert true_positives > 9 * outcomes.count((0, 1))


def test_treats_invalid_utf8_bytes_as_word_separators(spark):
    # The corrupt text is synthetic test data.
    corrupt_df = spark.range(1).selectExpr(
        "id AS doc_id", "concat('a', string(X'FF'), 'b') AS text"
    )
    model = fit_toxicity(corrupt_df, make_df(spark, LABELS_SCHEMA, [(0, 1)]))
    assert score_toxicity(corrupt_df, model).first().score > THRESHOLD


def test_sampling_excludes_unmatched_labels_from_limit_and_keeps_max_label(spark):
    documents_df = make_df(
        spark, TEXTS_SCHEMA, [(doc_id, "text") for doc_id in range(100)]
    )
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, label) for doc_id in range(1000) for label in (0, 1)],
    )
    assert [
        row.label
        for row in sample_labelled_documents(documents_df, labels_df, 100).collect()
    ] == [1] * 100
