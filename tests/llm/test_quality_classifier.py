import random
import re
import zlib

import numpy as np
import pytest

from fleetpulse.llm import quality_classifier, queries
from fleetpulse.llm.quality_classifier import (
    N_FEATURES,
    THRESHOLD,
    QualityModel,
    fit_lexicon,
    fit_quality,
    score_quality,
    with_features,
)
from fleetpulse.session import overridden
from fleetpulse.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    generate_text,
    read_table_rows,
)
from tests.support import make_df


def generate_web_text(rng, high_quality):
    """Generate synthetic prose. Low-quality text is uppercased, repeated or filled with markup."""
    text = generate_text(rng, rng.randint(40, 200))
    return (
        text
        if high_quality
        else rng.choice([text.upper(), text[:90] * 9, text.replace(" ", " <> ")])
    )


@pytest.mark.parametrize("prior", [0.3, 0.8])
def test_recovers_prior_and_classes_from_positive_labels_only(spark, prior):
    rng = random.Random(3)
    n_positive = round(prior * 1500)
    rows = [
        (doc_id, generate_web_text(rng, doc_id < n_positive)) for doc_id in range(1500)
    ]
    features_df = materialize(with_features(make_df(spark, TEXTS_SCHEMA, rows)))
    model = fit_quality(
        features_df, features_df.filter("doc_id < 400"), max_positives=300
    )
    assert model.prior == pytest.approx(prior, abs=0.03)
    scored = score_quality(features_df, model).collect()
    assert (
        np.mean(
            [(row.score >= THRESHOLD) == (row.doc_id < n_positive) for row in scored]
        )
        > 0.99
    )


def test_model_is_invariant_to_duplicates_and_row_order(spark):
    rng = random.Random(4)
    rows = [(doc_id, generate_web_text(rng, doc_id < 700)) for doc_id in range(900)]
    duplicates = [(-doc_id, rows[0][1]) for doc_id in range(1, 900)]
    duplicates += [(doc_id, rows[-1][1]) for doc_id in range(900, 1800)]

    def fit(training_rows):
        features_df = materialize(
            with_features(make_df(spark, TEXTS_SCHEMA, training_rows))
        )
        return fit_quality(features_df, features_df.filter("doc_id < 300"))

    baseline = fit(rows)
    with_duplicates = fit(duplicates + rows[::-1])
    assert with_duplicates.prior == baseline.prior
    assert np.array_equal(with_duplicates.centre, baseline.centre)
    assert np.array_equal(with_duplicates.weights, baseline.weights)


def test_features_use_full_text_and_are_independent_of_adjacent_rows(spark):
    long_text = generate_text(random.Random(1), 30_000)
    texts = [*EDGE_CASE_TEXTS, "a a", "a b a b", long_text, long_text + " #"]
    texts_df = make_df(spark, "text string", zip(texts + texts[::-1])).coalesce(1)
    features = [row.features for row in with_features(texts_df).collect()]
    assert features == features[::-1]
    assert features[len(texts) - 1] != features[len(texts) - 2]
    assert np.isfinite(features).all()


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [(None, text, "old", "old", "old", "old") for text in EDGE_CASE_TEXTS * 2]
    conflicting_columns = (
        "score string, count string, features string, text_hash string"
    )
    features_df = with_features(
        make_df(spark, f"{TEXTS_SCHEMA}, {conflicting_columns}", rows)
    )
    scored_df = score_quality(
        features_df, fit_quality(features_df, features_df.filter("text = 'one'"))
    )
    scores = [row.score for row in scored_df.collect()]
    assert scores[: len(EDGE_CASE_TEXTS)] == pytest.approx(
        scores[len(EDGE_CASE_TEXTS) :]
    )
    assert all(0 <= score <= 1 for score in scores)


def test_handles_empty_training_data(spark):
    nonempty_df, empty_df = (
        with_features(make_df(spark, TEXTS_SCHEMA, rows)) for rows in ([(1, "a b")], [])
    )
    assert (
        score_quality(nonempty_df, fit_quality(nonempty_df, empty_df)).first().score
        == 0.5
    )
    assert score_quality(empty_df, fit_quality(empty_df, nonempty_df)).collect() == []


def test_query_is_accurate_on_the_held_out_fold(spark, data_root):
    folder = data_root / "sf0.1"
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(folder, "labels")
    }
    scored = queries.quality_scores(spark, str(folder)).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored
    )
    for label in (0, 1):
        class_rows = [
            row for row in scored if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in class_rows]) > 0.97


def test_partial_sums_match_reference_risk_and_gradient():
    rng = np.random.default_rng(7)
    trusted = rng.normal(size=(200, N_FEATURES))
    unlabelled = rng.normal(0, 3, (900, N_FEATURES))

    def make_model(weights):
        return QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), weights, 0.6)

    def reference_risk(weights):
        trusted_scores, unlabelled_scores = (
            make_model(weights).scores(rows) for rows in (trusted, unlabelled)
        )
        negative_risk = (
            -np.log(1 - unlabelled_scores).mean()
            + 0.6 * np.log(1 - trusted_scores).mean()
        )
        l2_penalty = 1e-4 / 2 * (weights[0] ** 2 + ((weights[1:] + 6) ** 2).sum())
        return -0.6 * np.log(trusted_scores).mean() + max(negative_risk, 0) + l2_penalty

    for slope in (0.25, -2.0):
        model = make_model(np.insert(np.full(2 * N_FEATURES, slope), 0, 1))
        total_sums = quality_classifier._sums(unlabelled, model)
        shards = np.array_split(unlabelled[::-1], 7)
        partial_sums = [quality_classifier._sums(shard, model) for shard in shards]
        assert np.array_equal(sum(partial_sums), total_sums)
        loss, _ = quality_classifier._unpack_sums(total_sums)
        branches = quality_classifier._compute_risk_branches(
            model, model.inputs(trusted), loss
        )
        risk = max(branches, key=lambda branch: branch.value)
        perturbed_risks = [
            reference_risk(model.weights + 1e-6 * axis)
            for axis in np.eye(len(model.weights))
        ]
        assert risk.value == pytest.approx(reference_risk(model.weights), abs=1e-5)
        assert risk.gradient == pytest.approx(
            (perturbed_risks - reference_risk(model.weights)) / 1e-6, abs=1e-4
        )


def test_lexicon_is_fitted_only_on_trusted_ids(spark):
    rng = random.Random(6)
    texts_df = make_df(
        spark,
        TEXTS_SCHEMA,
        enumerate([*EDGE_CASE_TEXTS, *[generate_text(rng, 20) for _ in range(60)]]),
    )
    trusted_df = make_df(spark, "doc_id bigint", zip([*range(30), 7, None, 1000]))
    expected = fit_lexicon(texts_df.filter("doc_id < 30"), max_positives=20)
    assert expected.any()
    assert np.array_equal(fit_lexicon(texts_df, trusted_df, max_positives=20), expected)
    assert not fit_lexicon(texts_df, trusted_df.limit(0)).any()


def test_sampling_trusted_documents_does_not_shuffle_text(spark, capsys):
    texts_df = materialize(make_df(spark, TEXTS_SCHEMA, [(1, "one"), (2, "two")]))
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        trusted_df = spark.range(2).toDF("doc_id")
        quality_classifier._sample_trusted_documents(texts_df, trusted_df, 10).explain(
            "formatted"
        )
    shuffle_inputs = re.findall(r"\) Exchange\n(Input .*)", capsys.readouterr().out)
    assert shuffle_inputs
    assert not any("text#" in columns for columns in shuffle_inputs)


def test_rejects_gibberish_formatted_like_prose(spark):
    rng = random.Random(5)
    texts_df = make_df(
        spark,
        TEXTS_SCHEMA,
        [(doc_id, generate_web_text(rng, doc_id < 700)) for doc_id in range(900)],
    )
    lexicon = fit_lexicon(texts_df.filter("doc_id < 400"))
    features_df = materialize(with_features(texts_df, lexicon))
    model = fit_quality(features_df, features_df.filter("doc_id < 400"))
    # Synthetic text, deliberately corrupted for this test.
    clean_text = generate_text(rng, 120)
    scrambled = "".join(
        char if char == " " else chr(rng.randint(97, 122)) for char in clean_text
    )
    numbers = " ".join(str(rng.randrange(10**8)) for _ in range(120))
    test_df = make_df(
        spark,
        TEXTS_SCHEMA,
        enumerate([clean_text, scrambled, numbers, "x" * 70_000, ""]),
    )
    scored = score_quality(with_features(test_df, lexicon), model).collect()
    assert [row.doc_id for row in scored if row.score >= THRESHOLD] == [0]
