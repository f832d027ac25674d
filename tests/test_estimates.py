"""Accuracy tests for approximate aggregates, lapse risk scoring and feedback clustering."""

import random
from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators import feedback, workers
from fleetpulse.operators.devices import approx_active_devices
from fleetpulse.operators.feedback import feedback_issue_groups, with_issue_ids
from fleetpulse.operators.lapse_risk import worker_lapse_risk
from fleetpulse.queries import tenants
from fleetpulse.queries.context import inputs
from fleetpulse.queries.statements import statement
from fleetpulse.sources.scratch import Scratch
from tests.support import make_df, sort_rows, collect_sorted_rows, run_sql

CUTOFF = date(2024, 1, 1)
ACTIVE_PARTNER_FILTER = (
    "partner IN (SELECT partner_name FROM partners WHERE status = 'Active')"
)


def test_active_device_estimates_are_within_tolerance(spark, fleet_dir):
    exact = run_sql(
        fleet_dir,
        f"""SELECT partner, date_trunc('month', period_start)::DATE AS month, count(*),
                   count(DISTINCT partner || '/' || user_name) AS n_users,
                   count(DISTINCT partner || '/' || device_id) AS n_devices
            FROM devices WHERE {ACTIVE_PARTNER_FILTER} AND period_start IS NOT NULL
            GROUP BY GROUPING SETS ((partner, month), (month))""",
    )
    actual = collect_sorted_rows(tenants.approx_active_devices(spark, fleet_dir))
    for approx_row, exact_row in zip(actual, collect_sorted_rows(exact), strict=True):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)
        assert [n == 0 for n in approx_row[3:]] == [n == 0 for n in exact_row[3:]]


def test_active_device_estimates_are_accurate_at_high_cardinality(spark):
    devices_df = spark.range(400_000).select(
        F.lit("p").alias("partner_name"),
        F.lit(CUTOFF).alias("period_start"),
        (F.col("id") % 200_000).cast("string").alias("user_name"),
        F.lit("").alias("device_id"),
    )
    expected = (400_000, pytest.approx(200_000, rel=0.03), 1)
    assert [
        row[2:] for row in collect_sorted_rows(approx_active_devices(devices_df))
    ] == [expected] * 2


def test_form_time_estimates_have_bounded_rank_error(spark, fleet_dir):
    exact = run_sql(
        fleet_dir,
        f"""SELECT split_part(metric, ':', 3), list_sort(list(coalesce(sum, 0) / count))
            FROM telemetry
            WHERE {ACTIVE_PARTNER_FILTER} AND metric LIKE 'enketo:%' AND contains(metric, ':add:')
              AND ends_with(metric, ':user_edit_time') AND count <> 0
            GROUP BY ALL""",
    )
    actual = collect_sorted_rows(tenants.approx_form_completion_times(spark, fleet_dir))
    for (form, n, *estimates), (expected_form, values) in zip(
        actual, collect_sorted_rows(exact), strict=True
    ):
        assert (form, n) == (expected_form, len(values))
        for percentile, estimate in zip((10, 50, 90), estimates):
            min_rank = max((percentile - 1) * n // 100, 1)
            max_rank = -(-(percentile + 1) * n // 100)
            assert repr(estimate) in map(repr, values[min_rank - 1 : max_rank])


@pytest.fixture(scope="module")
def sync_days(spark, data_root):
    submissions_df, replications_df = inputs(
        spark, data_root / "sf0.1", "submissions", "replications"
    )
    return collect_sorted_rows(
        workers.sync_days(workers.record_authors(submissions_df), replications_df)
    )


def compute_lapse_risks(spark, sync_days):
    sync_days_df = make_df(
        spark, "partner_name string, chw_id string, synced_on date", sync_days
    )
    return collect_sorted_rows(worker_lapse_risk(sync_days_df, CUTOFF))


def test_lapse_risk_meets_auc_threshold_on_holdout_month(spark, sync_days):
    predictions = compute_lapse_risks(spark, sync_days)
    active_workers = {
        row[:2] for row in sync_days if date(2023, 11, 2) <= row[2] < CUTOFF
    }
    holdout_workers = {row[:2] for row in sync_days if row[2] >= CUTOFF}
    assert [row[:3] for row in predictions] == sort_rows(
        (*w, w not in holdout_workers) for w in active_workers
    )
    assert all(0 <= risk <= 1 for *_, risk in predictions)

    lapsed_scores = [risk for *_, is_lapsed, risk in predictions if is_lapsed]
    retained_scores = [risk for *_, is_lapsed, risk in predictions if not is_lapsed]
    u_statistic = sum(
        (a > b) + (a == b) / 2 for a in lapsed_scores for b in retained_scores
    )
    assert u_statistic / (len(lapsed_scores) * len(retained_scores)) >= 0.72


def test_lapse_risk_has_no_future_data_leakage(spark, sync_days):
    history = [row for row in sync_days if row[2] < CUTOFF]
    with_future = compute_lapse_risks(spark, sync_days)
    without_future = compute_lapse_risks(spark, history)
    assert [risk for *_, risk in with_future] == [risk for *_, risk in without_future]


def test_lapse_risk_without_training_history(spark):
    assert compute_lapse_risks(spark, [("p", "new", CUTOFF - timedelta(days=1))]) == [
        ("p", "new", True, 0.5)
    ]


def test_messages_about_same_fault_are_grouped_into_one_issue(spark):
    # Synthetic feedback messages.
    message_groups = [
        ["Record 1d77 was changed elsewhere"] * 2
        + ["record 9f0a changed elsewhere!", "Record c-42 was changed elsewhere "],
        ["Upload of photo failed on slow network"] * 2 + ["Upload of photo failed"],
        [
            'Field "age" has no value in rule 3',
            "Field 'first name' has no value in rule 12",
        ],
        ["Form home_check did not open"],
        ["Form home_check did not save"],
        ["404"],
        ["500"],
    ]
    rows = [
        ("p", f"user{i}", CUTOFF, message)
        for group in message_groups
        for i, message in enumerate(group)
    ]
    rows += [
        ("p", None, None, "404"),
        ("p", "user0", None, "404"),
        ("p", "silent", CUTOFF, None),
    ]
    schema = "partner_name string, username string, reported date, message string"
    issues_df = feedback_issue_groups(make_df(spark, schema, rows))
    assert collect_sorted_rows(
        issues_df, "rank", "example", "n_users", "n_reports", "n_messages"
    ) == [
        (1, "Record 1d77 was changed elsewhere", 4, 4, 3),
        (2, "Upload of photo failed on slow network", 3, 3, 2),
        (3, 'Field "age" has no value in rule 3', 2, 2, 2),
        (4, "404", 1, 3, 1),
        (4, "500", 1, 1, 1),
        (4, "Form home_check did not open", 1, 1, 1),
        (4, "Form home_check did not save", 1, 1, 1),
    ]


def test_paraphrases_of_any_length_are_grouped_without_false_positives(spark):
    # Synthetic feedback messages. Each list describes one fault.
    message_groups = [
        [
            "Sync timed out",
            "Sync has timed out",
            "Sync timed out again",
            "sync timed out (30s)",
        ],
        ["Database is locked", "Database locked, retrying", "Locked database"],
        [
            "Could not open the pregnancy visit form",
            "Sorry, could not open pregnancy visit form",
        ],
        ["Could not submit the pregnancy visit form"],
        [
            "Failed to save the contact record",
            "Failed to save contact record, please try later",
        ],
        [
            "Failed to delete the contact record",
            "Error: failed to delete contact record 17",
        ],
        ["The clock is not set"],
        ["The clock was set"],
        [
            "Quota exceeded",
            "Storage quota exceeded",
            "Storage quota exceeded on this device",
        ],
        [
            "The app closes by itself whenever I register a new household without a signal",
            "App suddenly closes by itself whenever I register a new household without signal",
        ],
        [
            "The app closes by itself whenever I photograph a vaccination card without a signal"
        ],
        ["Login failed", "Cannot sign in"],
    ]
    labelled_rows = [
        (fault, message)
        for fault, group in enumerate(message_groups)
        for message in group
    ]
    messages_df = make_df(spark, "fault int, message string", labelled_rows)
    issues_df = with_issue_ids(messages_df, Scratch(spark))
    pairs = list(combinations(collect_sorted_rows(issues_df, "fault", "issue_id"), 2))
    same_fault_pairs = [(a[0], a[1] == b[1]) for a, b in pairs if a[0] == b[0]]
    assert all(a[0] == b[0] for a, b in pairs if a[1] == b[1])
    assert sum(is_grouped for _, is_grouped in same_fault_pairs) > 0.8 * len(
        same_fault_pairs
    )
    # False negatives occur only when an added phrase outweighs the rest or no tokens are shared.
    false_negatives = {
        message_groups[fault][-1]
        for fault, is_grouped in same_fault_pairs
        if not is_grouped
    }
    assert false_negatives == {
        "Storage quota exceeded on this device",
        "Cannot sign in",
    }


def test_paraphrases_with_extra_tokens_at_any_position_are_grouped(spark):
    # Synthetic feedback messages. Each list describes one fault.
    message_groups = [
        [
            "Could not open the pregnancy visit form",
            "Sorry, could not open the pregnancy visit form again",
        ],
        [
            "App closes whenever I register a new household",
            "App closes whenever I register a new household on my old phone",
        ],
        ["Sorry, could not submit the pregnancy visit form again"],
        ["Sadly the app never closes whenever I register a new household"],
        ["App closes"],
    ]
    labelled_rows = [
        (fault, message)
        for fault, group in enumerate(message_groups)
        for message in group
    ]
    issues_df = with_issue_ids(
        make_df(spark, "fault int, message string", labelled_rows), Scratch(spark)
    )
    assignments = set(collect_sorted_rows(issues_df, "fault", "issue_id"))
    assert (
        len(assignments)
        == len({issue_id for _, issue_id in assignments})
        == len(message_groups)
    )


def test_overlapping_paraphrases_are_grouped_without_base_message(spark):
    # Synthetic feedback messages. Each list describes one fault.
    message_groups = [
        [
            "Sorry, could not open the pregnancy visit form",
            "Can't open pregnancy visit form again",
        ],
        ["Sorry, could not submit the pregnancy visit form"],
        [
            "Today the app closes on the map page",
            "App closes on the map page, please help",
        ],
        ["Photo upload stops halfway through now"],
        ["No photo upload stops halfway through"],
        ["Duplicate contact record"],
        ["Contact record vanished"],
    ]
    labelled_rows = [
        (fault, message)
        for fault, group in enumerate(message_groups)
        for message in group
    ]
    issues_df = with_issue_ids(
        make_df(spark, "fault int, message string", labelled_rows), Scratch(spark)
    )
    assignments = set(collect_sorted_rows(issues_df, "fault", "issue_id"))
    assert (
        len(assignments)
        == len({issue_id for _, issue_id in assignments})
        == len(message_groups)
    )


def test_overlap_edges_match_brute_force(spark):
    rng = random.Random(3)
    vocabulary = ["not", *"abcdefghijk"]
    samples = [rng.sample(vocabulary, rng.randint(1, 6)) for _ in range(2000)]
    sequences = list({frozenset(tokens): tokens for tokens in samples}.values())
    texts_df = make_df(
        spark, "wording_id bigint, text string", enumerate(map(" ".join, sequences))
    )
    tokenized_df = texts_df.withColumn("wording", F.split("text", " "))
    with Scratch(spark) as scratch:
        weighted_df = scratch.store(feedback._compute_token_weights(tokenized_df))
        actual = collect_sorted_rows(
            feedback._build_overlap_edges(tokenized_df, weighted_df),
            "node",
            "neighbour",
        )
        rows = weighted_df.collect()
    token_weights = {
        token: weight for row in rows for token, weight in zip(row.words, row.weights)
    }
    min_by_prefix, min_by_suffix = {}, {}
    for weight_and_id in sorted((row.total, row.wording_id) for row in rows):
        tokens = sequences[weight_and_id[1]]
        for split_index in range(1, len(tokens)):
            prefix = tuple(tokens[:split_index])
            suffix = tuple(tokens[split_index:])
            for min_by_overlap, overlap, remainder in (min_by_prefix, prefix, suffix), (
                min_by_suffix,
                suffix,
                prefix,
            ):
                if "not" not in remainder:
                    min_by_overlap.setdefault(overlap, weight_and_id)
    expected = set()
    for overlap in min_by_prefix.keys() & min_by_suffix.keys():
        lighter, heavier = sorted([min_by_prefix[overlap], min_by_suffix[overlap]])
        if (
            lighter != heavier
            and 3 * sum(map(token_weights.get, overlap))
            >= lighter[0] + heavier[0] - 1e-11
        ):
            expected.add((heavier[1], lighter[1]))
    assert len(expected) > 50
    assert set(actual) == expected


def test_negation_variants_are_grouped_into_one_issue(spark):
    # Synthetic feedback messages.
    negations = [
        "Could not",
        "Couldn't",
        "Unable to",
        "Can’t",
        "Failed to",
        "Wasn't able to",
    ]
    labelled_rows = [
        (verb, f"{negation} {verb} the visit form")
        for negation in negations
        for verb in ("open", "submit")
    ]
    labelled_rows.append(("none", "Open the visit form"))
    issues_df = with_issue_ids(
        make_df(spark, "fault string, message string", labelled_rows), Scratch(spark)
    )
    assignments = set(collect_sorted_rows(issues_df, "fault", "issue_id"))
    assert len(assignments) == len({issue_id for _, issue_id in assignments}) == 3


def test_candidate_pairs_for_common_tokens_are_bounded_and_include_base_messages(spark):
    rng = random.Random(2)
    vocabulary = [f"w{n}" for n in range(300)]
    sequences = [rng.sample(vocabulary, rng.randint(5, 8)) for _ in range(20_000)]
    sequences += [tokens[1:] for tokens in sequences[:500]]
    texts_df = make_df(
        spark, "wording_id bigint, text string", enumerate(map(" ".join, sequences))
    )
    with Scratch(spark) as scratch:
        weighted_df = feedback._compute_token_weights(
            texts_df.withColumn("wording", F.split("text", " "))
        )
        pairs = collect_sorted_rows(
            feedback._generate_candidate_pairs(scratch.store(weighted_df), scratch),
            "wording_id",
            "neighbour",
        )
    assert len(pairs) < 25 * len(sequences)
    assert {(n, 20_000 + n) for n in range(500)} <= set(pairs)


def test_every_message_belongs_to_exactly_one_issue(spark, fleet_dir):
    sql = f"SELECT count(message), count(DISTINCT message) FROM ({statement('feedback_messages')})"
    issues_df = tenants.feedback_issue_groups(spark, fleet_dir)
    totals_df = issues_df.agg(F.sum("n_reports"), F.sum("n_messages"))
    assert collect_sorted_rows(totals_df) == collect_sorted_rows(
        run_sql(fleet_dir, sql)
    )
