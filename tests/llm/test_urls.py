"""Tests for URL classification. All URLs are synthetic test data."""

import math
import random
import re
from collections import Counter, defaultdict
from statistics import fmean, pvariance

import pytest
from xxhash import xxh64_intdigest

from fleetpulse.llm import queries
from fleetpulse.llm.urls import MAX_CONTEXT, classify_urls, create_rule_table
from tests.llm.support import generate_text
from tests.support import make_df

PAGES_SCHEMA = "page_id bigint, url string"


def apply_url_rules(spark, urls, rules):
    pages_df = make_df(spark, PAGES_SCHEMA, list(enumerate(urls)))
    return (
        classify_urls(pages_df, create_rule_table(spark, rules))
        .orderBy("page_id")
        .collect()
    )


def reference_probabilities(urls, verdicts):
    normalized_urls = [re.sub("[0-9]", "0", url) for url in urls]
    hosts = [url.split("/")[2].encode() for url in urls]
    held_out = [
        (xxh64_intdigest(host, 42) + 2**63) % 2**64 % 5 == 2**63 % 5 for host in hosts
    ]

    def iter_ngrams(url):
        padded = "\x02" * MAX_CONTEXT + url + "\x03"
        for pos in range(MAX_CONTEXT, len(padded)):
            yield [
                padded[pos - order : pos] for order in range(MAX_CONTEXT + 1)
            ], padded[pos]

    ngram_counts = defaultdict(Counter)
    for normalized_url, verdict, is_held_out in zip(
        normalized_urls, verdicts, held_out
    ):
        for contexts, character in () if is_held_out else iter_ngrams(normalized_url):
            for context in contexts:
                ngram_counts[verdict, context][character] += 1

    def log_probability(verdict, contexts, character):
        smoothed = 1 / 256
        for counts in (ngram_counts[verdict, context] for context in contexts):
            if counts.total() >= 2:
                smoothed = (counts[character] + len(counts) * smoothed) / (
                    counts.total() + len(counts)
                )
        return math.log(smoothed)

    log_ratios = [
        fmean(
            log_probability("block", *ngram) - log_probability("allow", *ngram)
            for ngram in iter_ngrams(normalized_url)
        )
        for normalized_url in normalized_urls
    ]
    allow_ratios, block_ratios = (
        [
            ratio
            for ratio, *group_key in zip(log_ratios, verdicts, held_out)
            if group_key == [verdict, True]
        ]
        for verdict in ("allow", "block")
    )
    slope = (
        2
        * (fmean(block_ratios) - fmean(allow_ratios))
        / (pvariance(allow_ratios) + pvariance(block_ratios))
    )
    midpoint = (fmean(block_ratios) + fmean(allow_ratios)) / 2
    return [
        1 / (1 + math.exp(min(slope * (midpoint - ratio), 700))) for ratio in log_ratios
    ]


def test_models_match_reference_and_generalize_from_rules(spark):
    rng = random.Random(10)
    topics = {
        "allow": ["library", "science", "recipes"],
        "block": ["casino", "jackpot", "p😀ker"],
    }
    tlds = {"allow": "good", "block": "bad", None: "new"}
    urls, verdicts, true_labels = [], [], []
    for _ in range(400):
        label = rng.choice(list(topics))
        verdicts.append(rng.choice([label, label, None]))
        first, second, third = rng.choices(topics[label], k=3)
        urls.append(
            f"http://{first}-{second}.{tlds[verdicts[-1]]}/{third}/{rng.randrange(500)}"
        )
        true_labels.append(label)
    actual = apply_url_rules(
        spark, urls, [("allow", "good", "/"), ("block", "bad", "/")]
    )
    expected = reference_probabilities(urls, verdicts)
    assert [row.block_probability for row in actual] == pytest.approx(
        expected, rel=1e-5, abs=1e-300
    )
    assert [row.verdict for row in actual] == true_labels


def test_generalizes_to_unseen_hosts_from_labelled_urls_only(spark):
    rng = random.Random(11)
    topics = {
        "allow": ["library", "science", "recipes"],
        "block": ["casino", "jackpot", "poker"],
    }
    labelled = []
    for number in range(600):
        verdict = rng.choice(list(topics))
        first, second = rng.choices(topics[verdict], k=2)
        labelled.append(
            (f"http://{generate_text(rng, 1)}{first}{number}.test/{second}", verdict)
        )
    training_rows = labelled[:400]
    test_rows = labelled[400:]
    invalid_rows = [
        (None, "block"),
        ("http://a.test/", None),
        ("http://a.test/", "maybe"),
    ]
    examples_df = make_df(
        spark, "url string, verdict string", training_rows + invalid_rows
    )
    pages_df = make_df(
        spark, PAGES_SCHEMA, [(i, url) for i, (url, _) in enumerate(test_rows)]
    )
    actual = classify_urls(
        pages_df, create_rule_table(spark, []), examples=examples_df
    ).collect()
    assert len(actual) == len(test_rows)
    assert fmean(row.verdict == test_rows[row.page_id][1] for row in actual) > 0.98


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = {
        "http://A.Example.COM/en/X?q=/y": (
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        "x://m.www.example.com/en/#": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "://net/fr/\nhttp://b.com/": ("net", "/fr/\nhttp://b.com/", "net/fr/", "block"),
        "http://É.com?next=/": ("É.com", "", None),
        "http://a.com:80/": ("a.com:80", "/", None),
        "http://"
        + "a." * 20_000
        + "com/": ("a." * 20_000 + "com", "/", "com/", "allow"),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    for row, expected in zip(
        apply_url_rules(spark, cases, queries.URL_RULES), cases.values(), strict=True
    ):
        assert row[1 : 1 + len(expected)] == expected
        assert row.verdict in ("allow", "block")


def test_allows_unmatched_urls_when_a_training_class_is_missing(spark):
    rows = [(None, "http://a.bad/", "x", "y")] * 2 + [(1, "http://a.bat/", "x", "y")]
    pages_df = make_df(spark, f"{PAGES_SCHEMA}, host string, verdict string", rows)
    rules = [
        ("block", "BAD", ""),
        ("allow", "bad", ""),
        ("maybe", "bat", ""),
        ("block", None, ""),
    ]
    actual = (
        classify_urls(pages_df, create_rule_table(spark, rules)).drop("path").collect()
    )
    assert Counter(map(tuple, actual)) == {
        (None, "a.bad", "bad", "block", None): 2,
        (1, "a.bat", None, "allow", None): 1,
    }


def test_no_pages_and_no_rules(spark):
    assert apply_url_rules(spark, [], []) == []


def test_query_predictions_agree_with_rules(spark, data_root):
    actual = queries.url_verdicts(spark, str(data_root / "sf0.1")).collect()
    matched_rows = [row for row in actual if row.rule]
    assert (
        fmean(
            (row.block_probability > 0.5) == (row.verdict == "block")
            for row in matched_rows
        )
        > 0.95
    )
    assert {row.verdict for row in actual if not row.rule} == {"allow", "block"}
