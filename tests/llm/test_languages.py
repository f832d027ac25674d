"""Test language identification against a pure-Python reference model and on held-out documents."""

import math
from collections import Counter, defaultdict
from statistics import fmean

import pytest
import regex
from pyspark.sql import functions as F

from fleetpulse.llm import queries
from fleetpulse.llm.languages import fit_languages, identify_languages
from fleetpulse.sources.scratch import Scratch
from tests.llm.support import EDGE_CASE_TEXTS, TEXTS_SCHEMA, read_table_rows
from tests.support import make_df, collect_sorted_rows

LABELLED_SCHEMA = "text string, lang string"

# Synthetic training sentences.
TRAINING_ROWS = [
    (
        "The children were walking through the woods, and the weather was getting colder.",
        "en",
    ),
    ("Nothing in the house was working this morning", "en"),
    ("Die Kinder gingen durch den Wald, und das Wetter wurde schlechter.", "de"),
    ("Les enfants marchaient dans la forêt, où il faisait déjà froid", "fr"),
    ("Дети шли через лес", "ru"),
    ("unlabelled", None),
    (None, "xx"),
    ("1 2 3", "yy"),
]


def tokenize_words(text):
    return regex.findall(
        r"\p{L}[\p{L}\p{M}]*", "".join(char.lower()[0] for char in text or "")
    )


def extract_ngrams(word, order):
    padded = f" {word} " if order > 1 else word
    return (
        [padded[i : i + order] for i in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def reference_prediction(text, training_rows):
    counts = defaultdict(lambda: defaultdict(Counter))
    for training_text, lang in training_rows:
        for word in tokenize_words(training_text) if lang else []:
            for order in range(5):
                counts[order][lang].update(extract_ngrams(word, order))
    languages = sorted(counts[0], key=lambda lang: (-counts[0][lang].total(), lang))

    def log_frequency(feature, order, lang):
        lang_counts = counts[order][lang]
        unseen_freq = 0.5 / sum(counter.total() for counter in counts[order].values())
        return math.log(lang_counts[feature] / lang_counts.total() or unseen_freq)

    scores = dict.fromkeys(languages, 0.0)
    word_counts = Counter(tokenize_words(text))
    for word, n in word_counts.items():
        for order in (0, 4, 3, 2, 1):
            vocabulary = set().union(*counts[order].values())
            known_ngrams = [
                feature
                for feature in extract_ngrams(word, order)
                if feature in vocabulary
            ]
            for lang in languages if known_ngrams else []:
                scores[lang] += n * fmean(
                    log_frequency(ngram, order, lang) for ngram in known_ngrams
                )
            if known_ngrams:
                break
    if not word_counts:
        return "und", 0.0
    best = max(languages, key=scores.get)
    return best, 1 / sum(
        math.exp((score - scores[best]) / word_counts.total())
        for score in scores.values()
    )


@pytest.fixture(scope="module")
def model(spark):
    with Scratch(spark) as scratch:
        yield fit_languages(
            make_df(spark, LABELLED_SCHEMA, TRAINING_ROWS).withColumn("n", F.lit(9)),
            scratch,
        )


def test_predictions_match_reference_regardless_of_broadcast_limit(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "THE Wald",
        "thinking",
        "Wetterkinder und",
        "лесной",
        "ê",
        "漢字",
        "4 %",
    ]
    texts += ["\u0301 4", "\u0301fore\u0302t"]
    documents = make_df(spark, TEXTS_SCHEMA, enumerate(texts))
    predictions = collect_sorted_rows(identify_languages(documents, model))
    for (_, lang, score), text in zip(predictions, texts, strict=True):
        expected = reference_prediction(text, TRAINING_ROWS)
        assert (lang, score) == (
            expected[0],
            pytest.approx(expected[1], abs=1e-3),
        ), text
    assert (
        collect_sorted_rows(identify_languages(documents.repartition(3), model, 400))
        == predictions
    )


def test_unseen_words_back_off_to_shorter_ngrams(spark, model):
    expected = {
        "forêts": "fr",
        "schlecht": "de",
        "лесной": "ru",
        "ê": "fr",
        "漢": "en",
        "42": "und",
    }
    predictions = identify_languages(
        make_df(spark, TEXTS_SCHEMA, enumerate(expected)), model
    )
    assert [row[1] for row in collect_sorted_rows(predictions)] == list(
        expected.values()
    )
    assert model.languages == ["en", "de", "fr", "ru"]


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark, model):
    rows = [
        (1, "the woods"),
        (1, "the woods"),
        (1, "den Wald"),
        (None, "la forêt"),
        (None, None),
    ]
    colliding_cols = dict.fromkeys(
        ["lang", "lang_pred", "score", "feature", "version"], F.lit("ru")
    )
    predictions = identify_languages(
        make_df(spark, TEXTS_SCHEMA, rows).withColumns(colliding_cols), model
    )
    expected = [(None, "fr"), (None, "und"), (1, "de"), (1, "en"), (1, "en")]
    assert collect_sorted_rows(predictions, "doc_id", "lang_pred") == expected


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert identify_languages(make_df(spark, TEXTS_SCHEMA, []), model).isEmpty()
    with Scratch(spark) as scratch:
        empty_model = fit_languages(make_df(spark, LABELLED_SCHEMA, []), scratch)
        predictions = identify_languages(
            make_df(spark, TEXTS_SCHEMA, [(1, "words")]), empty_model
        )
        assert collect_sorted_rows(predictions) == [(1, "und", 0.0)]


def test_predictions_are_accurate_on_held_out_documents(spark, data_root):
    source_dir = data_root / "sf0.01"
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(source_dir, "documents")
    }
    predictions = queries.language_predictions(spark, str(source_dir)).collect()
    assert len(predictions) == len(labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (
        fmean(
            row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
        )
        > 0.95
    )
