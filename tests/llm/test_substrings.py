import random
from collections import Counter

import pytest

from fleetpulse.llm import queries
from fleetpulse.llm.substrings import remove_duplicate_spans, find_duplicate_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    digest,
    generate_text,
    read_table_rows,
    split_words,
)
from tests.support import make_df, collect_sorted_rows, run_sql


def reference_deduplicated_words(rows, window):
    """Yield (doc_id, word count, removed count, remaining text) for each row.

    A word is removed if a window covering it also occurs in a document with a smaller id.
    """
    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: r[0]
    ):
        words = split_words(text)
        for start in range(len(words) - window + 1):
            min_doc_ids.setdefault(tuple(words[start : start + window]), doc_id)
    for doc_id, text in rows:
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (
                doc_id is not None
                and min_doc_ids[tuple(words[start : start + window])] < doc_id
            ):
                removed.update(range(start, start + window))
        remaining_words = [word for pos, word in enumerate(words) if pos not in removed]
        yield doc_id, len(words), len(removed), " ".join(remaining_words)


def generate_overlapping_corpus(seed):
    """Generate documents that share passages, using tiny vocabularies to force graph cycles."""
    rng = random.Random(seed)
    texts = [
        generate_text(rng, rng.randrange(120), rng.choice([1, 2, 2, 3, 500]))
        for _ in range(80)
    ]
    for _ in range(160):
        sources = [rng.choice(texts).split() for _ in range(rng.randint(1, 3))]
        excerpts = [
            words[rng.randrange(10) : rng.randrange(10, 90)] for words in sources
        ]
        texts.append(
            rng.choice([" ", "\n", " \t"]).join(sum(excerpts, []) * rng.randint(1, 2))
        )
    texts += EDGE_CASE_TEXTS * 2
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    return [
        *rows,
        rows[0],
        rows[100],
        (rows[1][0], texts[90]),
        (None, texts[85]),
        (None, None),
    ]


@pytest.mark.parametrize("window", [2, 5, 13])
def test_removal_matches_brute_force(spark, window):
    rows = generate_overlapping_corpus(window)
    cleaned = remove_duplicate_spans(
        make_df(spark, TEXTS_SCHEMA, rows).repartition(3), window
    ).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_removed, " ".join(split_words(r.text)))
        for r in cleaned
    ]
    assert Counter(actual) == Counter(reference_deduplicated_words(rows, window))


def test_reports_shared_passage_as_one_span_with_its_source(spark):
    rng = random.Random(1)
    passage = generate_text(rng, 200)
    rows = [
        (doc_id, f"{generate_text(rng, doc_id)} {passage} {generate_text(rng, 9)}")
        for doc_id in (7, 3, 20)
    ]
    spans = (
        find_duplicate_spans(make_df(spark, TEXTS_SCHEMA, rows))
        .drop("version")
        .collect()
    )
    assert sorted(map(tuple, spans)) == [(7, 7, 200, 3, 3), (20, 20, 200, 3, 3)]


def test_preserves_whitespace_and_extra_columns(spark):
    schema = "doc_id int, text string, n_words string, spans int, row int, version int"
    texts = {1: "a b c", 2: "  é\n\nx\ta  b c\ny \n", 3: None, 4: " a b c"}
    rows = [(doc_id, text, "old", 5, 6, 7) for doc_id, text in texts.items()]
    assert sorted(
        map(tuple, remove_duplicate_spans(make_df(spark, schema, rows), 3).collect())
    ) == [
        (1, "a b c", 3, 5, 6, 7, 0),
        (2, "  é\n\nx\ty \n", 6, 5, 6, 7, 3),
        (3, None, 0, 5, 6, 7, 0),
        (4, " ", 3, 5, 6, 7, 3),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_tables_without_words(spark, rows):
    cleaned = remove_duplicate_spans(make_df(spark, TEXTS_SCHEMA, rows)).collect()
    assert sorted(map(tuple, cleaned)) == [(*row, 0, 0) for row in rows]


def test_query_matches_brute_force_and_reference_sql(spark, data_root):
    folder = data_root / "sf0.01"
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(folder, "documents")
    ]
    expected = [
        (*fields, digest(text))
        for *fields, text in reference_deduplicated_words(rows, 13)
    ]
    actual = queries.substring_dedup(spark, str(folder)).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)
    assert sorted(map(tuple, actual)) == collect_sorted_rows(
        run_sql(folder, queries.SUBSTRING_DEDUP_SQL)
    )
