import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from fleetpulse.llm.corpus import SCHEMAS
from fleetpulse.llm.pieces import Vocabulary
from fleetpulse.sources.scratch import materialize
from tests.llm.support import EDGE_CASE_TEXTS, generate_text
from tests.support import make_arrow_table, make_df

RNG = random.Random(11)
PASSAGE = generate_text(RNG, 60)
REST = generate_text(RNG, 300)

# "grobnik" is a made-up word that stands in for a toxic term in these tests.
CLEAN_DOCS = {doc_id: generate_text(RNG, 30) for doc_id in range(100)}
TOXIC_DOCS = {
    doc_id: f"grobnik {generate_text(RNG, 30)} grobnik" for doc_id in range(100, 140)
}
DUPLICATE_DOCS = {
    200: CLEAN_DOCS[0].upper(),
    201: f"{generate_text(RNG, 300)}\n{PASSAGE}",
    202: f"{PASSAGE}\n{REST}",
    203: PASSAGE,
}
EDGE_CASE_DOCS = dict(enumerate(EDGE_CASE_TEXTS, 300))
ALL_DOCS = CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | EDGE_CASE_DOCS
ROWS = [
    (doc_id, text, None, "ab"[doc_id % 2], len(text or ""))
    for doc_id, text in ALL_DOCS.items()
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, None, int(doc_id in TOXIC_DOCS)) for doc_id in range(135)]
    for name, rows in (("documents", ROWS), ("labels", labels)):
        pq.write_table(make_arrow_table(SCHEMAS[name], rows), path / f"{name}.parquet")
    return str(path)


def run_stages(spark, docs, source_dir):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(docs := materialize(stage(spark, docs, source_dir)))
    return results


def test_each_stage_applies_its_transform_and_preserves_other_data(spark, folder):
    extra_cols = "score string, row int, size string, copies int, n_removed int, version int, ids string"
    base_rows = [*ROWS, ROWS[1], (None, "no id at all", None, None, None)]
    rows = [(*row, "s", 1, "z", 2, 3, 4, "i") for row in base_rows]
    docs = make_df(spark, f"{SCHEMAS['documents']}, {extra_cols}", rows)
    *filtered, encoded = run_stages(spark, docs, folder)
    assert all(result.dtypes == docs.dtypes for result in filtered)
    non_toxic, doc_deduped, passage_deduped, mixed = (
        Counter(map(tuple, result.collect())) for result in filtered
    )

    assert non_toxic == Counter(row for row in rows if row[0] not in TOXIC_DOCS)
    assert doc_deduped == Counter(
        row for row in non_toxic if row[0] not in (200, 301, 302)
    )
    assert {row[0] for row in doc_deduped - passage_deduped} == {202, 203}
    assert [row[:5] for row in passage_deduped - doc_deduped] == [
        (202, REST, None, "a", len(REST))
    ]
    assert set(mixed) <= set(passage_deduped)
    assert set(mixed.values()) == {1, 2}
    tokenizer = SentencePieceProcessor(model_proto=Vocabulary().model)
    decoded = Counter(
        (row.doc_id, tokenizer.decode(row.ids)) for row in encoded.collect()
    )
    assert decoded == Counter((row[0], row[1] or "") for row in mixed.elements())


def test_drops_toxic_documents_from_unlabelled_batch(spark, folder):
    batch = [
        (900, f"grobnik {CLEAN_DOCS[1]} grobnik", None, "a", 0),
        (100, CLEAN_DOCS[2], None, "a", 0),
    ]
    non_toxic = corpus_pipeline.drop_toxic(
        spark, make_df(spark, SCHEMAS["documents"], batch), folder
    )
    assert list(map(tuple, non_toxic.collect())) == batch[1:]


def test_each_stage_handles_empty_input(spark, folder):
    results = run_stages(spark, make_df(spark, SCHEMAS["documents"], []), folder)
    assert all(result.isEmpty() for result in results)


def test_run_filters_and_tokenizes_documents_end_to_end(spark, folder):
    encoded = corpus_pipeline.run(spark, folder).collect()
    assert (
        set(CLEAN_DOCS)
        <= {row.doc_id for row in encoded}
        <= set(ALL_DOCS) - set(TOXIC_DOCS) - {200, 203}
    )
    assert all(row.ids[-1] == 2 and row.n_tokens == len(row.ids) for row in encoded)


def test_failed_run_resumes_after_last_completed_stage(
    spark, folder, tmp_path, monkeypatch
):
    def keep_even_ids(spark, docs, sf_dir):
        return docs.filter("doc_id % 2 = 0")

    def failing_stage(spark, docs, sf_dir):
        return docs.withColumn("text", F.raise_error("lost").cast("string"))

    def run_pipeline(*stages):
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", list(zip(["first", "second"], stages))
        )
        return corpus_pipeline.run_with_checkpoints(spark, folder, str(tmp_path))

    with pytest.raises(Exception, match="lost"):
        run_pipeline(keep_even_ids, failing_stage)
    results = run_pipeline(failing_stage, corpus_pipeline.encode)
    expected = sorted(doc_id for doc_id in ALL_DOCS if doc_id % 2 == 0)
    assert sorted(row.doc_id for row in results["second"].collect()) == expected
    assert results["first"].columns == ["doc_id", "text", "lang", "source", "n_chars"]
