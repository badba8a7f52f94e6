"""Every corpus job on empty tables, and on rows with NULLs, copies, clashing columns and a very long text."""

from __future__ import annotations

import pytest

import corpus_pipeline
from depotlens.llm import html_text, infilling, licences, mixing, packing, pii, quality, sampling, simhash, tokens, toxicity, warc

DOCS = "doc_id long, text string, lang string, source string, n_chars long, id string, size int, fingerprint int"
LABELS = "doc_id long, quality int, toxic int"
PAGES = "page_id long, url string, html string, payload int"
# made up for the tests
ROWS = [
    (1, "one two three four five six", "en", "a", 27, "x", 1, 1),
    (1, "one two three four five six", "en", "a", 27, "x", 1, 1),
    (1, "another text under the same id", "en", "a", 30, "x", 1, 1),
    (2, None, None, None, None, None, None, None),
    (None, "no id here", "en", "a", 10, "x", 1, 1),
    (3, "", "en", "b", 0, "x", 1, 1),
    (4, " \n\t ", "xx", "b", 4, "x", 1, 1),
    (5, "word " * 30_000, "en", "b", 150_000, "x", 1, 1),
]
JOBS = {
    "groups": simhash.document_groups,
    "licences": licences.document_licences,
    "toxicity": toxicity.toxic_documents,
    "fingerprints": sampling.document_fingerprints,
    "mix": mixing.source_mix,
    "quality": quality.document_quality,
    "personal data": pii.personal_data,
    "fill in the middle": infilling.infilled_documents,
    "tokens": tokens.document_tokens,
}


@pytest.fixture(scope="module", params=["empty", "odd"])
def folder(spark, request, tmp_path_factory):
    path, odd = str(tmp_path_factory.mktemp(request.param)), request.param == "odd"
    spark.createDataFrame(ROWS if odd else [], DOCS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (3, None, None), (5, 0, 1)] if odd else [], LABELS).write.parquet(f"{path}/labels.parquet")
    pages = [(1, "u", "<p>a"), (1, "u", "<p>a"), (2, None, None), (None, "v", ""), (3, "w", "<p>a")]
    spark.createDataFrame([(*p, 0) for p in pages] if odd else [], PAGES).write.parquet(f"{path}/pages.parquet")
    return path, len(ROWS) if odd else 0, len(pages) if odd else 0


@pytest.mark.parametrize("job", JOBS)
def test_every_document_has_a_row(spark, folder, job):
    rows = JOBS[job](spark, folder[0]).collect()
    assert len(rows) == folder[1]
    assert sorted(r["doc_id"] or 0 for r in rows) == sorted(r[0] or 0 for r in ROWS)[: folder[1]]


def test_every_page_has_a_row(spark, folder):
    assert html_text.page_texts(spark, folder[0]).count() == folder[2]
    records = warc.page_archive(spark, folder[0]).collect()
    assert len(records) == folder[2]
    assert sum(r["record_type"] == "response" for r in records) == (2 if folder[2] else 0)


def test_packing_keeps_every_word(spark, folder):
    pieces = packing.training_sequences(spark, folder[0]).collect()
    assert sum(p["n_words"] for p in pieces) == (6 + 6 + 6 + 3 + 30_000 if folder[1] else 0)


def test_stages_return_the_columns_of_documents(spark, folder):
    docs = spark.read.parquet(f"{folder[0]}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder[0]).columns == docs.columns, name
    left = corpus_pipeline.run(spark, folder[0])
    assert (left.count() > 0) == (folder[1] > 0)
