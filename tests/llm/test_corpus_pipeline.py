"""The pipeline's stages one by one over odd documents, and all of them together."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.test_dedup import brute_components

# Documents made up for the test; the last columns have names that the stages use themselves.
COLUMNS = ("doc_id long, text string, lang string, source string, n_chars int, id long, keep_id string, _id int, "
           "component_id int, token_ids string, expected_grade int, c0 int, label string, at int")
PROSE = "The river was high after the rain, and the old bridge near the mill had to be closed for a whole week."
ITEM = "A farmer sells 12 apples and 7 pears at the market. How many pieces of fruit does the farmer sell in total?"
TEXTS = [(1, PROSE), (2, PROSE), (3, PROSE + " Nobody minded."), (4, f"So. {ITEM} Think."), (5, None), (6, ""),
         (7, " \n\t"), (8, "x" * 300_000), (9, (PROSE + " ") * 3000), (None, "A text without an id stays apart."),
         (None, None), (10, "12 34 !?"), (10, "12 34 !?")]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, None, None, 1, "k", 2, 3, "t", 4, 5, "l", 6) for i, t in TEXTS]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, 1, 0), (3, 1, 0), (10, 0, None), (8, 0, 1), (99, None, 1)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None), (None, "")],
                          "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


# How many of the odd documents each stage leaves.
LEFT = {
    "exact duplicates": {1: 0, 2: 1, 5: 0, 6: 1, 7: 1, 10: 1},
    "near duplicates": {1: 1, 2: 0, 3: 0, 7: 1, 8: 1, 10: 2},
    "benchmark leaks": {1: 1, 2: 1, 4: 0, 5: 1, 9: 1, 10: 2, None: 2},
    "quality": {1: 1, 2: 1, 3: 1, 5: 0, 6: 0, 8: 0, 10: 0},
}


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1], ids=[s[0] for s in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_columns_and_choose_rows(spark, docs, folder, name, stage):
    left = stage(spark, docs, folder)
    assert left.schema.simpleString() == docs.schema.simpleString()
    rows = left.collect()
    assert {i: sum(r.doc_id == i for r in rows) for i in LEFT[name]} == LEFT[name]
    assert all(tuple(r)[5:] == (1, "k", 2, 3, "t", 4, 5, "l", 6) for r in rows)
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_last_stage_encodes_every_row(spark, docs, folder):
    rows = corpus_pipeline.encode(spark, docs, folder).collect()
    assert len(rows) == len(TEXTS) and all(r.n_tokens == len(r.token_ids) for r in rows)
    assert sum(r.n_tokens == 0 for r in rows) == 3
    assert corpus_pipeline.encode(spark, docs.limit(0), folder).count() == 0


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_all_stages_leave_no_copies(spark, request, tables):
    path = request.getfixturevalue(tables)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    kept = [r.doc_id for r in corpus_pipeline.run(spark, path).collect()]
    assert kept and len(kept) == len(set(kept)) and set(kept) <= set(texts)
    alone = brute_components([(i, texts[i]) for i in kept], 5)
    assert all(root == i for i, (_, root, _) in alone.items())
