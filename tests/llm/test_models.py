"""Quality, toxicity and language: held-out accuracy and odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from vendaflow.llm import language, quality, toxicity

# Texts made up for the test.
ODD = [(1, None, "a"), (2, "", "b"), (3, " \n", "c"), (4, "12 !? --", "d"), (5, "x" * 700_000, "e"), (None, "ok", None),
       (5, "x" * 700_000, "e")]
SCHEMA = "doc_id long, text string, score string"


@pytest.fixture(scope="module")
def tables(spark, sf01):
    return [spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels")]


def test_quality_separates_held_out_ratings(spark, tables):
    docs, labels = tables
    held_out = language.in_fold(F.col("doc_id"), 3, 0)
    model = quality.learn_quality(docs, labels.filter(~held_out))
    rows = (quality.keep_good_texts(docs, model).select("doc_id", F.lit(1).alias("kept"))
            .join(labels.filter(held_out), "doc_id", "right").collect())
    right = [bool(r.kept) == bool(r.quality) for r in rows if r.doc_id is not None]
    assert len(right) > 80 and np.mean(right) > 0.95


def test_ordinal_grades_are_ordered():
    # Four grades, made up: the higher, the more of feature 1 and the less of feature 2.
    rng = np.random.default_rng(0)
    grades = rng.integers(0, 4, 800)
    share = np.clip((grades + rng.normal(0, 0.3, 800)) / 4, 0, 1)
    features = [(np.array([1, 2]), np.array([s, 1 - s])) for s in share]
    model = quality.fit_ordinal(features[:600], grades[:600] * 10.0)
    scores = np.array([(model.weights[f[0]] * f[1]).sum() for f in features[600:]]) * quality.SCALE
    tails = model.tails(scores)
    expected = model.grades[0] + tails @ np.diff(model.grades)
    assert (np.diff(model.thresholds) > 0).all() and (np.diff(tails, axis=1) <= 0).all()
    assert np.abs(expected - grades[600:] * 10).mean() < 4


def test_toxicity_ranks_held_out_labels(spark, tables):
    docs, labels = tables
    held_out = language.in_fold(F.col("doc_id"), 3, 1)
    model = toxicity.learn_toxicity(docs, labels.filter(~held_out))
    assert 0 < len(model[0]) < 5000
    rows = toxicity.score_toxicity(docs, model).join(labels.filter(held_out), "doc_id").collect()
    toxic, clean = ([r.score for r in rows if r.toxic == k] for k in (1, 0))
    assert np.mean([a > b for a in toxic for b in clean]) > 0.9
    assert not any(r.predicted for r in rows if r.toxic == 0)


def test_languages_of_held_out_texts(spark, tables):
    docs, _ = tables
    held_out = language.in_fold(F.col("doc_id"), 4, 2)
    model = language.learn_languages(docs.filter(~held_out))
    rows = language.identify_languages(docs.filter(held_out), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


@pytest.mark.parametrize(("copies", "lines"), [(40, 1), (1, 400)])
def test_languages_are_learnt_from_whole_texts(spark, tables, copies, lines):
    # English lines, made up for the test, before every German text: one in many texts, or many in a long one.
    opening = ("This page is part of the open archive and may be copied freely by everyone who names "
               "the authors, the source and the date. ") * lines
    held_out = language.in_fold(F.col("doc_id"), 4, 2)
    docs = tables[0].filter(~held_out)
    if copies == 1:
        docs = docs.groupBy("lang").agg(F.min("doc_id").alias("doc_id"),
                                        F.concat_ws(" ", F.collect_list("text")).alias("text"))
    docs = (docs.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(copies))))
            .select("lang", (F.col("doc_id") * copies + F.col("copy")).alias("doc_id"),
                    F.when(F.col("lang") == "de", F.concat(F.lit(opening), "text")).otherwise(F.col("text")).alias("text")))
    german = tables[0].filter(held_out & (F.col("lang") == "de"))
    found = [r.lang_pred for r in language.identify_languages(german, language.learn_languages(docs)).collect()]
    assert len(found) > 3 and np.mean([f == "de" for f in found]) > 0.9


def test_phrases_equal_a_plain_greedy_parse():
    rng = np.random.default_rng(5)
    sample, text = (rng.integers(97, 101, n).astype(np.uint8) for n in (300, 200))
    symbol = np.zeros(256, np.intp)
    symbol[97:101] = np.arange(1, 5)
    model = language.LanguageModel(["a"], symbol, [language.suffix_automaton(sample, symbol, 5)])
    known, phrases, start = sample.tobytes(), 0, 0
    for end in range(1, len(text) + 1):
        if text[start:end].tobytes() not in known:
            phrases, start = phrases + 1, end - 1
    # The first phrase begins without a break on one side, with one on the other.
    assert abs(model.phrases(text, np.array([0, 200]))[0, 0] - phrases) <= 1


def test_odd_rows_get_defined_results(spark, tables):
    docs, labels = tables
    odd = spark.createDataFrame(ODD, SCHEMA)
    graded = quality.grade_texts(odd, quality.learn_quality(docs, labels)).collect()
    assert [r.top_probability for r in graded][:3] == [0, 0, 0] and len(graded) == len(ODD)
    scored = toxicity.score_toxicity(odd, toxicity.learn_toxicity(docs, labels)).collect()
    assert all(0 <= r.score <= 1 for r in scored) and len({r.score for r in scored[:4]}) == 1
    found = language.identify_languages(odd, language.learn_languages(docs)).collect()
    assert [r.lang_pred for r in found][:4] == ["und"] * 4 and found[4].lang_pred != "und"
    none = labels.limit(0)
    assert quality.keep_good_texts(odd, quality.learn_quality(docs, none)).count() == len(ODD)
    assert toxicity.score_toxicity(odd, toxicity.learn_toxicity(docs, none)).count() == len(ODD)
    empty = language.identify_languages(odd, language.learn_languages(docs.limit(0)))
    assert {r.lang_pred for r in empty.collect()} == {"und"}
