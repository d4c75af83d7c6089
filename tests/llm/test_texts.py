"""Benchmark items in documents, archives and token ids."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from vendaflow.llm import decontaminate, pieces, warc

# Questions and documents made up for the test.
ITEMS = [(1, "Anna walks 12 km in 3 hours. How far does Anna walk in 5 hours at the same steady speed?"),
         (2, "If Tom pays Mary 7 dollars and Mary pays Tom 2 dollars, how much has Mary gained in the end?"),
         (3, "too short"), (4, None), (5, "")]
DOCS = [
    (10, "Intro text. Peter walks 15 miles in 4 days. How far does Peter walk in 9 days at the same steady speed? Bye."),
    (11, "So if Jack pays Jill 70 euros and Jill pays Jack 1 euros, how much has Jill gained in the end?"),
    (12, "So if Jack pays Jill 70 euros and Bill pays Fred 1 euros, how much has Greg gained in the end?"),
    (13, "Somebody walks in the park for hours at the same steady speed, and nothing else happens there."),
    (14, None), (15, ""), (16, "if Tom pays"), (None, "nothing to see here at all, my friend")]


def test_reparameterised_items_are_found(spark):
    docs = spark.createDataFrame([(*d, "x") for d in DOCS], "doc_id long, text string, total string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_benchmark_items(docs, items).collect()}
    assert found == {(10, 1), (11, 2)}
    left = decontaminate.drop_contaminated(docs, items)
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 12, 13, 14, 15, 16] and left.columns == docs.columns
    assert decontaminate.find_benchmark_items(docs, items.limit(0)).count() == 0
    assert decontaminate.find_benchmark_items(docs.limit(0), items).count() == 0


def pairs(spark, docs, items):
    docs = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    items = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r.doc_id, r.item_id) for r in decontaminate.find_benchmark_items(docs, items).collect()}


def test_verbatim_copies_of_any_item_are_found(spark):
    # Items made up for the test: titles, capitals, few words, scripts without spaces.
    items = ["The Old Grey Heron Sleeps Near Quiet Water", "NAME ALL SEVEN HILLS OF THE OLD TOWN NOW", "Define osmosis",
             "水的沸点是多少度？", "น้ำเดือดที่กี่องศา", "Qui a peint «la Joconde»"]
    docs = [f"see {i}, or not" if i.isascii() else f"我们问{i}然后回答" for i in items]
    assert pairs(spark, [*docs, "define the osmosis", "水的沸点", "the old heron", "?!"], [*items, "?!"]) == {
        (k, k) for k in range(len(items))}


def test_items_of_few_words_drop_nothing(spark):
    docs = spark.createDataFrame([(1, "a week in Paris and Rome"), (2, "the hills of the old town of Paris")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "Paris"), (2, "hills of the old town")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.too_short) for r in decontaminate.find_benchmark_items(docs, items).collect()}
    assert found == {(1, 1, True), (2, 1, True), (2, 2, False)}
    assert [r.doc_id for r in decontaminate.drop_contaminated(docs, items).collect()] == [1]


def test_numbers_may_coincide_or_part(spark):
    # Questions made up for the test.
    items = ["A box holds 3 red and 3 blue pens while another box holds nothing at all",
             "A rope is cut into 3 long and 5 short parts before lunch on a rainy day"]
    docs = ["A box holds 4 red and 5 blue pens while some crate stays empty",
            "A rope is cut into 4 long and 4 short parts, then thrown away"]
    assert pairs(spark, docs, items) == {(0, 0), (1, 1)}


def test_a_part_of_a_long_passage_is_found(spark):
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
    docs = [" ".join(["before", *words[90:190], "after"]), " ".join(words[90:102])]
    assert pairs(spark, docs, [" ".join(words)]) == {(0, 0)}


def test_verbatim_items_equal_a_plain_search(spark, sf01):
    docs, items = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "benchmark"))
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_benchmark_items(docs, items).collect()}
    texts = {r.item_id: " ".join(r.text.split()) for r in items.collect()}
    plain = {(d.doc_id, i) for d in docs.collect() for i, t in texts.items() if t in " ".join(d.text.split())}
    assert plain and plain <= found and len(found - plain) <= 0.1 * len(plain)


PAGES = [(3, "http://a/\r\nx y", "z" * 1000), (9, None, "z" * 1000), (-5, "http://é/%20", "z" * 1000), (4, "u", "short"),
         (8, "u", "short"), (2**62, "", None), (None, "n", "z" * 1000), (7, "big", "\r\n\r\nWARC/1.1" * 50_000)]


def test_archive_round_trip(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    hashes = []
    for run, parts in (("a", 1), ("b", 5)):
        manifest = warc.write_archive(pages.repartition(parts), str(tmp_path / run), shard_bytes=2000, file_bytes=300)
        names = sorted(r.name for r in manifest.collect())
        assert len(names) > 3 and sorted(n for n in os.listdir(tmp_path / run) if n.endswith(".gz")) == names
        hashes.append([hashlib.sha256((tmp_path / run / n).read_bytes()).hexdigest() for n in names])
    assert hashes[0] == hashes[1]
    read = {r.page_id: r for r in warc.read_archive(spark, str(tmp_path / "a")).collect()}
    assert set(read) == {p[0] for p in PAGES}
    for page, _, html in PAGES:
        body, row = (html or "").encode(), read[page]
        revisit = 9 if page in (3, -5) else None
        assert (row.payload_bytes, row.payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 9) if revisit else ("response", None))
        assert row.payload is None if revisit else bytes(row.payload) == body
    assert warc.write_archive(pages.limit(0), str(tmp_path / "c")).count() == 0
    assert warc.read_archive(spark, str(tmp_path / "c")).count() == 0


def test_many_files_are_read_by_many_tasks_whatever_the_ids(spark, tmp_path):
    """One id far from all others leaves the shards of the others as they were."""
    shards = {}
    for outlier in (900, 10**18):
        pages = spark.createDataFrame([(i, "u", f"{i} " * 100) for i in [*range(800), outlier]],
                                      "page_id long, url string, html string")
        folder = str(tmp_path / str(outlier))
        shards[outlier] = warc.write_archive(pages, folder, shard_bytes=40_000).count()
        read = warc.read_archive(spark, folder).withColumn("task", F.spark_partition_id()).collect()
        assert {r.page_id for r in read} == {*range(800), outlier} and len(read) == 801
        assert len({r.task for r in read}) == shards[outlier]
    assert shards[900] > 15 and abs(shards[10**18] - shards[900]) <= 1


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def whole_viterbi(model, text):
    """The best score of any segmentation, with the whole table in memory."""
    best = [0.0] + [float("-inf")] * len(text)
    for i in range(len(text)):
        for j in range(i + 1, min(len(text), i + model.longest) + 1):
            gain = model.pieces.get(text[i:j], (None,))[0]
            if gain is None and j == i + 1:
                gain = model.fallback * len(text[i].encode())
            if gain is not None:
                best[j] = max(best[j], best[i] + gain)
    return best[-1]


def test_streaming_search_is_optimal_and_commits_early(spark, model_file):
    model = pieces.PieceModel(pieces.read_model(spark, model_file))
    rng = random.Random(1)
    for _ in range(60):
        text = pieces.SPACE + "".join(rng.choice("theraniosé日x") for _ in range(rng.choice([5, 40, 300])))
        ids = list(model.stream(text))
        bytes_ = set(model.byte_ids.values())
        score = sum(model.fallback if i in bytes_ else model.pieces[model.surface[i]][0] for i in ids)
        assert abs(score - whole_viterbi(model, text)) < 1e-6 and ids == list(model.stream([text]))
    taken = []
    stream = model.stream(taken.append(c) or c for c in "there is no end " * 1000)
    next(stream)
    assert len(taken) < 100


def test_tokens_decode_to_the_same_text(spark, sf001, model_file):
    model = pieces.read_model(spark, model_file)
    texts = ["", " ", "  a  b ", "▁", "a▁ ▁▁b", "\0\r\n\t", "日本語\U0001F600", "x" * 100_000, None]
    texts += [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    docs = spark.createDataFrame([(t, "old") for t in texts], "text string, decoded string")
    rows = pieces.decode_tokens(pieces.encode_texts(docs, model), model).collect()
    assert sorted(r.decoded for r in rows) == sorted(t or "" for t in texts)
    assert all(r.decoded == (r.text or "") for r in rows)


def test_ids_are_those_of_the_streaming_search(spark, model_file):
    """Stretches that are searched together, alone or from memory have the same ids, on a best path."""
    model = pieces.PieceModel(pieces.read_model(spark, model_file))
    spelled_in_bytes = set(model.byte_ids.values())
    rng = random.Random(4)
    letters = "etaoinsrhldETAé.,;\n\n    0123日\t"
    texts = ["".join(rng.choice(letters) for _ in range(rng.choice([1, 3, 30, 300]))) for _ in range(300)]
    texts += ["", "\n", " \n ", "a" * 200, "the end\nof the\n\nline", "internationalization of uncharacteristically"]
    for batch in (texts[:100], texts, texts[::-1]):
        for text, ids in zip(batch, model.encode(batch)):
            spelled = pieces.SPACE + text.replace(" ", pieces.SPACE) if text else ""
            assert ids.tolist() == [i for s in model.stretch.findall(spelled) for i in model.stream([s])]
            score = sum(model.fallback if i in spelled_in_bytes else model.pieces[model.surface[i]][0] for i in ids.tolist())
            assert abs(score - whole_viterbi(model, spelled)) < 1e-6
    assert model.trie.search([]) == []
