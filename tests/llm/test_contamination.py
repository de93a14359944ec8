"""Benchmark passages found in documents, against a search of every place."""

import hashlib
import random
import re

import pytest

from finlytics.llm import contamination
from tests.llm.rows import WORDS, documents, prose, stored


def words(text):
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(text, items, width=10):
    """Number of words, numbers of the hit words, and items found, by trying every place."""
    own, hit, found = words(text), set(), set()
    for item, body in items:
        theirs = words(body)
        length = min(width, len(theirs))
        windows = {tuple(theirs[i:i + length]) for i in range(len(theirs) - length + 1)} if theirs else set()
        for i in range(len(own) - length + 1):
            if tuple(own[i:i + length]) in windows:
                hit.update(range(i, i + length))
                if item is not None:
                    found.add(str(item))
    return len(own), hit, found


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts and items: shared passages, short and repeated items, odd rows."""
    pick = random.Random(5)
    items = [(i, prose(900 + i, 30)) for i in range(12)]
    items += [(3, prose(903, 30)), (20, "Übung macht, MEISTER"), (21, None), (22, ""), (23, "--- !"),
              (24, items[0][1] + " and more of it"), (None, prose(990, 25)), (25, "stone stone " * 30),
              (26, "zebra"), (27, prose(991, 400))]
    texts = [prose(i, 60) for i in range(10)]
    for i in range(30):
        body = words(pick.choice(items)[1] or "nothing")
        cut = pick.randrange(len(body))
        texts.append(f"{prose(50 + i, pick.randrange(9))} {'; '.join(body[cut:cut + pick.randrange(1, 26)]).upper()} "
                     f"{prose(80 + i, pick.randrange(9))}")
    texts += [None, "", " . ", "stone " * 700, "übung\nmacht meister", "a zebra", prose(990, 25), prose(991, 400),
              " ".join(pick.choice(WORDS) for _ in range(20000)) + " " + prose(907, 30)]
    return texts, items


def found_rows(docs, items, **options):
    return {r["id"]: r for r in contamination.with_benchmark_passages(docs, items, **options)
            .selectExpr("row.doc_id as id", "found.*").collect()}


@pytest.mark.parametrize("part_words", [1 << 20, 150])
def test_hits_equal_a_search_of_every_place(spark, corpus, part_words):
    texts, items = corpus
    rows = found_rows(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"),
                      part_words=part_words)
    for i, text in enumerate(texts):
        n_words, hit, found = expected(text, items)
        assert rows[i]["n_words"] == n_words
        assert [n for s in rows[i]["spans"] for n in range(s["start"], s["end"])] == sorted(hit)
        assert set(rows[i]["items"]) == found


def test_long_items_are_found_across_cuts(spark, corpus, monkeypatch):
    monkeypatch.setattr(contamination, "PIECE_WORDS", 7)
    texts, items = corpus
    search = contamination.PassageSearch([], 10)
    assert search.search([b"no benchmark"], None).to_pylist() == [{"n_words": 2, "spans": [], "items": []}]
    cut = [p for text, name in [(prose(991, 400), "27")] for p in _cut(text, name)]
    found = contamination.PassageSearch(cut, 10).search([prose(991, 400).encode()], None).to_pylist()[0]
    assert found["spans"] == [{"start": 0, "end": 400}] and found["items"] == ["27"]


def _cut(text, name):
    import pyarrow as pa
    batch = pa.RecordBatch.from_pydict({"item": [name], "text": [text]})
    for piece in contamination._pieces(10)(iter([batch])):
        yield piece["item"][0].as_py(), piece["words"][0].as_py()


def test_query_and_empty_tables(spark, corpus, scratch_dir):
    texts, items = corpus
    items = spark.createDataFrame(items, "item_id long, text string")
    base = stored(spark, scratch_dir, documents=documents(spark, texts), benchmark=items)
    rows = {r["doc_id"]: r for r in contamination.contamination_job(spark, base).collect()}
    for i, text in enumerate(texts):
        n_words, hit, found = expected(text, [tuple(r) for r in items.collect()])
        assert (rows[i]["n_words"], rows[i]["n_hit"], rows[i]["n_items"]) == (n_words, len(hit), len(found))
        assert rows[i]["items_sha256"] == hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert rows[i]["contaminated"] == bool(hit)
    assert found_rows(documents(spark, []), items) == {}
    assert found_rows(documents(spark, texts[:2]), items.limit(0))[1]["n_words"] == 60
