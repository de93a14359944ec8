import hashlib

from finlytics.llm import passages
from tests.llm.rows import documents, prose, stored


def expected(texts):
    """Size, removed bytes, removed runs and digest of the rest, by looking at every string."""
    first, out = {}, {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 49):
            if first.setdefault(data[k:k + 50], i) < i:
                gone[k:k + 50] = b"\1" * 50
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        kept = bytes(c for c, g in zip(data, gone) if not g)
        out[i] = (len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return out


def test_repeated_strings_go(spark, scratch_dir):
    shared = prose(1, 60)
    texts = [None, "", "x" * 49, "x" * 49, "x" * 50, "x" * 50, "x" * 400, "é" * 30, "aé" * 30, shared, shared]
    for i in range(60):
        own = prose(100 + i, 30)
        texts += [own + shared[i:i + 40 + i] + own[:20], own[:80] + "!" + own[81:], prose(300 + i, 4)]
    texts += [("ab" * 20 + "c") * 10, ("ab" * 20 + "c") * 7 + "d", shared[5:] + texts[20]]
    base = stored(spark, f"{scratch_dir}/t", documents=documents(spark, texts))
    rows = {r.doc_id: tuple(r)[1:] for r in passages.repeated_passage_job(spark, base).collect()}
    assert rows == expected(texts)


def test_rows_without_id_come_last(spark):
    text = prose(1, 30)
    docs = spark.createDataFrame([(None, text), (5, text), (5, "other"), (None, None)], "doc_id long, text string")
    rows = [(r.doc_id, r.n_bytes, r.n_removed) for r in passages.without_repeats(docs).collect()]
    size = len(text)
    assert sorted(rows, key=str) == sorted([(None, size, size), (5, size, 0), (5, 5, 0), (None, 0, 0)], key=str)
    assert passages.without_repeats(docs.limit(0)).count() == 0


def test_stored_texts_are_not_shuffled_again(spark):
    docs = spark.createDataFrame([(i, prose(i % 5, 30)) for i in range(20)], "doc_id long, text string")
    plan = passages.without_repeats(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan
    assert plan.count("Exchange hashpartitioning(block") == 1  # the answers


def test_copies_of_frequent_texts_go(spark, monkeypatch):
    monkeypatch.setattr(passages, "FREQUENT", 3)
    texts = [prose(1, 30)] * 9 + [prose(2, 30)] * 2 + ["short"] * 5
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: (r.n_removed, r.n_spans) for r in passages.without_repeats(docs.union(docs)).collect()}
    assert rows == {i: (0, 0) if i in (0, 9) or i > 10 else (len(text), 1) for i, text in enumerate(texts)}
    assert passages.without_repeats(docs.union(docs)).count() == 2 * len(texts)
