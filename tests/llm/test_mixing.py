from collections import defaultdict

import pytest

from finlytics.llm import mixing
from tests.llm.rows import documents, prose, stored


def expected_targets(sizes, weights=(3, 1, 2), total=1.5, most=2.0):
    """Share by weight, cut what is above the cap and share the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, open_ = dict.fromkeys(names, 0.0), {s for s in names if sizes[s]}
    left = total * sum(sizes.values())
    while open_ and left > 1e-9:
        share = left / sum(weight[s] for s in open_)
        for s in open_:
            target[s] += share * weight[s]
        left = 0.0
        for s in list(open_):
            if target[s] >= most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                open_.remove(s)
    return target


def test_mix_meets_targets(spark, scratch_dir):
    texts = [None, "", " \t\n"] + [prose(i, 5 + i % 40) for i in range(600)]
    sources = {i: [None, "a", "b", "B", "ü", "blank"][i % 5] for i in range(3, 603)} | {0: "empty"}
    base = stored(spark, f"{scratch_dir}/t", documents=documents(spark, texts, sources))
    rows = mixing.source_mix_job(spark, base).collect()
    again = mixing.source_mix_job(spark, base).collect()
    assert sorted(rows) == sorted(again)
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in rows:
        source = sources.get(r.doc_id, f"s{r.doc_id % 3}")
        assert r["size"] == len((texts[r.doc_id] or "").split())
        assert r.taken in (0, r["size"], 2 * r["size"])
        sizes[source] += r["size"]
        taken[source] += r.taken
        targets[source] = r.target
    assert len(rows) == len(texts)
    for source, target in expected_targets(sizes).items():
        assert targets[source] == pytest.approx(target)
        assert abs(taken[source] - target) <= 45


def test_mix_repeats_whole_rows(spark):
    docs = documents(spark, [prose(i, 20) for i in range(60)] + [None])
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    counts = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert set(counts.values()) <= {1, 2}
    assert mixing.mix_sources(docs.limit(0)).count() == 0
