import numpy as np

from finlytics.llm import search, vectors
from tests.llm.rows import stored

ODD = [(9001, None), (9002, [0.0] * 8), (9003, [1.0] * 7 + [None]), (9004, [float("nan")] * 8),
       (9005, [float("inf")] + [0.0] * 7)]


def embeddings(spark, rows):
    return spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, row string")


def clustered(count):
    """Made-up vectors: groups around random centres, single ones and copies."""
    random = np.random.default_rng(5)
    centres = random.normal(size=(count // 6, 8))
    rows = centres[random.integers(0, len(centres), count)] + random.normal(size=(count, 8)) * 0.12
    rows[-20:] = rows[0]
    return [(i, [float(x) for x in np.float32(row)]) for i, row in enumerate(rows)]


def test_links_and_components(spark, scratch_dir):
    rows = clustered(600)
    base = stored(spark, f"{scratch_dir}/t", embeddings=embeddings(spark, rows + ODD))
    found = {r.vec_id: r for r in vectors.near_duplicate_vectors_job(spark, base).collect()}
    matrix = np.array([v for _, v in rows])
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    links = [found[i].n_links for i in range(len(rows))]
    assert all(n <= m for n, m in zip(links, linked.sum(axis=1)))
    assert sum(links) >= 0.95 * linked.sum()
    component, before = np.arange(len(rows)), None
    while before is None or (before != component).any():
        before = component
        component = np.minimum(before, np.where(linked, before, len(rows)).min(axis=1))
    assert np.mean([found[i].component_id == component[i] for i in range(len(rows))]) >= 0.95
    for i, _ in ODD:
        assert found[i][1:] == (0, i, True)


def test_links_within_a_large_group_of_near_copies(spark):
    random = np.random.default_rng(7)
    rows = random.normal(size=(10_000, 64))
    rows[:3300] = rows[0] + random.normal(size=(3300, 64)) * 0.16
    rows = np.float32(rows)
    found = vectors.near_duplicates(embeddings(spark, [(i, row.tolist()) for i, row in enumerate(rows)]))
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.95).sum() - len(rows)
    assert 0.9 * linked <= found.agg({"n_links": "sum"}).first()[0] <= 1.0001 * linked


def test_no_vectors(spark):
    assert vectors.near_duplicates(embeddings(spark, [])).count() == 0
    assert [tuple(r) for r in vectors.near_duplicates(embeddings(spark, ODD[:2])).orderBy("vec_id").collect()] == [
        (9001, 0, 9001), (9002, 0, 9002)]


def test_top_products_are_exact(spark, scratch_dir):
    rows = clustered(500)
    base = stored(spark, f"{scratch_dir}/t", embeddings=embeddings(spark, rows + [ODD[0], *ODD[2:]]))
    found = search.top_products_job(spark, base).collect()
    whole = np.floor(256 * np.array([v for _, v in rows])).astype(np.int64)
    expected = set()
    for q in range(0, len(rows), 50):
        scores = whole @ whole[q]
        best = sorted((-s, i) for i, s in enumerate(scores.tolist()) if i != q)[:5]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_fewer_rows_than_asked_for(spark, scratch_dir):
    base = stored(spark, f"{scratch_dir}/t", embeddings=embeddings(spark, [(0, [1.0, 2.0]), (1, [3.0])]))
    assert [tuple(r) for r in search.top_products_job(spark, base).collect()] == [(0, 1, 1, 256 * 768)]
    empty = stored(spark, f"{scratch_dir}/e", embeddings=embeddings(spark, []))
    assert search.top_products_job(spark, empty).count() == 0


def test_repeated_rows_fill_one_rank(spark):
    rows = [(i, [float(i), 1.0]) for i in range(20)] + [(19, [19.0, 1.0]), (18, [18.0, 1.0])] * 5 + [(None, [99.0, 1.0])]
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    found = search.top_inner_products(table.where("id = 19"), table, 5).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.id) for r in found] == [(19, k, 19 - k) for k in range(1, 6)]
