import numpy as np
import pyarrow as pa

from finlytics.llm import quality
from tests.llm.rows import documents, prose, stored


def made_up(seed):
    """Prose in lines; every third text is spoilt by symbols, shouting or repetition."""
    lines = [prose(100 * seed + k, 9).replace("1", "") + "." for k in range(2 + seed % 7)]
    spoilt = {0: lambda x: x.replace(" ", "### "), 3: str.upper, 6: lambda x: "word " * 9}
    return "\n".join(map(spoilt[seed % 9], lines)) if seed % 3 == 0 else "\n".join(lines)


def test_held_out_quality(spark, scratch_dir):
    texts = [made_up(i) for i in range(600)] + [None, "", "\n", made_up(0) * 200]
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(600)] + [(None, 1, 0), (5000, 0, 0), (7, None, 0)],
                                   "doc_id long, quality int, toxic int")
    base = stored(spark, f"{scratch_dir}/t", documents=documents(spark, texts), labels=labels)
    rows = {r.doc_id: r for r in quality.quality_job(spark, base).collect()}
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows.values())
    out = [r for i, r in rows.items() if i < 600 and r.held_out]
    assert len(out) > 80
    assert np.mean([r.predicted == int(r.doc_id % 3 > 0) for r in out]) >= 0.97
    assert rows[603].predicted == 0


def test_without_labels_nothing_is_learnt(spark, scratch_dir):
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    base = stored(spark, f"{scratch_dir}/t", documents=documents(spark, ["a", None]), labels=labels)
    assert [r.score for r in quality.quality_job(spark, base).collect()] == [0.5, 0.5]


def test_marginals_equal_sum_over_all_states():
    field = quality.LineField(np.zeros((1, 1)), np.zeros((3, 2)), agree=0.7)
    evidence, first = np.array([0.3, -1.2, 0.8, 2.0]), np.array([0, 3, 4])
    expected = []
    for a, b in ((0, 3), (3, 4)):
        total, good = 0.0, np.zeros(b - a)
        for bits in np.ndindex(*[2] * (b - a)):
            states = np.array(bits)
            weight = np.exp(states @ evidence[a:b] + 0.7 * (states[1:] == states[:-1]).sum())
            total, good = total + weight, good + weight * states
        expected += list(good / total)
    assert np.allclose(field.marginals(evidence, first), expected)


def test_lines_are_those_of_split():
    texts = ["", None, "a\n\nb b", "\n", "x" * 5]
    _, length, first = quality.line_features(pa.array(texts))
    lines = [(t or "").split("\n") for t in texts]
    assert np.diff(first).tolist() == [len(x) for x in lines]
    assert length.tolist() == [len(x) for some in lines for x in some]
