import hashlib
from collections import Counter

import numpy as np

from finlytics.llm import lines
from tests.llm.rows import documents, prose, stored

WHITE = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(WHITE))


def made_up_texts():
    texts = [None, "", "\n\n", "ÄÖ\nShared LINE\n", prose(0, 3000)]
    for i in range(40):
        own = [prose(10 * i + k, 4) for k in range(3)]
        texts.append("\n".join([own[0], " shared Line\t" * 1, own[1], "ten times" if i < 10 else own[2],
                                "nine times" if i < 9 else "", " Shared line" if i % 2 else "äö"]))
    return texts


def test_frequent_lines_go(spark, scratch_dir):
    texts = made_up_texts()
    base = stored(spark, f"{scratch_dir}/t", documents=documents(spark, texts))
    rows = {r.doc_id: r for r in lines.frequent_line_job(spark, base).collect()}
    found = Counter(k for text in texts for k in {key(x) for x in (text or "").split("\n")} if k)
    assert found["ten times"] == 10 and found["nine times"] == 9
    for i, text in enumerate(texts):
        every = (text or "").split("\n")
        kept = [x for x in every if found[key(x)] < 10]
        digest = hashlib.sha256("\n".join(kept).encode()).hexdigest()
        assert rows[i][1:] == (len(every), len(every) - len(kept), digest)


def test_stage_keeps_columns(spark):
    docs = documents(spark, ["same\n" + prose(i, 3) for i in range(12)] + [None])
    out = lines.drop_frequent_lines(docs)
    assert out.columns == docs.columns
    rows = {r.doc_id: r for r in out.collect()}
    assert rows[3].text == prose(3, 3) and rows[3].n_chars == len(rows[3].text)
    assert rows[12].text is None and len(rows) == 13
    assert lines.drop_frequent_lines(docs.limit(0)).count() == 0


def test_perfect_hash_gives_every_key_its_place():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 20_000).astype(np.uint64))
    index = lines.PerfectHash.unpacked(lines.PerfectHash.of(keys).packed())
    assert sorted(index.places(keys)) == list(range(len(keys)))
    assert lines.PerfectHash.of(keys[:0]).places(keys[:2]).tolist() == [-1, -1]
