import re
from itertools import combinations

from finlytics.llm import jaccard
from tests.llm.rows import documents, prose


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c < "[" else c for c in text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(texts):
    sets = [shingles(t) for t in texts]
    component = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            x, y = sorted((component[a], component[b]))
            component = [x if c == y else c for c in component]
    return {i: (len(s), component[i]) for i, s in enumerate(sets)}


def edited(seed, words, every):
    """Made-up text with some words changed, more or less than the threshold allows."""
    text = prose(seed, words).split()
    for i in range(seed % 7, len(text), every):
        text[i] = f"changed{i}"
    return " ".join(text)


def test_components_equal_all_pairs(spark):
    texts = [None, "", " \n", "one two", "One\ttwo", "a b c d e", "A b c d e", "a b c d e f", "a b c d e f g h"]
    for seed, words in enumerate((6, 9, 15, 40, 62, 66, 80, 90, 130, 200, 400, 900)):
        texts += [prose(seed, words), prose(seed, words) + " more words at the end"]
        texts += [edited(seed, words, every) for every in (12, 25, 33, 36, 40, 80)]
        texts += [prose(seed, words)[:len(prose(seed, words)) * k // 20] for k in (14, 15, 16, 18)]
    texts += ["shared passage of many words that stands everywhere " * 2 + prose(1000 + i, 30) for i in range(70)]
    texts += [texts[-1]] * 60
    rows = jaccard.similar_documents(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected(texts)


def test_links_in_pairs_within_a_large_group(spark):
    passage = " ".join(f"shared{k}" for k in range(20))
    texts = [f"{passage} both{i // 2} agree{i // 2} own{i} end{i}" for i in range(1500)]
    rows = jaccard.similar_documents(documents(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i - i % 2 for i in range(1500)}


def test_stage_keeps_one_of_each(spark):
    docs = documents(spark, [prose(1, 60), prose(1, 60), None, prose(2, 60), None])
    docs = docs.union(docs.where("doc_id = 3").selectExpr("null", *docs.columns[1:]))
    out = jaccard.keep_one_of_each(docs)
    assert out.columns == docs.columns
    assert sorted(r.doc_id or -1 for r in out.collect()) == [-1, -1, 2, 3, 4]
    assert jaccard.keep_one_of_each(docs.limit(0)).count() == 0


def test_stage_drops_copies_with_repeated_ids(spark):
    docs = documents(spark, [prose(1, 60), prose(2, 60), prose(3, 60), prose(3, 60)])
    docs = docs.union(docs.where("doc_id in (0, 2)"))
    assert sorted(r.doc_id for r in jaccard.keep_one_of_each(docs).collect()) == [0, 1, 2]
