import hashlib
import random
import re

from finlytics.llm import privacy
from tests.llm.rows import documents, prose, stored

#: The plain patterns, without what keeps the library's own fast on long texts.
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(number):
    digits = [int(c) for c in reversed(number)]
    return sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


def valid(kind, value):
    number = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": kind != "ip" or all(int(x) <= 255 for x in value.split(".")),
            "card": 16 <= len(number) <= 19 and luhn(number), "phone": 8 <= len(number) <= 15}[kind]


def expected(text):
    return {kind: [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text or "") if valid(kind, m[0])]
            for kind, pattern in PLAIN.items()}


def random_texts(count):
    """Made-up texts of characters and values that the patterns care about."""
    pick = random.Random(3)
    parts = ["a@b.co", "x.y+z@mail-1.example.org", "@", ".", "a@b", "10.0.0.1", "1.2.3.4.5", "256.1.1.1", "007.1.2.3",
             "4111 1111 1111 1111", "4111-1111-1111-1112", "5500005555555559", "4" * 19, "+49 (30) 1234-5678", "+1",
             "+", "-", " ", "7", "é", "😀", "\n", "c", "(", ")"]
    return ["".join(pick.choice(parts) for _ in range(pick.randrange(1, 14))) for _ in range(count)]


def test_spans_equal_plain_patterns(spark, scratch_dir):
    texts = [None, "", prose(1, 4000), "x" * 50_000 + "@", "1" * 50_000, *random_texts(1500)]
    base = stored(spark, f"{scratch_dir}/t", documents=documents(spark, texts))
    rows = {r.doc_id: r for r in privacy.personal_data_job(spark, base).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        found = expected(text)
        spans = ",".join(x for some in found.values() for x in some)
        assert rows[i][1:5] == tuple(map(len, found.values())), text
        assert rows[i].base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
        assert rows[i].spans.startswith(spans)


def revealing():
    """Made-up case: a nickname that stands only beside one address, in lines of other words."""
    texts = [prose(i, 30) for i in range(900)]
    for i in range(0, 80, 10):
        texts[i] += f"\n{prose(2000 + i, 3)} zorro writes from diego@vega.example today"
    texts[5] += " zorro"
    return texts


def test_revealing_words_are_found_and_generalised(spark):
    docs = documents(spark, revealing())
    terms = privacy.revealing_terms(privacy.with_protected(docs)).collect()
    assert {(t.term, t.value) for t in terms} == {
        (word, "diego@vega.example") for word in ("zorro", "writes", "from", "today")}
    clean = {r.doc_id: r.text for r in privacy.sanitised(docs).collect()}
    assert clean[10].endswith("<term>   <email> ") and clean[5].endswith(" <term>")
    assert clean[7] == prose(7, 30)


def test_frequent_copied_and_differently_written_values(spark):
    # Made-up numbers and addresses.
    written = ["+1 (555) 010-0199", "+1 555 010 0199", "+1-555-010-0199", "+1.555.010.0199", "+15550100199"]
    texts = [prose(i, 30) for i in range(300)]
    for i, number in enumerate(written):
        texts[i] += f"\n{prose(3000 + i, 3)} hotline {number}"
    for i in range(10, 40):
        texts[i] += f"\n{prose(3000 + i, 3)} quill pen@office.example"
    for i in range(50, 56):
        texts[i] += f"\n{prose(3000 + i, 3)} zorro diego@vega.example"
    texts += [texts[50]] * 60
    terms = privacy.revealing_terms(privacy.with_protected(documents(spark, texts))).collect()
    assert {(t.term, t.value) for t in terms} == {
        ("hotline", "15550100199"), ("quill", "pen@office.example"), ("zorro", "diego@vega.example")}


def test_copies_do_not_make_words_revealing(spark):
    docs = documents(spark, [prose(1, 20) + " me@home.example"] * 30 + [prose(i, 30) for i in range(2000, 2900)])
    assert privacy.revealing_terms(privacy.with_protected(docs)).count() == 0
    assert privacy.personal_data(docs.limit(0)).count() == 0
