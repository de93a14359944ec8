import random

import numpy as np
import pandas as pd

from finlytics.llm import language
from tests.llm.rows import documents, stored

#: Made-up sentences' words, a few frequent ones for each language.
COMMON = {"en": "the and of with that from this have were which their would there".split(),
          "de": "der und die mit nicht eine sich auch werden einer durch über können".split(),
          "fr": "les des une dans pour que avec sont mais cette être après leur".split()}


def sentence(lang, seed):
    pick = random.Random(seed)
    return " ".join(pick.choice(COMMON[lang]) for _ in range(25))


def test_held_out_languages(spark, scratch_dir):
    names = sorted(COMMON)
    langs = {i: names[i % 3] for i in range(240)}
    texts = [sentence(langs[i], i) for i in range(240)] + [None, "", "123 ... 456", "the " * 5000]
    langs |= {243: None}
    base = stored(spark, f"{scratch_dir}/t", documents=documents(spark, texts, langs=langs))
    rows = {r.doc_id: r for r in language.language_job(spark, base).collect()}
    assert len(rows) == len(texts)
    out = [r for i, r in rows.items() if i < 240 and r.held_out]
    assert len(out) > 30
    assert sum(r.lang_pred == langs[r.doc_id] for r in out) >= 0.98 * len(out)
    assert [rows[i].lang_pred for i in (240, 241, 242, 243)] == ["und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in rows.values())


def test_forward_sum_equals_all_segmentations():
    model = language.LanguageModel(["x"], *_pieces({"a": 0.2, "b": 0.1, "ab": 0.3, "aba": 0.05}))
    # aba: a|b|a, ab|a and aba
    expected = 0.2 * 0.1 * 0.2 + 0.3 * 0.2 + 0.05
    import numpy as np
    assert np.isclose(np.exp(model.word_scores(["aba"])[0, 0]), expected)


def _pieces(probabilities):
    import numpy as np
    codes = language._piece_codes(probabilities)
    order = np.argsort(codes)
    return codes[order], np.append(np.array(list(probabilities.values()))[order], 0)[:, None]


def test_stage_drops_texts_without_letters(spark):
    docs = documents(spark, [sentence("en", 1), None, "42", sentence("de", 2)], langs={3: "de"})
    out = language.keep_known_languages(docs)
    assert out.columns == docs.columns
    assert sorted(r.doc_id for r in out.collect()) == [0, 3]
    assert language.keep_known_languages(docs.limit(0)).count() == 0


def test_stage_keeps_texts_with_letters_without_labels(spark):
    docs = documents(spark, ["some words", "12 - 3", None, "été"], langs=dict.fromkeys(range(4)))
    assert sorted(r.doc_id for r in language.keep_known_languages(docs).collect()) == [0, 3]


def test_long_pieces_count():
    word = "abcdefghij"
    model = language.fit([word, *word], pd.DataFrame({"lang": ["en"], "word": [word], "n": [100]}))
    assert model.word_scores([word])[0, 0] > np.log(0.9)
    assert max(map(len, language.read_pieces(language.vocabulary_path()))) > 7


def test_long_words_are_summed_as_a_whole(monkeypatch):
    """A made-up word of 90 letters, in windows of 7, against the plain sum over all segmentations."""
    pieces = {"a": 0.2, "b": 0.1, "ab": 0.3, "aba": 0.05, "babab": 0.01}
    model = language.LanguageModel(["x"], *_pieces(pieces), longest=5)
    word = "".join(random.Random(3).choice("aab") for _ in range(90))
    sums = [1.0] + [0.0] * len(word)
    for end in range(1, len(word) + 1):
        sums[end] = sum(sums[end - len(p)] * q for p, q in pieces.items() if word[:end].endswith(p))
    monkeypatch.setattr(language, "LETTERS", 7)
    found = model.word_scores([word, "ab", word[:30], word[:89], word[:30]])[:, 0]
    assert np.allclose(found[[0, 2, 3, 4]], np.log([sums[i] for i in (90, 30, 89, 30)]))
    assert np.isfinite(model.word_scores(["ab" * 20000])).all()


def test_training_and_prediction_cut_words_alike(spark):
    """In both, "e-mail" is the word "email"."""
    model = language.train(documents(spark, ["e-mail\u00a0e-mail\x1ce-mail"] * 9, langs=dict.fromkeys(range(9), "en")),
                           language.vocabulary_path())
    whole = language.fit(language.read_pieces(language.vocabulary_path()),
                         pd.DataFrame({"lang": ["en"], "word": ["email"], "n": [27]}))
    assert np.allclose(model.probs, whole.probs)
