import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from finlytics.llm import packing
from tests.llm.rows import documents, prose


@pytest.fixture(scope="module")
def reference():
    """The same vocabulary in another library."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from(list(" \n\t a'sb  é1%语<|>")), max_size=14))
def test_encoding_word_by_word_changes_nothing(reference, text):
    with open(packing.ranks_path(), "rb") as f:
        encode = packing.encoder(f.read())
    assert np.frombuffer(encode(text), np.uint16).tolist() == reference(text)


def test_every_token_is_packed_once(spark, reference):
    texts = [None, "", "  ", "a mark <|endoftext|> and more"] + [prose(i, 3 + 37 * (i % 23)) for i in range(120)]
    texts += [texts[-1]]
    rows = packing.pack(documents(spark, texts, {7: None})).collect()
    sequences, documents_ = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and len(r.ids) == r.length
        sequences[r.sequence_id].append((r.offset, r.length))
        documents_[r.doc_id].append((r.start, r.ids, r.doc_tokens))
    for i, text in enumerate(texts):
        pieces = sorted(documents_[i])
        ids = [x for _, some, _ in pieces for x in some]
        assert ids == reference(text or "") + [0] and pieces[0][2] == len(ids)
    assert sorted(sequences) == list(range(len(sequences)))
    for number, pieces in sequences.items():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at == 1024 or at & (at - 1) == 0 and number >= len(sequences) - 10


def test_windows_hold_queues_in_proportion():
    layout = packing.Layout([70_000, 29_993, 7, 0], window=1000, length=100)
    taken = defaultdict(lambda: [0, 0, 0, 0])
    for queue, size in enumerate(layout.sizes):
        for length, sequence, _ in layout.pieces(queue, 0, size):
            taken[sequence][queue] += length
    assert all(sum(some) == 100 for some in taken.values())
    for first in range(0, 1000, 10):
        window = np.sum([taken[s] for s in range(first, first + 10)], axis=0)
        assert abs(window[0] - 700) <= 6 and abs(window[1] - 300) <= 6


def test_sources_that_share_a_queue_stay_in_proportion(spark, monkeypatch):
    """Two small sources, one after the other in the input, share the queue of the others."""
    monkeypatch.setattr(packing, "QUEUES", 1)
    texts = [prose(i, 60) for i in range(960)]
    docs = documents(spark, texts, {i: "large" if i % 2 else "early" if i < 480 else "late" for i in range(960)})
    rows = packing.pack(docs.repartitionByRange(32, "doc_id"), with_ids=False).toPandas()
    rows["half"] = rows.sequence_id * 2 // (rows.sequence_id.max() + 1)
    for source in (range(0, 480, 2), range(480, 960, 2), range(1, 960, 2)):
        sizes = rows[rows.doc_id.isin(source)].groupby("half").length.sum()
        assert 0.8 < sizes[0] / sizes[1] < 1.25


def test_nothing_to_pack(spark):
    assert packing.pack(documents(spark, [])).count() == 0
