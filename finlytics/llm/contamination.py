"""Search for benchmark passages in documents, with Wu-Manber tables over words.

A window is a run of ``width`` words of a benchmark item; an item with fewer words is one window
as a whole. Every document word inside an occurrence of a window is hit.

1. The items' words are numbered. For the windows of each length, a shift table tells from the
   last three words at a place how far ahead the next window can end at the earliest, so most
   places of a document are never looked at.
2. Where the shift is zero, the hash of the whole window selects the one window that may end
   there, and its words are compared one by one.
3. A task moves over many stretches of text at once, each by its own shift.

The tables hold up to ``PART_WORDS`` words of benchmark. A larger benchmark is dealt into parts
of about that size, and the documents are searched once for each part. Long items are cut into
pieces that overlap by a window less one word.

Words are runs of digits, letters a-z (A-Z count as lower case) and characters beyond ASCII. Null
or empty texts have no words. Items without words match nothing. Rows that share an item's id
count as one item, and the windows of items without an id are hit but not named.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finlytics.llm.shingles import mixed
from finlytics.llm.storage import CHUNK_BYTES, saved, table

WIDTH = 10
BLOCK = 3
PART_WORDS = 1 << 20
PIECE_WORDS = 1 << 16
#: Places of a stretch of text that is searched on its own.
STRETCH = 512
FOUND = "struct<n_words: long, spans: array<struct<start: long, end: long>>, items: array<string>>"

# Every byte as it stands in a word, and a blank for those between words.
_IN_WORDS = bytes(c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else c + 32 if 65 <= c <= 90 else 32
                  for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_IN_WORDS).split()


class _Windows:
    """Windows of one length: shift table, hashes, and the items of each distinct window."""

    def __init__(self, length: int, words: np.ndarray, starts: np.ndarray, items: np.ndarray):
        self.length, self.block = length, min(BLOCK, length)
        self.seed = 0
        while True:  # until different windows have different hashes
            hashes = self._hashes(words, starts)
            self.hashes, first, which = np.unique(hashes, return_index=True, return_inverse=True)
            if self._equal(words, starts, words, starts[first][which]).all():
                break
            self.seed += 1
        self.text = np.stack([words[starts[first] + k] for k in range(length)])
        pairs = np.unique(np.stack([which, items])[:, items >= 0], axis=1)
        self.items, self.items_from = pairs[1], np.searchsorted(pairs[0], np.arange(len(first) + 1))
        self.bits = np.uint64(64 - max(10, int(len(starts) * 8).bit_length()))
        self.shift = np.full(1 << (64 - int(self.bits)), length - self.block + 1, np.uint8)
        for end in range(self.block - 1, length):
            self.shift[self._blocks(words, starts + end)] = length - 1 - end

    def _equal(self, words: np.ndarray, starts: np.ndarray, others: np.ndarray, theirs: np.ndarray) -> np.ndarray:
        equal = np.ones(len(starts), bool)
        for k in range(self.length):
            equal &= words[starts + k] == others[theirs + k]
        return equal

    def _hashes(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        value = np.full(len(starts), self.seed, np.uint64)
        for k in range(self.length):
            value = mixed(value + words[starts + k].astype(np.uint64) + np.uint64(1))
        return value

    def _blocks(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        value = np.zeros(len(ends), np.uint64)
        for k in range(self.block):
            value = (value + words[ends - k].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        return value >> self.bits

    def occurrences(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where windows begin in texts of numbered words, and which windows they are.

        Text i has the words from ``first[i]`` to ``first[i + 1]``.
        """
        places = np.maximum(np.diff(first) - self.length + 1, 0)
        stretches = -(-places // STRETCH)
        text = np.repeat(np.arange(len(places)), stretches)
        number = np.arange(len(text)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        at = first[text] + self.length - 1 + number * STRETCH
        stop = np.minimum(at + STRETCH, first[text + 1])
        ends = []
        while len(at):
            step = self.shift[self._blocks(words, at)]
            ends.append(at[step == 0])
            at = at + np.maximum(step, 1)
            inside = at < stop
            at, stop = at[inside], stop[inside]
        starts = np.concatenate([np.zeros(0, np.int64), *ends]) - self.length + 1
        hashes = self._hashes(words, starts)
        which = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        same = self.hashes[which] == hashes
        starts, which = starts[same], which[same]
        for k in range(self.length):
            same = words[starts + k] == self.text[k, which]
            starts, which = starts[same], which[same]
        return starts, which


class PassageSearch:
    """All windows of some benchmark items, given as pieces of (item id, joined words)."""

    def __init__(self, pieces: list[tuple[str | None, bytes]], width: int):
        self.numbers: dict[bytes, int] = {}
        texts = [[self.numbers.setdefault(word, len(self.numbers) + 1) for word in text.split()]
                 for _, text in pieces]
        names = {name: i for i, name in enumerate(dict.fromkeys(n for n, _ in pieces if n is not None))}
        self.names = pa.array(names, pa.string())
        sizes = np.array([len(text) for text in texts], np.int64)
        words = np.fromiter((word for text in texts for word in text), np.int32, sizes.sum())
        lengths = np.minimum(sizes, width)
        begins, item = np.cumsum(sizes) - sizes, np.array([names.get(n, -1) for n, _ in pieces], np.int64)
        self.windows = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            own = lengths == length
            count = sizes[own] - length + 1
            starts = np.arange(count.sum()) + np.repeat(begins[own] - np.cumsum(count) + count, count)
            self.windows.append(_Windows(length, words, starts, np.repeat(item[own], count)))

    def search(self, texts: list[bytes], before: pa.Array | None) -> pa.Array:
        """What the texts hold of the windows, together with what was found before."""
        split = [words_of(text) for text in texts]
        first = np.cumsum([0, *[len(words) for words in split]])
        known = self.numbers.get
        words = np.fromiter((n for text in split for n in map(known, text, repeat(0))), np.int32, first[-1])
        covered = np.zeros(first[-1] + 1, np.int32)
        named = [np.zeros((2, 0), np.int64)]
        for windows in self.windows:
            starts, which = windows.occurrences(words, first)
            covered[starts] += 1
            np.subtract.at(covered, starts + windows.length, 1)
            pairs = np.unique(np.stack([np.searchsorted(first, starts, "right") - 1, which]), axis=1)
            count = windows.items_from[pairs[1] + 1] - windows.items_from[pairs[1]]
            place = np.arange(count.sum()) + np.repeat(windows.items_from[pairs[1]] - np.cumsum(count) + count, count)
            named.append(np.stack([np.repeat(pairs[0], count), windows.items[place]]))
        if before is not None:
            spans = before.field("spans")
            text = pc.list_parent_indices(spans).to_numpy()
            np.add.at(covered, first[text] + spans.flatten().field("start").to_numpy(), 1)
            np.subtract.at(covered, first[text] + spans.flatten().field("end").to_numpy(), 1)
        hit = np.cumsum(covered)[:-1] > 0
        new_text = np.zeros(len(hit) + 1, bool)
        new_text[first] = True
        inner = hit[1:] & hit[:-1] & ~new_text[1:-1]
        start = np.flatnonzero(hit & ~np.append(np.zeros(1, bool), inner)[:len(hit)])
        end = np.flatnonzero(hit & ~np.append(inner, np.zeros(1, bool))[:len(hit)]) + 1
        text = np.searchsorted(first, start, "right") - 1
        spans = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32()),
            pa.StructArray.from_arrays([pa.array(start - first[text]), pa.array(end - first[text])], ["start", "end"]))
        pairs = np.unique(np.concatenate(named, axis=1), axis=1)
        items = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(pairs[0], np.arange(len(texts) + 1)), pa.int32()), self.names.take(pa.array(pairs[1])))
        return pa.StructArray.from_arrays([pa.array(np.diff(first)), spans, items], ["n_words", "spans", "items"])


def _pieces(width: int):
    """Cut items into pieces of bounded length that share no window and miss none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch["item"].to_pylist(), batch["text"]):
                words = words_of(text.cast(pa.binary()).as_py() or b"")
                for start in range(0, max(1, len(words) - width + 1) if words else 0, PIECE_WORDS):
                    piece = words[start:start + PIECE_WORDS + width - 1]
                    yield pa.RecordBatch.from_pylist(
                        [{"item": item, "start": start, "words": b" ".join(piece), "n_words": len(piece)}],
                        pa.schema({"item": pa.string(), "start": pa.int64(), "words": pa.binary(), "n_words": pa.int64()}))

    return run


def _found_in(text: Column, before: Column, pieces: list, width: int, spark: SparkSession) -> Column:
    shared = spark.sparkContext.broadcast(PassageSearch(pieces, width))

    @F.arrow_udf(FOUND)
    def search(column: pa.Array, before: pa.Array) -> pa.Array:
        ends, start, found = np.cumsum(pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False)), 0, []
        while start < len(column):
            end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + CHUNK_BYTES)))
            texts = column[start:end].cast(pa.binary()).fill_null(b"").to_pylist()
            found.append(shared.value.search(texts, before[start:end]))
            start = end
        return pa.concat_arrays(found) if found else shared.value.search([], None)

    return search(text, before)


def with_benchmark_passages(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH,
                            part_words: int = PART_WORDS) -> DataFrame:
    """Each document as ``row`` with ``found``: n_words, the spans of hit words, and the items.

    ``docs`` has a column ``text``, ``benchmark`` the columns ``item_id`` and ``text``. A span goes
    from its first word's number to the number after its last word. ``items`` may name an item
    twice if the benchmark has several parts.
    """
    pieces = saved(benchmark.select(F.col("item_id").cast("string").alias("item"), "text").mapInArrow(
        _pieces(width), "item string, start long, words binary, n_words long"), "benchmark-pieces")
    total = pieces.agg(F.sum("n_words")).first()[0] or 0
    parts = max(1, -(-total // part_words))
    part = F.pmod(F.xxhash64("words", "start"), F.lit(parts))
    found = docs.select(F.struct("*").alias("row"), F.expr(
        "named_struct('n_words', 0L, 'spans', cast(array() as array<struct<start: long, end: long>>), "
        "'items', cast(array() as array<string>))").alias("found"))
    for number in range(parts):
        if number:
            found = saved(found, "searched-documents")
        some = [(p["item"], bytes(p["words"])) for p in pieces.where(part == number).collect()]
        now = _found_in(F.col("row.text"), F.col("found"), some, width, docs.sparkSession)
        found = (found.withColumn("now", now).select("row", F.struct(
            "now.n_words", "now.spans", F.concat("found.items", "now.items").alias("items")).alias("found")))
    return found


def contamination_job(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document stand in benchmark passages, and of which items."""
    found = with_benchmark_passages(table(spark, base, "documents", "doc_id", "text"),
                                    table(spark, base, "benchmark", "item_id", "text"))
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    items = F.array_sort(F.array_distinct("found.items"))
    return found.select(
        "row.doc_id", "found.n_words", hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
