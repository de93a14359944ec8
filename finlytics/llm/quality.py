"""Document quality from a linear-chain conditional random field over lines.

Every line of a document is good or bad. The field scores a line by features of its own and of
the lines around it, and neighbouring lines by whether their states agree. Forward and backward
passes over the whole document give each line's probability of being good, and the document's
quality is their mean weighted by the lines' lengths.

The field is fitted by gradient ascent on a bounded sample of labelled documents, in which
every line takes its document's label; long documents are cut into chains of ``CHAIN`` lines
for that. Features are shares of kinds of characters, lengths, and repetition of lines within the
document and of words within a line, each as one of ``BINS`` steps between the sample's quantiles.

Null and empty texts are one empty line. Without labels of both kinds every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finlytics.llm.shingles import mixed, text_bytes, word_hashes
from finlytics.llm.storage import chunks, saved, table

BINS = 8
CHAIN = 64
FEATURES = 11
#: Labelled documents of each kind that the field is fitted on, in expectation.
SAMPLE_DOCS = 2000
THRESHOLD = 0.3
_KINDS = np.full(256, 5, np.uint8)
_KINDS[[*range(97, 123), *range(128, 256)]] = 0
_KINDS[65:91] = 1
_KINDS[48:58] = 2
_KINDS[[32, *range(9, 14)]] = 3
_KINDS[[ord(c) for c in ".,;:'\"?-()"]] = 4


def line_features(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and length of every line, and each text's first line (and the end of the last)."""
    data, ends = text_bytes(text)
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([ends[:-1], breaks + 1]), kind="stable")
    first = np.arange(len(ends)) + np.searchsorted(breaks, ends)
    # A line ends at its break, the last one of a text at the text's end.
    stops = np.append(starts[1:], len(data))
    stops = stops - np.isin(np.arange(len(stops)), first[1:] - 1, invert=True)
    length = stops - starts
    shares = []
    for kind in (1, 2, 3, 4, 5):
        before = np.concatenate([[0], np.cumsum(_KINDS[data] == kind)])
        shares.append((before[stops] - before[starts]) / np.maximum(length, 1))
    words, _ = word_hashes(data, ends)
    word_starts = _word_starts(data, ends)
    before = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words, dtype=np.uint64)])
    a, b = np.searchsorted(word_starts, starts), np.searchsorted(word_starts, stops)
    owner = np.repeat(np.arange(len(ends) - 1), np.diff(first)).astype(np.uint64)
    _, same, copies = np.unique(mixed(before[b] - before[a]) + mixed(owner), return_inverse=True, return_counts=True)
    repeated = np.where(b > a, copies[same.ravel()], 1)
    again = np.concatenate([[0, 0], np.cumsum(words[1:] == words[:-1])])[:len(words) + 1]
    stuttered = again[b] - again[np.minimum(a + 1, b)]
    lines_of_text = np.diff(first)[owner.astype(np.int64)]
    features = np.stack([np.log1p(length), *shares, length / np.maximum(b - a, 1), stuttered / np.maximum(b - a, 1),
                         repeated / lines_of_text, np.log(repeated), np.log(lines_of_text)], axis=1)
    return features, length, first


def _word_starts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    white = _KINDS[data] == 3
    begins = np.append(True, white[:-1])[:len(data)]
    begins[ends[:-1][ends[:-1] < len(data)]] = True
    return np.flatnonzero(begins & ~white)


@dataclass
class LineField:
    """Cut points of the features, their weights for a good line, and the weight of agreement.

    ``weights`` has a row for each of previous line, own line and next line.
    """

    cuts: np.ndarray
    weights: np.ndarray
    bias: float = 0.0
    agree: float = 1.0

    def binned(self, features: np.ndarray) -> np.ndarray:
        """Column number of each feature's step."""
        steps = np.stack([np.searchsorted(c, f, side="left") for c, f in zip(self.cuts, features.T)], axis=1)
        return steps + np.arange(features.shape[1]) * (self.cuts.shape[1] + 1)

    def evidence(self, bins: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Log odds of each line being good before its neighbours' states count."""
        previous, own, following = (self.weights[k][bins].sum(axis=1) for k in range(3))
        out = own + self.bias
        out[1:] += previous[:-1] * _inner(first, len(out))[1:]
        out[:-1] += following[1:] * _inner(first, len(out))[1:]
        return out

    def marginals(self, evidence: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of each line being good, by forward and backward messages.

        A message is the log odds that lines on one side give to the next line. All texts
        advance together, line by line.
        """
        forward, backward = np.zeros(len(evidence)), np.zeros(len(evidence))
        begin, count = first[:-1], np.diff(first)
        order = np.argsort(-count, kind="stable")
        begin, count = begin[order], count[order]
        for k in range(1, int(count.max(initial=0))):
            begin = begin[:np.searchsorted(-count, -k)]
            end = begin + count[:len(begin)] - 1
            forward[begin + k] = self._passed(forward[begin + k - 1] + evidence[begin + k - 1])
            backward[end - k] = self._passed(backward[end - k + 1] + evidence[end - k + 1])
        return _sigmoid(forward + evidence + backward)

    def _passed(self, odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(odds + self.agree, 0) - np.logaddexp(odds, self.agree)


def _inner(first: np.ndarray, lines: int) -> np.ndarray:
    """1 for lines that have a line before them in their text."""
    inner = np.ones(lines)
    inner[first[:-1]] = 0
    return inner


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def fit(features: np.ndarray, first: np.ndarray, good: np.ndarray, rounds: int = 150) -> LineField:
    """Fit a field to chains of lines that all have their chain's label.

    The gradient is what the labels hold less what the field expects. Both labels weigh the same.
    The weight of agreement stays as it is, for chains of one label say nothing about changes.
    """
    cuts = np.quantile(features, np.arange(1, BINS) / BINS, axis=0).T
    field = LineField(cuts, np.zeros((3, features.shape[1] * BINS)))
    bins = field.binned(features)
    owner = np.repeat(np.arange(len(good)), np.diff(first))
    weight = np.where(good, 0.5 / max(good.sum(), 1), 0.5 / max((~good).sum(), 1))[owner] / np.diff(first)[owner]
    inner = _inner(first, len(bins))
    size = field.weights.shape[1]
    moment = [np.zeros(3 * size + 1), np.zeros(3 * size + 1)]
    for step in range(1, rounds + 1):
        off = (good[owner] - field.marginals(field.evidence(bins, first), first)) * weight
        shifted = [np.append(off[1:] * inner[1:], 0), off, np.append(0, off[:-1] * inner[1:])]
        gradient = [np.bincount(bins.ravel(), np.repeat(x, bins.shape[1]), minlength=size) for x in shifted]
        gradient = np.append(np.concatenate(gradient) - 1e-4 * field.weights.ravel(), off.sum())
        moment[0] = 0.9 * moment[0] + 0.1 * gradient
        moment[1] = 0.99 * moment[1] + 0.01 * gradient ** 2
        move = 0.05 * (moment[0] / (1 - 0.9 ** step)) / (np.sqrt(moment[1] / (1 - 0.99 ** step)) + 1e-8)
        field.weights += move[:-1].reshape(3, size)
        field.bias += move[-1]
    return field


def line_quality(text: pa.Array, field: LineField) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each line's probability of being good, its length, and each text's first line."""
    features, length, first = line_features(text)
    return field.marginals(field.evidence(field.binned(features), first), first), length, first


def quality_scores(text: pa.Array, field: LineField) -> np.ndarray:
    """Mean of the lines' probabilities of being good, weighted by length."""
    good, length, first = line_quality(text, field)
    weight = length + 1.0
    return np.add.reduceat(good * weight, first[:-1]) / np.add.reduceat(weight, first[:-1])


def train(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LineField | None:
    """Fit a field on about ``sample_docs`` documents of each label (1 good, 0 bad)."""
    labels = labels.where("quality in (0, 1) and doc_id is not null")
    sizes = {r["quality"]: r["count"] for r in labels.groupBy("quality").count().collect()}
    if len(sizes) < 2:
        return None
    share = F.when(F.col("quality") == 1, min(1.0, sample_docs / sizes[1])).otherwise(min(1.0, sample_docs / sizes[0]))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    sample = saved(labels.where(place < share).groupBy("doc_id").agg(F.max("quality").alias("quality")), "quality-sample")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chunks(batches):
            features, _, first = line_features(rows["text"])
            found = [features[a:b].astype(np.float32).tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([rows["quality"], pa.array(found, pa.binary())], names=["quality", "lines"])

    chains, good = [], []
    found = docs.select("doc_id", "text").join(sample, "doc_id").select(F.col("quality").cast("int"), "text")
    for row in found.mapInArrow(run, "quality int, lines binary").toLocalIterator():
        lines = np.frombuffer(row["lines"], np.float32).reshape(-1, FEATURES)
        for start in range(0, len(lines), CHAIN):
            chains.append(lines[start:start + CHAIN])
            good.append(row["quality"] == 1)
    if len(set(good)) < 2:
        return None
    first = np.cumsum([0, *map(len, chains)])
    return fit(np.concatenate(chains).astype(float), first, np.array(good))


def quality_of(text: Column, field: LineField | None) -> Column:
    """Column of quality between 0 and 1 for a text column."""
    if field is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([column], names=["text"])
        return pa.array(np.concatenate([np.zeros(0), *[quality_scores(rows["text"], field) for rows in chunks([batch])]]))

    return score(text)


def held_out(doc_id: Column) -> Column:
    """The fifth of documents whose labels are kept out of training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_job(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labels."""
    docs = table(spark, base, "documents", "doc_id", "text")
    labels = table(spark, base, "labels", "doc_id", "quality")
    field = train(docs, labels.where(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_of(F.col("text"), field).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
