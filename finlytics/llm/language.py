"""Language identification with unigrams summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary. The probability
of a word is the sum, over all ways to cut it into pieces, of the product of the pieces'
probabilities; a forward pass over the letters gives it without listing the segmentations. A
text's evidence for a language is the sum of its words' log probabilities over the whole text,
and the score is the posterior of the best language under equal priors.

The piece probabilities are fitted by expectation maximisation on the word counts of a bounded
sample of documents with a known language. Words are runs between white space, lower-cased and
reduced to their letters. Every word is scored as a whole, however long it is; only the fitting
takes words over ``BLOCK`` letters in blocks of that length.

A text that is null or has no letter gets language ``und`` and score 0. Ties go to the first
language in order. Without any labelled document, every text is ``und``.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finlytics.llm.storage import CHUNK_BYTES, table

UNKNOWN = "und"
#: Up to this length, words of equal length are scored together.
BLOCK = 24
#: Longer words that are scored together, and their letters in all, unless one word has more.
LONG_WORDS, LONG_LETTERS = 1 << 8, 1 << 18
#: Letters of longer words whose pieces are looked up at once.
LETTERS = 1 << 12
#: What Python's str.split takes for white space.
BLANKS = r"(?U)[\s\x1c-\x1f]+"
#: Words of equal length that are scored at once.
WORDS = 1 << 13
#: Probability of a letter that the vocabulary or a language lacks.
RARE = 1e-7
#: Documents per language that the model is fitted on, in expectation.
SAMPLE_DOCS = 1500
_STEP = np.uint64(0x9E3779B97F4A7C15)


def read_pieces(path: str) -> list[str]:
    """Pieces of a sentencepiece model that consist of lower-case letters, without word marks."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lstrip("▁") for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if p.isalpha() and p == p.lower())


def _piece_codes(pieces: Iterable[str]) -> np.ndarray:
    codes = []
    for piece in pieces:
        code = 0
        for letter in piece:
            code = (code * int(_STEP) + ord(letter) + 1) % (1 << 64)
        codes.append(code)
    return np.array(codes, dtype=np.uint64)


@dataclass
class LanguageModel:
    """Piece probabilities: ``codes`` in order, ``probs`` with a row per piece and a last for others."""

    languages: list[str]
    codes: np.ndarray
    probs: np.ndarray
    #: Letters of the longest piece.
    longest: int = BLOCK

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log probability of each word (of letters only) in each language."""
        scores = np.zeros((len(words), len(self.languages)))
        for members, letters in _by_length([w if len(w) <= BLOCK else "" for w in words]):
            forward, _ = self._forward(letters)
            scores[members] = np.log(forward[-1])
        for members, letters, lengths in _long_words(words):
            scores[members] = self._long_word_scores(letters, lengths)
        return scores

    def _long_word_scores(self, letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Forward sums over whole long words, such as sentences in a script without blanks.

        Only sums that a piece can still reach are held. They are scaled at every letter, as their
        product would vanish. What follows a word's own end in its row has no effect on it.
        """
        count, longest = letters.shape
        scores = np.zeros((count, len(self.languages)))
        total = np.zeros_like(scores)
        #: Sums after the next letters, as far as a piece reaches.
        ahead = np.zeros((self.longest + 1, *scores.shape))
        ahead[0] = 1
        step = max(1, LETTERS // count)
        for first in range(0, longest, step):
            starts = min(step, longest - first)
            pieces = np.zeros((starts, self.longest, *scores.shape))
            code = np.zeros((count, starts), dtype=np.uint64)
            for length in range(1, self.longest + 1):
                last = first + length - 1
                code = code[:, :max(0, longest - last)]
                code = code * _STEP + letters[:, last:last + code.shape[1]] + np.uint64(1)
                pieces[:code.shape[1], length - 1] = self._prob(self._piece(code.T), length)
            for place, probs in enumerate(pieces, first + 1):
                now = ahead[0].copy()
                total += np.log(now)
                ahead[:-1] = ahead[1:] / now
                ahead[:-1] += probs
                ended = lengths == place
                if ended.any():
                    scores[ended] = total[ended] + np.log(ahead[0][ended])
        return scores

    def _piece(self, code: np.ndarray) -> np.ndarray:
        """Places of pieces by code; codes of no piece get the last place."""
        piece = np.searchsorted(self.codes, code)
        piece[self.codes[np.minimum(piece, len(self.codes) - 1)] != code] = len(self.codes)
        return piece

    def expected_counts(self, words: list[str], counts: np.ndarray) -> np.ndarray:
        """Expected uses of each piece, given how often each language has each word."""
        uses = np.zeros_like(self.probs)
        for members, letters in _by_length(words):
            forward, found = self._forward(letters)
            length = letters.shape[1]
            backward = [np.zeros_like(forward[0]) for _ in range(length)] + [np.ones_like(forward[0])]
            for (start, end), piece in sorted(found.items(), reverse=True):
                backward[start] += self._prob(piece, end - start) * backward[end]
            weight = counts[members] / forward[-1]
            for (start, end), piece in found.items():
                share = forward[start] * self._prob(piece, end - start) * backward[end] * weight
                for language in range(len(self.languages)):
                    uses[:, language] += np.bincount(piece, share[:, language], minlength=len(uses))
        return uses

    def _prob(self, piece: np.ndarray, length: int) -> np.ndarray:
        """Probabilities of pieces; a single letter is possible even if no piece matches it."""
        probs = self.probs[piece]
        return np.maximum(probs, RARE) if length == 1 else probs

    def _forward(self, letters: np.ndarray) -> tuple[list[np.ndarray], dict]:
        """Forward sums after each letter, and the piece found at each pair of start and end."""
        count, length = letters.shape
        forward = [np.zeros((count, len(self.languages))) for _ in range(length + 1)]
        forward[0] += 1
        found = {}
        for start in range(length):
            code = np.zeros(count, dtype=np.uint64)
            for end in range(start + 1, min(start + self.longest, length) + 1):
                code = code * _STEP + letters[:, end - 1] + np.uint64(1)
                piece = self._piece(code)
                found[start, end] = piece
                forward[end] += forward[start] * self._prob(piece, end - start)
        return forward, found


def _long_words(words: list[str]) -> Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The words over ``BLOCK`` letters in groups of like length: places, letters and lengths."""
    places = sorted((i for i, w in enumerate(words) if len(w) > BLOCK), key=lambda i: len(words[i]))
    while places:
        count = 1
        while count < min(len(places), LONG_WORDS) and (count + 1) * len(words[places[count]]) <= LONG_LETTERS:
            count += 1
        members, places = places[:count], places[count:]
        lengths = np.array([len(words[i]) for i in members])
        text = "".join(words[i].ljust(lengths[-1]) for i in members).encode("utf-32-le", "surrogatepass")
        yield np.array(members), np.frombuffer(text, dtype=np.uint32).reshape(count, -1).astype(np.uint64), lengths


def _by_length(words: list[str]) -> Iterable[tuple[np.ndarray, np.ndarray]]:
    """Blocks of words of equal length: the words' places and a matrix of their letters."""
    places, blocks = np.arange(len(words)), words
    if any(len(w) > BLOCK for w in words):
        cut = [(i, w[k:k + BLOCK]) for i, w in enumerate(words) for k in range(0, len(w), BLOCK)]
        places, blocks = np.array([i for i, _ in cut]), [b for _, b in cut]
    lengths = np.fromiter(map(len, blocks), dtype=np.int64, count=len(blocks))
    letters = np.frombuffer("".join(blocks).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths > 0]):
        members = np.flatnonzero(lengths == length)
        for first in range(0, len(members), WORDS):
            rows = members[first:first + WORDS]
            yield places[rows], letters[starts[rows, None] + np.arange(length)].astype(np.uint64)


def fit(pieces: list[str], counts: pd.DataFrame, rounds: int = 3) -> LanguageModel:
    """Fit piece probabilities to a table of lang, word and n by expectation maximisation."""
    codes = _piece_codes(pieces)
    order = np.argsort(codes)
    wide = counts.pivot_table(index="word", columns="lang", values="n", aggfunc="sum", fill_value=0)
    languages = [str(x) for x in wide.columns]
    probs = np.full((len(codes) + 1, len(languages)), 1.0 / (len(codes) + 1))
    probs[-1] = 0
    model = LanguageModel(languages, codes[order], probs, max(map(len, pieces), default=1))
    for _ in range(rounds if languages else 0):
        uses = model.expected_counts(list(wide.index), wide.to_numpy(dtype=float))[:-1]
        smooth = uses + 0.01
        model.probs = np.vstack([smooth / smooth.sum(axis=0), np.zeros(len(languages))])
    return model


def train(known: DataFrame, vocabulary: str, sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """Fit a model on documents with text and lang.

    About ``sample_docs`` documents of each language take part, chosen by a hash of their text,
    so the word counts that reach the driver are bounded; the counting itself is distributed.
    """
    known = known.where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    pieces = read_pieces(vocabulary)
    if not sizes:
        return fit(pieces, pd.DataFrame({"lang": [], "word": [], "n": []}))
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample_docs / n))])
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    words = (
        known.where(place < share[F.col("lang")])
        .select("lang", F.explode(F.split(F.lower("text"), BLANKS)).alias("word"))
        .select("lang", F.regexp_replace("word", r"\P{L}+", "").alias("word"))
        .where("word <> ''")
        .groupBy("lang", "word").agg(F.count("*").alias("n"))
    )
    return fit(pieces, words.toPandas())


def _letters(word: str) -> str:
    return word if word.isalpha() else "".join(filter(str.isalpha, word))


def identify(texts: list[str | None], model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """Best language and its posterior for each text."""
    split = [(t or "").lower().split() for t in texts]
    owner = np.repeat(np.arange(len(texts)), [len(words) for words in split])
    place, distinct = pd.factorize(np.array([w for words in split for w in words], dtype=object))
    letters = [_letters(w) for w in distinct]
    has_letters = np.fromiter(map(bool, letters), dtype=float, count=len(letters))
    known = np.bincount(owner, has_letters[place], minlength=len(texts)) > 0
    if not model.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    scores = model.word_scores(letters)
    total = np.stack([np.bincount(owner, scores[place, k], minlength=len(texts))
                      for k in range(len(model.languages))], axis=1)
    best = total.argmax(axis=1)
    posterior = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
    return ([model.languages[k] if ok else UNKNOWN for k, ok in zip(best, known)],
            np.where(known, posterior, 0.0))


def language_of(text: Column, model: LanguageModel, spark: SparkSession) -> Column:
    """Column of lang_pred and score for a text column."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(column: pa.Array) -> pa.Array:
        names, scores, start = [], [], 0
        ends = np.cumsum(pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False))
        while start < len(column):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + CHUNK_BYTES)))
            some, their = identify(column[start:end].to_pylist(), shared.value)
            names += some
            scores.append(their)
            start = end
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.concatenate([np.empty(0), *scores]))],
            names=["lang_pred", "score"])

    return predict(text)


def vocabulary_path(folder: str | None = None) -> str:
    """Default vocabulary in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def held_out(doc_id: Column) -> Column:
    """The quarter of documents kept out of training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def keep_known_languages(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Documents whose language is recognised; only those without letters are dropped.

    The columns stay as they are. The model is fitted on the documents that name a language. If
    none does, every text with letters stays.
    """
    model = train(docs.select("text", "lang"), vocabulary or vocabulary_path())
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_of(F.col("row.text"), model, docs.sparkSession)
    return (docs.select(F.struct("*").alias("row")).select("row", found.alias("found"))
            .where(F.col("found.lang_pred") != UNKNOWN).select("row.*"))


def language_job(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of the labelled ones."""
    docs = table(spark, base, "documents", "doc_id", "text", "lang")
    out = F.coalesce(held_out(F.col("doc_id")), F.lit(False))
    model = train(docs.where(~out), vocabulary_path())
    return (docs.select("doc_id", out.alias("held_out"),
                        language_of(F.col("text"), model, spark).alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))
