"""Small corpora that the tests make up, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, hash int"
WORDS = ("stone river cloud maple lantern copper velvet harbor meadow thunder willow ember falcon "
         "garden silver winter candle forest marble ocean").split()


def prose(seed: int, words: int) -> str:
    """Made-up text that repeats for the same seed."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(words))


def documents(spark, texts, sources=None, langs=None):
    """A table of documents with two columns more, named as operators may name their own."""
    rows = [(i, text, (langs or {}).get(i, "en"), (sources or {}).get(i, f"s{i % 3}"),
             None if text is None else len(text), "extra", i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def stored(spark, folder, **tables):
    """Write tables as a source folder and return its path."""
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder
