"""Near-duplicate documents by the Jaccard similarity of their word n-grams."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topline.llm.arrays import SPACED, Words, mix, shingle_sets
from topline.llm.jaccard import band_count, minhash_keys, similar_groups
from topline.llm.storage import BATCH_ROWS, rows_per_batch

#: MinHash values in a blocking key, and the chance that a pair right at the threshold shares no key.
ROWS, MISSED = 8, 1e-6


def word_shingles(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    words = Words(data, offsets, SPACED)
    return shingle_sets(words.hashes(), words.first, width)


def profile(data: np.ndarray, offsets: np.ndarray, width: int, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Sizes, fingerprints and keys of texts, for ``similar_groups``."""
    sets = word_shingles(data, offsets, width)
    size, values = np.array([len(s) for s in sets]), np.concatenate(sets)
    at, full = np.concatenate(([0], np.cumsum(size))), np.flatnonzero(size)
    prints = np.zeros((2, len(size)), np.uint64)
    if len(full):
        for k, side in enumerate((np.uint64(0), ~np.uint64(0))):
            prints[k, full] = np.add.reduceat(mix(values ^ side), at[full])
    return size, prints[0], prints[1], minhash_keys(values, at, band_count(percent, ROWS, MISSED), ROWS)


def ngram_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id) per document.

    Words are runs of anything but white space, with A-Z in lower case. A document's set holds its
    distinct runs of ``width`` words; a shorter document is one shingle as a whole; one without words or
    text has an empty set and no partners. Documents link when their sets have a Jaccard similarity of
    ``percent`` % or more, and ``component_id`` is the smallest id that links reach. Rows without an id are
    left out, and repeated ids count once, with the first text in sort order.

    Overlaps are counted exactly, in blocks of documents that share a key. A pair right at the threshold shares
    none with a probability of one in a million, and more similar pairs with a far smaller one.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    with rows_per_batch(docs.sparkSession, BATCH_ROWS):
        groups = similar_groups(texts, partial(profile, width=width, percent=percent), partial(word_shingles, width=width), percent)
    return groups.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))
