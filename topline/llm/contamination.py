"""Passages of benchmark texts in a corpus, found with an FM-index over each shard of documents."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topline.llm.arrays import ALPHANUMERIC, Words, slices, utf8
from topline.llm.fm_index import FMIndex

#: Words in a window, and bytes of text in an index.
WIDTH, SHARD_BYTES = 13, 4 << 20
#: Benchmark text that one pass over the corpus looks for; more takes further passes.
PASS_BYTES = 32 << 20


class Phrases(NamedTuple):
    """Benchmark windows as rows of word numbers, with the items that hold each window."""

    vocabulary: np.ndarray
    rows: np.ndarray
    lengths: np.ndarray
    first: np.ndarray
    items: np.ndarray


def phrases(ids: list, texts: list[str]) -> Phrases:
    """All windows of WIDTH words; an item of fewer words is one window, and one of none has no window."""
    words = Words(*utf8(pa.array(texts, pa.string())), ALPHANUMERIC)
    vocabulary, symbol = np.unique(words.hashes(), return_inverse=True)
    found: dict[bytes, set] = {}
    for k, item in enumerate(ids):
        mine = (symbol[words.first[k]:words.first[k + 1]] + 1).astype(np.int32)
        for at in range(max(len(mine) - WIDTH, 0) + 1 if len(mine) else 0):
            found.setdefault(mine[at:at + WIDTH].tobytes(), set()).add(str(item))
    rows = np.zeros((len(found), WIDTH), np.int32)
    for k, window in enumerate(found):
        rows[k, :len(window) // 4] = np.frombuffer(window, np.int32)
    sizes = [len(x) for x in found.values()]
    return Phrases(vocabulary, rows, (rows > 0).sum(axis=1), np.concatenate(([0], np.cumsum(sizes))).astype(np.int64),
                   np.array([i for x in found.values() for i in sorted(x)], dtype=object))


def _matches(words: Words, wanted: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """(phrase, first word) of all occurrences. Only runs of benchmark words that can hold a window are indexed."""
    hashes = words.hashes()
    at = np.minimum(np.searchsorted(wanted.vocabulary, hashes), len(wanted.vocabulary) - 1)
    symbol = np.where(wanted.vocabulary[at] == hashes, at + 1, 0)
    starts = np.zeros(len(symbol) + 1, dtype=bool)
    starts[words.first] = True
    known = symbol > 0
    begin = np.flatnonzero(known & (starts[:-1] | ~np.concatenate(([False], known[:-1]))))
    end = np.flatnonzero(known & (starts[1:] | ~np.concatenate((known[1:], [False])))) + 1
    long_enough = end - begin >= wanted.lengths.min()
    begin, size = begin[long_enough], (end - begin)[long_enough] + 1
    at = np.arange(int(size.sum())) + np.repeat(begin - np.cumsum(size) + size, size)
    text = np.append(symbol, 0)[at]
    text[np.cumsum(size) - 1] = 0
    phrase, place = FMIndex(text).search(wanted.rows, wanted.lengths)
    return phrase, at[place]


def _scan(wanted):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Phrases(*wanted.value)
        for batch in slices(batches, size=SHARD_BYTES):
            words = Words(*utf8(batch.column("text")), ALPHANUMERIC)
            phrase, start = _matches(words, table) if len(table.rows) and len(words) else (np.zeros(0, np.int64),) * 2
            change = np.bincount(start, minlength=len(words) + 1) - np.bincount(start + table.lengths[phrase], minlength=len(words) + 1)
            hit = np.concatenate(([False], np.cumsum(change)[:-1] > 0, [False]))
            edge = hit[1:] != hit[:-1]
            edge[words.first] |= hit[1:][words.first] & hit[:-1][words.first]
            doc_of = lambda at: np.searchsorted(words.first, at, side="right") - 1
            begin = np.flatnonzero(edge & hit[1:])
            end = np.flatnonzero((edge & hit[:-1]))
            owner = doc_of(begin)
            spans = pa.StructArray.from_arrays([pa.array((x - words.first[owner]).astype(np.int64)) for x in (begin, end)], ["start", "end"])
            pairs = np.unique(np.stack([doc_of(start), phrase], axis=1), axis=0)
            items: list[set] = [set() for _ in range(batch.num_rows)]
            for doc, k in pairs.tolist():
                items[doc].update(table.items[table.first[k]:table.first[k + 1]])
            bounds = pa.array(np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([
                batch.column("row"), batch.column("id"), pa.array(np.diff(words.first).astype(np.int64)), pa.ListArray.from_arrays(bounds, spans),
                pa.array([sorted(x) for x in items], pa.list_(pa.string()))], ["row", "id", "n_words", "spans", "items"])
    return run


def _passes(benchmark: DataFrame) -> Iterator[Phrases]:
    ids, texts, size = [], [], 0
    for item, text in benchmark.toLocalIterator():
        ids.append(item)
        texts.append(text or "")
        size += len(texts[-1])
        if size > PASS_BYTES:
            yield phrases(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield phrases(ids, texts)


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                       item_text_col: str = "text") -> DataFrame:
    """(id, n_words, n_hit, items, spans) for every row: which benchmark items a text holds, and where.

    Words are runs of letters, digits and non-ASCII characters, with A-Z in lower case. An item occurs where 13
    of its consecutive words do, or all of a shorter item. ``spans`` are the merged stretches to remove, as word
    positions [start, end); ``n_hit`` is their length. ``items`` are the ids of the items, as strings in order. Null
    texts have no words, and items without words or id occur nowhere. An empty benchmark leaves all documents clean.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"row long, id {kind}, n_words long, spans array<struct<start:bigint,end:bigint>>, items array<string>"
    wanted = benchmark.where(F.col(item_col).isNotNull()).select(item_col, item_text_col)
    context = docs.sparkSession.sparkContext
    found = [rows.mapInArrow(_scan(context.broadcast(tuple(p))), schema) for p in _passes(wanted)] or [
        rows.mapInArrow(_scan(context.broadcast(tuple(phrases([], [])))), schema)]
    result = found[0]
    if len(found) > 1:
        for more in found[1:]:
            result = result.union(more)
        result = result.groupBy("row").agg(F.first("id").alias("id"), F.first("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"),
                                           F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
        merged = F.aggregate(F.sort_array("spans"), F.expr("cast(array() as array<struct<start:bigint,end:bigint>>)"), _merge)
        result = result.withColumn("spans", merged)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return result.select(F.col("id").alias(id_col), "n_words", hit.alias("n_hit"), "items", "spans")


def _merge(spans, span):
    last = F.element_at(spans, -1)
    joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
    return (F.when(F.size(spans) == 0, F.array(span)).when(F.get(spans, F.size(spans) - 1)["end"] >= span["start"],
            F.concat(F.slice(spans, 1, F.size(spans) - 1), F.array(joined))).otherwise(F.concat(spans, F.array(span))))


def is_contaminated():
    """The rule on the columns of ``find_contamination``: at least 5 % of the words lie in benchmark passages."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
