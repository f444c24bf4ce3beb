"""Packing of documents into training sequences that each hold the same mixture of sources."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topline.llm.arrays import slices
from topline.llm.storage import BATCH_ROWS, rows_per_batch, stored
from topline.llm.tokens import read_ranks, token_table

#: Documents in a bucket of a queue: what one task puts in order at once.
QUEUE_ROWS = 50_000


def _queues(tokens: DataFrame) -> DataFrame:
    """(row, before): each document with the number of tokens before it in its queue.

    A queue is in order of a hash of the document id. Buckets of that hash are summed first, so that no
    task needs a whole queue.
    """
    buckets = 1 + tokens.count() // QUEUE_ROWS
    rows = tokens.select("row", "queue", "n", F.xxhash64("doc").alias("order")).withColumn("bucket", F.pmod("order", F.lit(buckets)))
    ahead = Window.partitionBy("queue").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("queue", "bucket").agg(F.sum("n").alias("total"))
    totals = totals.select("queue", "bucket", F.coalesce(F.sum("total").over(ahead), F.lit(0)).alias("ahead"))
    inside = Window.partitionBy("queue", "bucket").orderBy("order", "row").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("upto", F.sum("n").over(inside)).join(totals, ["queue", "bucket"])
    return rows.select("row", (F.col("ahead") + F.col("upto") - F.col("n")).alias("before"))


class Rounds:
    """Deficit round-robin over queues in closed form.

    Each round a queue may send its allowance, and carries the fraction of a token that it could not use into the
    next. So what it has sent after some rounds, and every token's place in the whole stream, follows from the totals
    alone. Fractions are rounded on the running sum over the queues, so that all of a round adds up.
    """

    def __init__(self, totals: list[int], allowances: list[float]):
        self.totals, self.allowances = np.array(totals, np.int64), np.array(allowances, np.float64)
        self.upto = np.concatenate(([0.0], np.cumsum(self.allowances)))

    def sent(self, queue: np.ndarray | int, rounds: np.ndarray) -> np.ndarray:
        """How many tokens of a queue have gone after so many rounds."""
        return np.minimum(self.totals[queue], (np.floor(rounds * self.upto[queue + 1]) - np.floor(rounds * self.upto[queue])).astype(np.int64))

    def of(self, queue: np.ndarray, token: np.ndarray) -> np.ndarray:
        """The round that sends each token of a queue."""
        rounds = np.floor(token / self.allowances[queue]).astype(np.int64)
        while (late := self.sent(queue, rounds) <= token).any():
            rounds += late
        while (early := self.sent(queue, rounds - 1) > token).any():
            rounds -= early
        return rounds

    def place(self, queue: np.ndarray, rounds: np.ndarray) -> np.ndarray:
        """How many tokens of all queues go before the turn of ``queue`` in each round."""
        out = np.zeros(len(rounds), np.int64)
        for other in range(len(self.totals)):
            out += self.sent(other, np.where(other < queue, rounds, rounds - 1))
        return out


def _pieces(rounds: Rounds, queue: np.ndarray, before: np.ndarray, n: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(document, start, size, place) of the pieces of documents, cut by turns and by sequences, in order."""
    first = rounds.of(queue, before)
    many = rounds.of(queue, before + n - 1) - first + 1
    doc = np.repeat(np.arange(len(n)), many)
    turn = first[doc] + np.arange(len(doc)) - np.repeat(np.cumsum(many) - many, many)
    own = queue[doc]
    opened = rounds.sent(own, turn - 1)
    start = np.maximum(before[doc], opened)
    size = np.minimum((before + n)[doc], rounds.sent(own, turn)) - start
    place = rounds.place(own, turn) + start - opened
    cut = np.where(place // length < (place + size - 1) // length, length - place % length, size)
    parts = np.where(cut < size, 2, 1)
    again = np.concatenate(([False], np.diff(np.repeat(np.arange(len(doc)), parts)) == 0))
    doc, start, size, place, cut = (np.repeat(x, parts) for x in (doc, start - before[doc], size, place, cut))
    return doc, start + again * cut, np.where(again, size - cut, cut), place + again * cut


def _packed(rounds: Rounds, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text="ids"):
            queue, before, n = (batch.column(c).to_numpy() for c in ("queue", "before", "n"))
            doc, start, size, place = _pieces(rounds, queue, before, n, length)
            raw = b"".join(x.as_buffer() for x in batch.column("ids"))
            ids = np.frombuffer(raw, f"<u{len(raw) // int(n.sum())}").astype("<u4")
            at = np.concatenate(([0], np.cumsum(size * 4)))
            view = memoryview(ids).cast("B")
            sums = [zlib.crc32(view[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc").take(pa.array(doc)), pa.array(start), pa.array(size), pa.array(sums, pa.int64()), pa.array(n[doc]), pa.array(place // length),
                pa.array(place % length), pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(ids)])],
                ["doc", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"])
    return run


def pack_documents(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                   length: int = 1024, least: int = 16, end_id: int = 0, shares: dict[str, float] | None = None) -> DataFrame:
    """Pieces of all documents, packed into sequences of ``length`` tokens by deficit round-robin over sources.

    In each round a source sends its share of ``length`` tokens, so every full sequence holds the mixture, to a token or
    two for each source. ``shares`` sets the mixture; without it every source has its share of all tokens, and all queues
    end together. Sources that have no share, or would send fewer than ``least`` tokens a round, queue up together:
    documents are not cut into crumbs, and at most ``length / least`` queues, or those of ``shares``, reach the tasks.

    Returns (id, start, length, ids_crc32, doc_tokens, sequence_id, offset, ids): ``ids`` are the piece's
    token ids, 32-bit little-endian. Every document ends with ``end_id``; a null or empty text is that id
    alone. Sequences have no gaps, and only the last can be short. Rows that share an id are packed each for
    itself; a null id is kept, and a null source counts as the source ''. ``shares`` must be above 0.
    """
    rows = docs.select(F.col(id_col).alias("doc"), F.col(source_col).cast("string").alias("source"), F.col(text_col).alias("text"))
    with rows_per_batch(docs.sparkSession, BATCH_ROWS):
        tokens = stored(token_table(rows.withColumn("source", F.coalesce("source", F.lit(""))), read_ranks(ranks_path), end_id, ["doc", "source"]), "tokens")
    totals = tokens.groupBy("source").agg(F.sum("n").alias("n"))
    total = totals.agg(F.sum("n")).first()[0] or 0
    named = totals.where(F.col("source").isin(*shares) if shares else F.col("n") * length >= total * least)
    own = {r.source: r.n for r in named.orderBy("source").collect()}
    rest = total - sum(own.values())
    weights = [rest / max(total, 1) if shares is None else min(shares.values()), *(own[s] / total if shares is None else shares[s] for s in own)]
    allowances = [max(w / (1.0 if shares is None else sum(weights)) * length, least) for w in weights]
    queue = F.array_position(F.lit(list(own)), F.col("source")).cast("long") if own else F.lit(0).cast("long")
    tokens = tokens.withColumn("queue", queue)
    kind = docs.schema[id_col].dataType.simpleString()
    return (tokens.select("row", "doc", "queue", "n", "ids").join(_queues(tokens), "row").mapInArrow(
        _packed(Rounds([rest, *own.values()], allowances), length),
        f"doc {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary").withColumnRenamed("doc", id_col))
