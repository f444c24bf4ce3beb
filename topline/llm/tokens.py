"""Token ids of whole texts, with each distinct word tokenised once per task."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from topline.llm.arrays import SPACED, Words, edges, slices, utf8

SLICE_BYTES = 4 << 20
#: Words whose ids a task keeps in memory; beyond that it starts anew.
CACHED_WORDS = 500_000
#: How byte-level vocabularies of this family cut a text before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_OF_TEXT = "<|endoftext|>"


def read_ranks(path: str) -> bytes:
    """The content of a rank file (a line for each token: base64 bytes and id), for sending to the tasks."""
    with open(path, "rb") as file:
        return file.read()


def encoder(ranks: bytes):
    """A function from a string to token ids. The end-of-text string is one token, with the first free id."""
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    made = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={END_OF_TEXT: len(table)})
    return lambda text: made.encode(text, allowed_special="all") if END_OF_TEXT in text else made.encode_ordinary(text)


def _chunks(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Stretches that tokenise alike on their own: a word with the white space before it.

    No token reaches over the start of white space, save where non-ASCII white space comes right before
    it; there the stretches stay joined. The last one of a text has the white space at its end.
    """
    words = Words(data, offsets, SPACED)
    one, two, three = (np.concatenate((np.zeros(k, np.uint8), data[:len(data) - k]))[words.ends - 1] if len(data) > k else
                       np.zeros(len(words), np.uint8) for k in range(3))
    wide = ((two == 0xC2) & ((one == 0xA0) | (one == 0x85))) | ((three == 0xE2) & (((two == 0x80) & (one >= 0x80)) | (two == 0x81)))
    wide |= ((three == 0xE3) & (two == 0x80)) | ((three == 0xE1) & (two == 0x9A))
    full = offsets[1:][np.diff(offsets) > 0]
    begins = offsets[:-1][np.diff(offsets) > 0]
    inner = np.setdiff1d(words.ends[~wide], words.ends[words.first[1:][np.diff(words.first) > 0] - 1], assume_unique=True)
    words.starts = np.sort(np.concatenate((begins, inner)))
    words.ends = np.sort(np.concatenate((full, inner)))
    words.first = np.searchsorted(words.starts, offsets)
    return words


def _gather(values: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that start at ``begin`` and are ``length`` long, one after another."""
    at = np.cumsum(length) - length
    return values[np.arange(int(length.sum())) + np.repeat(begin - at, length)]


def tokenize(texts: pa.Array, encode, known: dict[int, list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """(ids, bounds) of a column of texts; ``known`` keeps the ids of words between calls."""
    data, offsets = utf8(texts)
    chunks = _chunks(data, offsets)
    if not len(chunks):
        return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
    hashes = chunks.hashes(lower=False)
    order = np.argsort(hashes)
    bounds = edges(hashes[order])
    first, at = order[bounds[:-1]], np.empty(len(order), np.int64)
    at[order] = np.repeat(np.arange(len(first)), np.diff(bounds))
    if len(known) > CACHED_WORDS:
        known.clear()
    raw, hashes = data.tobytes(), hashes[first].tolist()
    found = list(map(known.get, hashes))
    new = np.array([k for k, ids in enumerate(found) if ids is None], np.int64)
    for k, a, b in zip(new.tolist(), chunks.starts[first[new]].tolist(), chunks.ends[first[new]].tolist(), strict=True):
        found[k] = known[hashes[k]] = encode(raw[a:b].decode("utf-8", "replace"))
    length = np.fromiter(map(len, found), np.int64, len(found))
    flat = np.fromiter(chain.from_iterable(found), np.uint32, int(length.sum()))
    ids = _gather(flat, (np.cumsum(length) - length)[at], length[at])
    return ids, np.concatenate(([0], np.cumsum(length[at])))[chunks.first]


def token_table(docs: DataFrame, ranks: bytes, end_id: int, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs`` with (row, n, ids): a unique row number, and the ids of column ``text``.

    ``ids`` holds little-endian unsigned integers of 16 bits, or 32 if the vocabulary needs them, with
    ``end_id`` as the last. A null text has the end id only.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    kind = "<u2" if max(ranks.count(b"\n") + 1, end_id) < 1 << 16 else "<u4"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, known, row = encoder(shared.value), {}, TaskContext.get().partitionId() << 33
        for batch in slices(batches, size=SLICE_BYTES):
            ids, at = tokenize(batch.column("text"), encode, known)
            ids = np.insert(ids, at[1:], end_id).astype(kind)
            at = (at + np.arange(len(at))) * ids.itemsize
            packed = pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(ids)])
            rows = pa.array(np.arange(row, row + batch.num_rows))
            row += batch.num_rows
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), rows, pa.array(np.diff(at) // ids.itemsize), packed],
                                             [*columns, "row", "n", "ids"])

    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in columns)
    return docs.select(*columns, "text").mapInArrow(run, f"{schema}, row long, n long, ids binary")
