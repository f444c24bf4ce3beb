"""Text batches as NumPy arrays: words, word hashes and shingles without a Python loop per word.

All delimiters used by the operators are ASCII, so words can be cut on UTF-8 bytes: no byte of a
multi-byte character is ever mistaken for one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20
PIECE_BYTES = 1 << 20


def byte_class(excluded: str) -> np.ndarray:
    """True for each byte that belongs to a word, given the ASCII characters that do not."""
    table = np.ones(256, dtype=bool)
    table[[ord(c) for c in excluded]] = False
    return table


#: Words are runs of anything but white space.
SPACED = byte_class(" \t\n\v\f\r")
#: Words are runs of letters, digits and non-ASCII characters.
ALPHANUMERIC = byte_class("".join(chr(c) for c in range(128) if not chr(c).isalnum()))


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every output bit depends on every input bit."""
    x = np.asarray(x, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD1342543DE82EF95)
_BYTE_VALUE = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _ODD)
_LOWER_VALUE = _BYTE_VALUE.copy()
_LOWER_VALUE[ord("A"):ord("Z") + 1] = _BYTE_VALUE[ord("a"):ord("z") + 1]


def _powers(n: int) -> np.ndarray:
    out = np.full(max(n, 1), _BASE, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string or binary column; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, at, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(at, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets.astype(np.int64) - int(offsets[0])


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches in slices of about ``size`` bytes of text; a longer text has a slice of its own."""
    for batch in batches:
        _, offsets = utf8(batch.column(text))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


class Words:
    """The words of a slice of texts.

    ``starts`` and ``ends`` are byte positions, ``first`` has for each text the index of its first
    word (and one entry more, the number of all words).
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, kind: np.ndarray = SPACED):
        inside = kind[data]
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[offsets] = True
        open_ = inside.copy()
        open_[1:] &= ~inside[:-1] | edge[1:-1]
        shut = inside.copy()
        shut[:-1] &= ~inside[1:] | edge[1:-1]
        self.data = data
        self.starts = np.flatnonzero(open_)
        self.ends = np.flatnonzero(shut) + 1
        self.first = np.searchsorted(self.starts, offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self, lower: bool = True) -> np.ndarray:
        """A 64-bit hash of each word; ``lower`` folds A-Z."""
        value, out = _LOWER_VALUE if lower else _BYTE_VALUE, np.empty(len(self), np.uint64)
        length = self.ends - self.starts
        powers, begin = _powers(int(length.max()) if len(length) else 1), 0
        filled = np.concatenate(([0], np.cumsum(length)))
        while begin < len(self):
            end = max(begin + 1, int(np.searchsorted(filled, filled[begin] + PIECE_BYTES, side="right")) - 1)
            at = filled[begin:end] - filled[begin]
            within = np.arange(filled[end] - filled[begin]) - np.repeat(at, length[begin:end])
            byte = self.data[within + np.repeat(self.starts[begin:end], length[begin:end])]
            out[begin:end] = np.add.reduceat(value[byte] * powers[within], at)
            begin = end
        return mix(out)


def windows(values: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, starts) of each run of ``width`` values that lies within one text."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out *= _BASE
        out += values[k:k + n]
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    starts = np.flatnonzero(text[:n] == text[width - 1:])
    return mix(out[starts]), starts


def shingle_sets(values: np.ndarray, first: np.ndarray, width: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text; a shorter text is one shingle, an empty one has none."""
    shingles, starts = windows(values, first, width)
    bounds = np.searchsorted(starts, first)
    out = []
    for k in range(len(first) - 1):
        a, b = first[k], first[k + 1]
        if 0 < b - a < width:
            whole = np.uint64(b - a)
            for v in values[a:b]:
                whole = mix(np.array([whole]) * _ODD + v)[0]
            out.append(np.array([whole], np.uint64))
        else:
            out.append(distinct(shingles[bounds[k]:bounds[k + 1]]))
    return out


def edges(*columns: np.ndarray) -> np.ndarray:
    """Bounds of the runs of equal rows."""
    if not len(columns[0]):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate(([True], np.any([c[1:] != c[:-1] for c in columns], axis=0), [True])))


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, sorted. On hashes this takes a small part of the time of ``np.unique``, which builds a table of them first."""
    values = np.sort(values)
    fresh = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=fresh[1:])
    return values[fresh]


def binary(values: np.ndarray, at: np.ndarray) -> pa.Array:
    """The runs of ``values`` between the bounds ``at``."""
    return pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer((at * values.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def packed_by(hashes: np.ndarray, buckets: int, columns: dict[str, np.ndarray], kinds: dict[str, str]) -> dict[str, pa.Array]:
    """A row for each bucket of ``hashes``, with its values in their order: neighbours compress well."""
    bucket = (hashes % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    at = edges(bucket[order])
    return {"bucket": pa.array(bucket[order][at[:-1]])} | {c: binary(columns[c].astype(kind)[order], at) for c, kind in kinds.items()}
