"""Removal of byte strings that an earlier document already has, with suffix arrays over candidate stretches."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topline.llm.arrays import Words, binary, edges, mix, slices, utf8
from topline.llm.storage import stored

#: Length of a repeat in bytes, length of an anchor, and anchors to choose from in each window.
LENGTH, GRAM = 50, 16
CHOICE = LENGTH - GRAM + 1
#: Window starts that are looked at together, stretches that one task sorts, and single windows cut out together.
BLOCK, BUCKET, WINDOWS = 1 << 20, 100_000, 50_000
#: The place of the anchor in a window that is compared as a whole.
ALONE = 255
#: The bits of an anchor's hash by which documents are found to share it.
KEY = np.uint64((1 << 48) - 1)

#: How the pieces of a bucket travel. Ids and places are split, so that the parts that hardly change compress to nothing.
PACKED = {"near": "<u2", "far": "<i8", "print": "<i8", "low": "<u4", "high": "<i4", "known": "u1"}

_STEP, _BITS = np.uint64(0xD1342543DE82EF95), np.arange(0, 64, 8, dtype=np.uint64)


def _anchor(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Hashes of GRAM bytes, given as two numbers each."""
    return mix(low * np.uint64(0xD1342543DE82EF95) + high)


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash, text, start, size * 256 + place) of stretches that cover every window of LENGTH bytes.

    Each window chooses its GRAM bytes of the smallest hash as its anchor. Neighbours mostly choose alike and
    form a stretch. Equal windows have equal anchors, whatever stands around them.
    """
    out: list[tuple] = [(np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 3)]
    for low in range(0, len(data) - LENGTH + 1, BLOCK):
        part = data[low:low + BLOCK + LENGTH - 1]
        eight = np.ndarray(len(part) - 7, "<u8", np.ascontiguousarray(part).data, strides=(1,))
        gram = _anchor(eight[:-8], eight[8:])
        least = gram & ~np.uint64((1 << 21) - 1) | np.arange(len(gram), dtype=np.uint64)
        width = 1
        while width < CHOICE:
            step = min(width, CHOICE - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        place = (least & np.uint64((1 << 21) - 1)).astype(np.int64)
        text = np.searchsorted(offsets, np.arange(low, low + len(place)), side="right") - 1
        whole = np.arange(low, low + len(place)) + LENGTH <= offsets[text + 1]
        edge = np.ones(len(place) + 1, dtype=bool)
        edge[1:-1] = (place[1:] != place[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1])
        edge = np.flatnonzero(edge)
        begin, end = edge[:-1][whole[edge[:-1]]], edge[1:][whole[edge[:-1]]]
        out.append((gram[place[begin]], text[begin], begin + low - offsets[text[begin]], (end - begin + LENGTH - 1) * 256 + place[begin] - begin))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each stretch. An anchor that several documents of a batch share leaves under its own key once,
    with the number of its stretches there. ``tag`` holds 48 bits of the anchor's hash, then size and place: these
    rows are many, and the fewer of their bytes are random, the better they compress."""
    for batch in batches:
        held, docs, prints = [], [], []
        for part in slices(iter([batch])):
            key, text, start, shape = anchors(*utf8(part.column("text")))
            held.append((key, start << 16 | shape))
            docs.append(part.column("doc").to_numpy()[text])
            prints.append(part.column("print").to_numpy()[text])
        if not held:
            continue
        key, at = (np.concatenate(x) for x in zip(*held, strict=True))
        doc = np.concatenate(docs)
        _, first, group = np.unique(key, return_index=True, return_inverse=True)
        shared = np.zeros(len(first), dtype=bool)
        shared[group[doc != doc[first][group]]] = True
        again = np.ones(len(key), dtype=bool)
        again[first] = False
        again &= shared[group]
        many = np.where(shared[group], np.where(again, 0, np.bincount(group)[group]), 1)
        key[again] = mix(key[again] + np.flatnonzero(again).astype(np.uint64))
        named = {"tag": (key << np.uint64(16) | (at & 0xFFFF).astype(np.uint64)).view(np.int64), "start": at >> 16, "doc": doc, "print": np.concatenate(prints),
                 "shared": shared[group], "many": many}
        yield pa.RecordBatch.from_pydict({c: pa.array(x) for c, x in named.items()})


def _first_of_equals(hashes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """The smallest document with the same stretch, for each stretch."""
    order = np.lexsort((doc, hashes))
    fresh = np.concatenate(([True], hashes[order][1:] != hashes[order][:-1])) if len(order) else np.zeros(0, bool)
    out = np.empty_like(doc)
    out[order] = doc[order][np.flatnonzero(fresh)[np.cumsum(fresh) - 1]]
    return out


def _stretches(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, bounds) of stretches, one after another."""
    at = np.concatenate(([0], np.cumsum(size)))
    return data[np.arange(at[-1]) + np.repeat(start - at[:-1], size)], at


def _hashes(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    whole = Words(data[:0], np.zeros(1, np.int64))
    whole.data, whole.starts, whole.ends = data, at[:-1], at[1:]
    return whole.hashes(lower=False)


def _pieces(bucket: np.ndarray, doc: np.ndarray, print_: np.ndarray, at: np.ndarray, mine: np.ndarray, data: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
    """A row for each piece, with its bytes where ``mine`` holds."""
    strings = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)])
    strings = pa.compute.if_else(pa.array(mine), strings, pa.scalar(None, pa.binary()))
    return pa.RecordBatch.from_arrays([pa.array(bucket.astype(np.int64)), pa.array(doc), pa.array(print_), pa.array(at), strings], ["bucket", "doc", "print", "at", "piece"])


def _grams(data: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The hashes of the anchors at some positions."""
    gram = _stretches(data, start, np.full(len(start), GRAM))[0].view("<u8")
    return _anchor(gram[::2], gram[1::2])


def _cut_out(buckets: int, crowded: np.ndarray):
    """The bytes of shared stretches. Of equal ones in a batch only the first document's leave the task.

    Stretches go to the bucket of their anchor. Those around a ``crowded`` anchor are cut into their windows of
    LENGTH bytes, and each window goes to the bucket of its own bytes: equal windows still meet there.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            _, once = np.unique(np.rec.fromarrays([batch.column("doc").to_numpy(), batch.column("print").to_numpy()]), return_index=True)
            batch = batch.take(pa.array(np.sort(once)))
            data, offsets = utf8(batch.column("text"))
            lists = batch.column("at")
            many = np.diff(lists.offsets.to_numpy())
            at, text = lists.flatten().to_numpy(), np.repeat(np.arange(len(many)), many)
            start, size, place = at >> 16, at >> 8 & 255, at & 255
            doc, print_ = batch.column("doc").to_numpy()[text], batch.column("print").to_numpy()[text]
            piece, bounds = _stretches(data, start + offsets[text], size)
            hashes = _hashes(piece, bounds)
            mine = _first_of_equals(hashes, doc) == doc
            gram = _grams(piece, bounds[:-1] + place)
            apart = mine & np.isin(gram & KEY, crowded)
            rest = np.flatnonzero(~apart)
            bucket = np.where(mine, gram, hashes + text.astype(np.uint64)) % np.uint64(buckets)
            yield _pieces(bucket[rest], doc[rest], print_[rest], at[rest], mine[rest], *_stretches(piece, bounds[rest], size[rest]))

            apart = np.flatnonzero(apart)
            for low in range(0, len(apart), WINDOWS // CHOICE):
                some = apart[low:low + WINDOWS // CHOICE]
                many = size[some] - LENGTH + 1
                own = np.repeat(some, many)
                shift = np.arange(len(own)) - np.repeat(np.cumsum(many) - many, many)
                window, edges = _stretches(piece, bounds[own] + shift, np.full(len(own), LENGTH))
                hashes = _hashes(window, edges)
                first = _first_of_equals(hashes, doc[own]) == doc[own]
                bucket = np.where(first, hashes, hashes + own.astype(np.uint64)) % np.uint64(buckets)
                yield _pieces(bucket, doc[own], print_[own], start[own] + shift << 16 | LENGTH << 8 | ALONE, first, window, edges)
    return run


def _packed(cut):
    """The pieces that ``cut`` gives at once, with a row for each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in cut(batches):
            rows = rows.take(pa.array(np.argsort(rows.column("bucket").to_numpy(), kind="stable")))
            bucket, doc, print_, at = (rows.column(c).to_numpy() for c in ("bucket", "doc", "print", "at"))
            known = rows.column("piece").is_null().to_numpy(zero_copy_only=False)
            bounds = edges(bucket)
            parts = dict(zip(PACKED, (doc & 0xFFFF, doc >> 16, print_, at & 0xFFFFFFFF, at >> 32, known), strict=True))
            data, ends = utf8(rows.column("piece"))
            yield pa.RecordBatch.from_pydict({"bucket": pa.array(bucket[bounds[:-1]])} | {c: binary(parts[c].astype(kind), bounds) for c, kind in PACKED.items()}
                                             | {"pieces": binary(data, ends[bounds])})
    return run


def _suffix_array(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(positions, bytes up to the end of their text) of suffixes in lexicographic order.

    Only suffixes whose first ``length`` bytes another one shares are sorted: no other starts a repeat.
    """
    many = np.maximum(np.diff(bounds) - length + 1, 0)
    start = np.arange(many.sum()) + np.repeat(bounds[:-1] - np.cumsum(many) + many, many)
    room = np.repeat(bounds[1:], many) - start
    power = np.full(len(data) + 1, _STEP, np.uint64)
    back = np.full(len(data) + 1, pow(int(_STEP), -1, 1 << 64), np.uint64)
    power[0] = back[0] = 1
    power, back = np.multiply.accumulate(power), np.multiply.accumulate(back)
    upto = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(data) * power[:-1], dtype=np.uint64)))
    head = (upto[start + length] - upto[start]) * back[start]
    order = np.argsort(head)
    same = np.concatenate(([False], head[order][1:] == head[order][:-1], [False])) if len(head) else np.zeros(1, bool)
    some = order[same[1:] | same[:-1]]
    start, room = start[some], room[some]

    eight = np.ndarray(len(data) + 1, ">u8", np.concatenate((data, np.zeros(8, np.uint8))).data, strides=(1,))
    keys = [room]
    for k in reversed(range(0, int(room.max(initial=0)), 8)):
        past = np.clip(8 - (room - k), 0, 8)
        word = eight[np.minimum(start + k, len(data))].astype(np.uint64)
        keys.append(np.where(past < 8, word >> _BITS[past % 8] << _BITS[past % 8], 0))
    order = np.lexsort(keys)
    return start[order], room[order]


def maximal_repeats(data: np.ndarray, bounds: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """(size, positions) of each string of ``length`` bytes or more that repeats and can't be made longer.

    Neighbours in the suffix array share prefixes. A stack of open intervals follows the rise and fall of the
    shared length: each interval that closes is a repeat with all its places. It is maximal on the right by
    construction, and on the left if different bytes (or the start of a text) stand before its places.
    """
    order, room = _suffix_array(data, bounds, length)
    if len(order) < 2:
        return
    shared = np.zeros(len(order) + 1, np.int64)
    left, limit = np.arange(len(order) - 1), np.minimum(room[1:], room[:-1])
    for k in range(int(limit.max())):
        left = left[(limit[left] > k)]
        left = left[data[order[left] + k] == data[order[left + 1] + k]]
        shared[left + 1] += 1
    before = np.where(np.isin(order, bounds[:-1]), -1 - np.arange(len(order)), data[order - 1])
    stack: list[tuple[int, int]] = []
    for k in np.flatnonzero((shared >= length) | (np.concatenate(([0], shared[:-1])) >= length)).tolist():
        low, now = k - 1, int(shared[k])
        while stack and stack[-1][0] > now:
            size, low = stack.pop()
            if (before[low:k] != before[low]).any():
                yield size, order[low:k]
        if now >= length and (not stack or stack[-1][0] < now):
            stack.append((now, low))


def _mark(table: pa.Table) -> pa.Table:
    """The parts of a bucket's stretches that a smaller document has: (doc, print, start, end)."""
    table = table.combine_chunks()
    near, far, print_, low, high, known = (utf8(table.column(c))[0].view(kind) for c, kind in PACKED.items())
    doc, at, known = far << 16 | near, high.astype(np.int64) << 32 | low, known > 0
    start, size, place = at >> 16, at >> 8 & 255, at & 255
    marks = [np.stack([doc[known], print_[known], start[known], start[known] + size[known]])]
    doc, print_, start, size, place = (x[~known] for x in (doc, print_, start, size, place))
    data, bounds = utf8(table.column("pieces"))[0], np.concatenate(([0], np.cumsum(size)))
    if len(doc):
        hashes = _hashes(data, bounds)
        least = _first_of_equals(hashes, doc)
        later = doc > least
        marks.append(np.stack([doc[later], print_[later], start[later], start[later] + size[later]]))
        _, one, same = np.unique(hashes, return_index=True, return_inverse=True)
        # An anchor with a single kind of stretch around it is settled; only the others are sorted.
        gram = np.where(place[one] == ALONE, hashes[one], _grams(data, bounds[one] + np.where(place[one] == ALONE, 0, place[one])))
        _, anchor, kinds = np.unique(gram, return_inverse=True, return_counts=True)
        open_ = np.flatnonzero(kinds[anchor] > 1)
        number = np.full(len(one), -1)
        number[open_] = np.arange(len(open_))
        same, one = np.where(later, -1, number[same]), one[open_]
        piece, at = _stretches(data, bounds[one], size[one])
        owner, rows = least[one], np.argsort(same, kind="stable")
        sorted_same = same[rows]
        for length, places in maximal_repeats(piece, at, LENGTH):
            kind = np.searchsorted(at, places, side="right") - 1
            hit = owner[kind] > owner[kind].min()
            for k, offset in zip(kind[hit].tolist(), (places - at[kind])[hit].tolist(), strict=True):
                mine = rows[np.searchsorted(sorted_same, k):np.searchsorted(sorted_same, k, side="right")]
                marks.append(np.stack([doc[mine], print_[mine], start[mine] + offset, start[mine] + offset + length]))
    return pa.table(dict(zip(("doc", "print", "start", "end"), np.concatenate(marks, axis=1), strict=True)))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        data, offsets = utf8(batch.column("text"))
        raw, out = data.tobytes(), []
        for k, marks in enumerate(batch.column("marks")):
            text = raw[offsets[k]:offsets[k + 1]]
            gone, spans, kept = 0, 0, text
            if marks.is_valid:
                start, end = (marks.values.field(c).to_numpy() for c in ("start", "end"))
                change = np.bincount(start, minlength=len(text) + 1) - np.bincount(end, minlength=len(text) + 1)
                inside = np.cumsum(change)[:-1] > 0
                gone, spans = int(inside.sum()), int((inside & ~np.concatenate(([False], inside[:-1]))).sum())
                kept = np.frombuffer(text, np.uint8)[~inside].tobytes()
            out.append((len(text), gone, spans, hashlib.sha256(kept).hexdigest(), kept))
        columns = [pa.array(x, t) for x, t in zip(zip(*out, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("doc"), *columns], ["doc", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc, print, text). The fingerprint tells texts of one id apart; it is 0 everywhere if no id has two texts."""
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc"), F.coalesce(text_col, F.lit("")).alias("text"))
    own = F.xxhash64("text")
    clash = texts.groupBy("doc").agg(F.min(own).alias("low"), F.max(own).alias("high")).where("low < high")
    return texts.select("doc", (F.lit(0).cast("long") if clash.isEmpty() else own).alias("print"), "text")


def shared_pieces(texts: DataFrame, packed: bool = False) -> DataFrame:
    """(bucket, doc, print, at, piece): what documents may share, dealt so that equal windows meet in a bucket.

    A bucket holds about BUCKET pieces, also where one anchor has many more stretches than that. ``packed`` gives the
    same pieces in far fewer rows, each with many pieces of a bucket in the columns PACKED and ``pieces``.
    """
    key = F.shiftrightunsigned("tag", 16)
    found = texts.mapInArrow(_find, "tag long, start long, doc long, print long, shared boolean, many long").repartition(key)
    found = found.select("doc", "print", F.shiftleft("start", 16).bitwiseOR(F.col("tag").bitwiseAND(0xFFFF)).alias("at"), key.alias("key"), "shared", "many")
    same = Window.partitionBy("key")
    found = found.select("doc", "print", "at", (F.col("shared") | (F.min("doc").over(same) < F.max("doc").over(same))).alias("shared"),
                         F.struct("key", F.sum("many").over(same).alias("many")).alias("anchor")).where("shared")
    found = stored(found.groupBy("doc", "print").agg(F.sort_array(F.collect_set("at")).alias("at"),
                                                     F.collect_set(F.when(F.col("anchor.many") > BUCKET, F.col("anchor"))).alias("crowded")), "stretches")
    crowded = found.select(F.explode("crowded").alias("anchor")).select("anchor.*").distinct().collect()
    windows = CHOICE * sum(r.many for r in crowded)
    buckets = 1 + ((found.agg(F.sum(F.size("at"))).first()[0] or 0) + windows) // BUCKET
    cut = _cut_out(buckets, np.array([r.key for r in crowded], np.int64).view(np.uint64))
    held = texts.join(found.select("doc", "print", "at"), ["doc", "print"])
    if packed:
        return held.mapInArrow(_packed(cut), ", ".join(["bucket long", *(f"{c} binary" for c in PACKED), "pieces binary"]))
    return held.mapInArrow(cut, "bucket long, doc long, print long, at long, piece binary")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept_sha256, kept) for every document with an id, a whole number.

    Texts are UTF-8 bytes. A byte goes if it lies in a string of 50 bytes that also starts in a document with a
    smaller id; all texts are judged as they came. ``n_spans`` counts the stretches removed, and ``kept`` holds the
    rest. A null text counts as an empty one, and texts under 50 bytes stay whole. Rows without an id are left
    out. Rows that share an id each have a result, and take nothing from one another.

    Every window of 50 bytes chooses an anchor by its content alone. Only stretches whose anchor occurs in several
    documents are sorted, by anchor, so equal windows always meet. An anchor with too many stretches for one task
    has its windows compared one by one instead, spread by their content. Copies are settled before that, within a batch
    and then within a task, so a text with many copies is sorted once.
    """
    texts = _texts(docs, id_col, text_col)
    marks = shared_pieces(texts, packed=True).groupBy("bucket").applyInArrow(_mark, "doc long, print long, start long, end long")
    marks = marks.groupBy("doc", "print").agg(F.collect_list(F.struct("start", "end")).alias("marks"))
    return texts.join(marks, ["doc", "print"], "left").select("doc", "text", "marks").mapInArrow(
        _remove, "doc long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary").withColumnRenamed("doc", id_col)
