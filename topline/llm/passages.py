"""Removal of word passages that occur earlier in a corpus, found by anchors at the places of a difference cover.

The places COVER modulo PERIOD are a perfect difference set: whatever the distance of two places, both can be moved
forward by the same number of words, less than PERIOD, so that both lie on the cover. So two equal windows of WIDTH
words have an anchor of ANCHOR words in common that starts at cover places of both texts, and only those anchors are
hashed and compared, four for 13 words. Where an anchor occurs twice, it is extended to the windows around it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topline.llm.arrays import SPACED, Words, binary, edges, mix, packed_by, slices, utf8, windows

WIDTH, PERIOD, COVER = 20, 13, (0, 1, 3, 9)
ANCHOR = WIDTH - PERIOD + 1
#: Text in a batch, and text whose anchors or windows one task compares at a time.
SLICE_BYTES, BUCKET_BYTES = 4 << 20, 32 << 20

#: A place in the corpus, as packed numbers. A text is named by its id and a fingerprint, since ids may repeat.
PLACE = {"doc": "<i8", "print": "<i8", "start": "<i4"}
#: A place with its key. The bucket is part of a key, so 32 bits keep most anchors of a bucket apart; windows have 64 more.
KEYED = {"key": "<u4", "more": "<u8", **PLACE}


def _later_places(order: np.ndarray, same: np.ndarray, *place: np.ndarray) -> np.ndarray:
    """Rows elsewhere than the first of their run, from the rows in order and whether each is the ``same`` as the one before."""
    first = order[np.flatnonzero(~same)[np.cumsum(~same) - 1]]
    return order[np.any([p[order] != p[first] for p in place], axis=0)]


def _sent(batch: pa.RecordBatch, words: Words, keys: np.ndarray, more: np.ndarray, starts: np.ndarray, first_too: bool, buckets: int) -> Iterator[pa.RecordBatch]:
    """The places of keys in a batch whose texts are in order. Of equal keys only the first has to meet other batches;
    the others are settled, and so is the first if ``first_too``. So a key found everywhere leaves once for each batch."""
    if not len(keys):
        return
    text = np.searchsorted(words.first, starts, side="right") - 1
    places = {"key": keys >> np.uint64(32), "more": more, "doc": batch.column("doc").to_numpy()[text], "print": batch.column("print").to_numpy()[text],
              "start": starts - words.first[text]}
    order = np.argsort(keys, kind="stable")
    same = np.concatenate(([False], (keys[order][1:] == keys[order][:-1]) & (more[order][1:] == more[order][:-1])))
    later = np.zeros(len(keys), dtype=bool)
    later[_later_places(order, same, places["doc"], places["print"], places["start"])] = True
    open_ = np.flatnonzero(~later)
    if first_too:
        later[order[:-1][same[1:]]] = True
    places["more"] = np.where(later, 0, more)
    for settled, rows, hashes in ((False, open_, keys[open_]), (True, np.flatnonzero(later), np.full(int(later.sum()), keys[0]))):
        sent = packed_by(hashes, buckets, {c: x[rows] for c, x in places.items()}, KEYED)
        yield pa.RecordBatch.from_pydict(sent | {"settled": pa.array(np.full(len(sent["bucket"]), settled))})


def _found(pick, buckets: int):
    """The settled places of a bucket, and those that ``pick`` chooses from the others, by buckets of texts."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        settled = np.repeat(table.column("settled").to_numpy(), np.diff(utf8(table.column("key"))[1]) // 4)
        places = {c: utf8(table.column(c))[0].view(kind) for c, kind in KEYED.items()}
        chosen = np.flatnonzero(~settled)
        chosen = np.concatenate((np.flatnonzero(settled), chosen[pick(*(x[chosen] for x in places.values()))]))
        chosen = chosen[np.lexsort((places["print"][chosen], places["doc"][chosen]))]
        return pa.table(packed_by(mix(places["print"][chosen]), buckets, {c: places[c][chosen] for c in PLACE}, PLACE))
    return run


def _by_text(table: pa.Table) -> pa.Table:
    """A row for each text of a bucket, with all its places."""
    table = table.combine_chunks()
    doc, print_, start = (utf8(table.column(c))[0].view(kind) for c, kind in PLACE.items())
    order = np.lexsort((start, print_, doc))
    at = edges(doc[order], print_[order])
    return pa.table({"doc": doc[order][at[:-1]], "print": print_[order][at[:-1]], "starts": binary(start[order], at)})


def _repeated(key, more, doc, print_, start) -> np.ndarray:
    """Places whose key occurs at another place too."""
    order = np.argsort(key)
    same = np.concatenate(([False], key[order][1:] == key[order][:-1], [False]))
    return order[same[1:] | same[:-1]]


def _later(key, more, doc, print_, start) -> np.ndarray:
    """Places whose key occurs at an earlier place."""
    some = _repeated(key, more, doc, print_, start)
    some = some[np.lexsort((start[some], print_[some], doc[some], more[some], key[some]))]
    if not len(some):
        return some
    same = np.concatenate(([False], (key[some][1:] == key[some][:-1]) & (more[some][1:] == more[some][:-1])))
    return _later_places(some, same, doc, print_, start)


def _words(batch: pa.RecordBatch) -> Words:
    return Words(*utf8(batch.column("text")), SPACED)


def _anchors(buckets: int):
    """The anchors of texts that are long enough for a window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SLICE_BYTES):
            words = _words(batch)
            keys, starts = windows(words.hashes(lower=False), words.first, ANCHOR)
            text = np.repeat(np.arange(batch.num_rows), np.diff(words.first))[starts]
            chosen = np.flatnonzero(np.isin(np.arange(PERIOD), COVER)[(starts - words.first[text]) % PERIOD] & (np.diff(words.first)[text] >= WIDTH))
            yield from _sent(batch, words, keys[chosen], np.zeros(len(chosen), np.uint64), starts[chosen], True, buckets)
    return run


def _marked(batch: pa.RecordBatch, words: Words) -> np.ndarray:
    """The words of a batch at which the listed places are."""
    starts, at = utf8(batch.column("starts"))
    return starts.view("<i4") + np.repeat(words.first[:-1], np.diff(at) // 4)


def _extended(buckets: int):
    """The windows with a repeated anchor among their first PERIOD words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SLICE_BYTES):
            batch = batch.sort_by([("doc", "ascending"), ("print", "ascending")])
            words = _words(batch)
            hashes = words.hashes(lower=False)
            anchors = np.zeros(len(words) + PERIOD + 1, np.int32)
            anchors[_marked(batch, words) + 1] = 1
            anchors = np.cumsum(anchors)
            keys, starts = windows(hashes, words.first, WIDTH)
            chosen = np.flatnonzero(anchors[starts + PERIOD] > anchors[starts])
            more = windows(mix(hashes), words.first, WIDTH)[0][chosen]
            yield from _sent(batch, words, keys[chosen], more, starts[chosen], False, buckets)
    return run


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the windows that start at the listed places. Each text ends with a space."""
    for batch in slices(batches, size=SLICE_BYTES):
        words = _words(batch)
        gone = np.zeros(len(words) + WIDTH + 1, np.int32)
        at = np.unique(_marked(batch, words))
        gone[at] += 1
        gone[at + WIDTH] -= 1
        left = np.flatnonzero(np.cumsum(gone)[:len(words)] == 0)
        upto = np.searchsorted(left, words.first)
        data, inside = words.data.copy(), np.zeros(len(words.data) + 1, np.int8)
        data[words.ends[left]] = ord(" ")
        inside[words.starts[left]] += 1
        inside[words.ends[left] + 1] -= 1
        inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
        full = np.diff(upto) > 0
        inside[words.ends[left[upto[1:][full] - 1]]] = False
        size = np.concatenate(([0], np.cumsum(words.ends[left] - words.starts[left] + 1)))[upto]
        size = np.concatenate(([0], np.cumsum(np.diff(size) - full)))
        texts = pa.Array.from_buffers(pa.string(), batch.num_rows, [None, pa.py_buffer(size.astype(np.int32)), pa.py_buffer(data[inside])])
        n = np.diff(words.first)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(n), pa.array(n - np.diff(upto)), texts], ["id", "n_words", "n_removed", "text"])


def remove_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_removed, text) for every row: what is left of each text without passages that came before.

    Words are runs of anything but white space. A word goes if it lies in a window of 20 words that also starts
    earlier: in a text with a smaller id, or further up in the same one. All texts are judged as they came, and
    the words left are joined by single spaces. A null text has no words. Rows without an id come last, and rows
    that share an id come in order of a fingerprint of their text; equal rows are one document and are treated alike.

    Anchors and windows travel packed, by buckets of their hashes whose number grows with the text. One that
    occurs again and again leaves once for each batch, so no bucket fills up with a common phrase.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1)).alias("doc"),
                        F.xxhash64(text).alias("print"), F.concat(text, F.lit(" ")).alias("text"))
    buckets = 1 + (docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0) // BUCKET_BYTES
    packed = lambda kinds: ", ".join(["bucket long", *(f"{c} binary" for c in kinds)])

    def marks(keyed: DataFrame, pick) -> DataFrame:
        found = keyed.groupBy("bucket").applyInArrow(_found(pick, buckets), packed(PLACE))
        return found.groupBy("bucket").applyInArrow(_by_text, "doc long, print long, starts binary")

    keyed = f"{packed(KEYED)}, settled boolean"
    anchors = marks(texts.mapInArrow(_anchors(buckets), keyed), _repeated)
    later = marks(texts.join(anchors, ["doc", "print"]).mapInArrow(_extended(buckets), keyed), _later)
    kind = texts.schema["id"].dataType.simpleString()
    return texts.join(later, ["doc", "print"], "left").mapInArrow(_kept, f"id {kind}, n_words long, n_removed long, text string").withColumnRenamed("id", id_col)
