"""Groups of texts whose shingle sets are similar: exact Jaccard links, found by blocks.

The work runs in four steps, none of which lists the pairs of a group:

1. Every text gives its set size, a fingerprint of the set and blocking keys. A key that several texts
   of a batch share leaves the task once, so large groups are thinned out before the shuffle.
2. Texts that share a key are tied to the smallest of them; the components of these ties are blocks.
3. One text of each distinct set goes to its block, and a sparse product of set rows with the block's
   incidence gives exact overlaps. Texts that are already connected are not compared again. A block that
   would outgrow a task is dealt out in parts, and every two parts meet in one task.
4. The components of the links that hold are the groups.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topline.llm.arrays import mix, slices, utf8
from topline.llm.components import connected_components
from topline.llm.storage import stored

#: Bytes of text that one task compares; a larger block is dealt out in parts of this size.
BLOCK_BYTES = 8 << 20
#: A list of texts to compare is broadcast up to this size; a longer one is joined by a shuffle.
BROADCAST_BYTES = 16 << 20
#: From so many sets on, an index of their rarest shingles costs less than products with all of them.
INDEXED = 128

Sets = list[np.ndarray]
#: Gives the shingle sets of texts, from their bytes and offsets.
Shingler = Callable[[np.ndarray, np.ndarray], Sets]
#: Gives for texts: sizes, two fingerprints that only equal sets share, and blocking keys.
Profile = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray, Sets]]


def band_count(percent: int, rows: int, missed: float) -> int:
    """So many bands of ``rows`` values that a pair of ``percent`` % similarity shares none with probability ``missed``."""
    return math.ceil(math.log(missed) / math.log1p(-(percent / 100) ** rows))


def minhash_keys(values: np.ndarray, at: np.ndarray, bands: int, rows: int) -> list[np.ndarray]:
    """A key for each band of the MinHash signature of each set ``values[at[k]:at[k + 1]]``; an empty set has none."""
    full = np.flatnonzero(np.diff(at))
    found = np.zeros((len(full), bands), np.uint64)
    low = values.astype(np.uint32)
    seen = np.empty_like(low)
    for k in range(bands * rows if len(full) else 0):
        factor, shift = (int(x) for x in mix(np.array([2 * k + 1, 2 * k + 2])))
        np.multiply(low, np.uint32(factor & 0xFFFFFFFF | 1), out=seen)
        seen ^= np.uint32(shift & 0xFFFFFFFF)
        least = np.minimum.reduceat(seen, at[full])
        found[:, k // rows] = mix(found[:, k // rows] * np.uint64(31) + least + np.uint64(k))
    keys: list[np.ndarray] = [np.zeros(0, np.uint64)] * (len(at) - 1)
    for row, k in zip(found, full.tolist(), strict=True):
        keys[k] = row
    return keys


def _thin(keys: list[np.ndarray]) -> list[np.ndarray]:
    """Keep each key at its first text of the batch; the others get a key of their own in common with it."""
    row = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
    flat = np.concatenate(keys) if keys else np.zeros(0, np.uint64)
    _, first, at = np.unique(flat, return_index=True, return_inverse=True)
    leader = row[first][at]
    again = leader != row
    kept = np.zeros(len(flat), dtype=bool)
    kept[first] = True
    ties = np.unique(np.stack([leader[again], row[again]], axis=1), axis=0) if again.any() else np.zeros((0, 2), np.int64)
    salt = flat[:1] if len(flat) else np.zeros(1, np.uint64)
    own = mix(ties[:, 0].astype(np.uint64) * np.uint64(len(keys) + 1) + ties[:, 1].astype(np.uint64) + mix(salt))
    rows = np.concatenate([row[kept], ties[:, 0], ties[:, 1]])
    values = np.concatenate([flat[kept], own, own])
    order = np.argsort(rows, kind="stable")
    return np.split(values[order], np.searchsorted(rows[order], np.arange(1, len(keys))))


def _profiles(profile: Profile):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            batch = batch.take(pa.array(np.unique(batch.column("id").to_numpy(), return_index=True)[1]))  # rows that share an id share the text
            parts = [profile(*utf8(part.column("text"))) for part in slices(iter([batch]))]
            size, one, two = (np.concatenate([part[k] for part in parts]) for k in range(3))
            keys = _thin([keys for part in parts for keys in part[3]])
            at = np.concatenate(([0], np.cumsum([len(k) for k in keys])))
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(size.astype(np.int64)), pa.array(one.view(np.int64)), pa.array(two.view(np.int64)),
                pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(np.concatenate(keys).view(np.int64)))],
                ["id", "n", "f1", "f2", "keys"])
    return run


def overlap_links(sets: Sets, percent: int) -> list[tuple[int, int]]:
    """Links (i, j) that connect all sets of Jaccard similarity ``percent`` or more, as their full list would.

    Rows are sorted by size, which bounds the partners of a row to a slice. The product of one row with
    the incidence of that slice counts the overlaps. In a large block only rows that share a rare shingle
    are compared.
    """
    if len(sets) >= INDEXED:
        return _indexed_links(sets, percent)
    order = np.argsort([len(s) for s in sets], kind="stable")
    size = np.array([len(sets[i]) for i in order])
    grams, flat = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    begin = np.concatenate(([0], np.cumsum(size)))
    columns = [flat[begin[k]:begin[k + 1]] for k in range(len(size))]
    mark, links = np.zeros(len(grams), dtype=np.int32), []
    left = np.arange(len(size))
    packed, at = flat, begin
    while len(left):
        frontier, left_mask = [left[-1]], np.ones(len(left), dtype=bool)
        left_mask[-1] = False
        while frontier and left_mask.any():
            x = frontier.pop()
            lo = int(np.searchsorted(size[left], -(-size[x] * percent // 100)))
            hi = int(np.searchsorted(size[left], size[x] * 100 // percent, side="right"))
            if lo >= hi or not left_mask[lo:hi].any():
                continue
            mark[columns[x]] = 1
            both = np.add.reduceat(mark[packed[at[lo]:at[hi]]], at[lo:hi] - at[lo])
            mark[columns[x]] = 0
            alike = left_mask[lo:hi] & (100 * both >= percent * (size[x] + size[left[lo:hi]] - both))
            found = np.flatnonzero(alike) + lo
            links += [(int(order[x]), int(order[y])) for y in left[found]]
            frontier += left[found].tolist()
            left_mask[found] = False
            if len(found) > len(left) // 2:
                left, packed, at, left_mask = _keep(left, left_mask, columns)
        left, packed, at, _ = _keep(left, left_mask, columns)
    return links


def _keep(left: np.ndarray, mask: np.ndarray, columns: Sets) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    left = left[mask]
    packed = np.concatenate([columns[k] for k in left]) if len(left) else np.zeros(0, np.int64)
    return left, packed, np.concatenate(([0], np.cumsum([len(columns[k]) for k in left]))).astype(np.int64), np.ones(len(left), bool)


def _ranges(begin: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers ``begin[k]``, ``begin[k] + 1``, ... of all ranges in one array, and where each range starts in it."""
    start = np.cumsum(length) - length
    return np.arange(length.sum()) + np.repeat(begin - start, length), start


def _indexed_links(sets: Sets, percent: int) -> list[tuple[int, int]]:
    """``overlap_links`` of many sets.

    Two sets of size m and n with the similarity share ``percent`` % of the larger one or more. So at least one
    shingle is common to their heads: the rarest shingles of each, all but that share of it, and one more.
    Rows that are linked leave the index when they are next met, so a large group is gone through once.
    """
    size = np.fromiter(map(len, sets), np.int64, len(sets))
    begin = np.cumsum(size) - size
    grams, flat, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rarity = np.empty(len(grams), np.int64)
    rarity[np.argsort(count, kind="stable")] = np.arange(len(grams))
    row = np.repeat(np.arange(len(size)), size)
    flat = np.sort(row * len(grams) + rarity[flat]) - row * len(grams)
    head = np.where(size > 0, size + (-size * percent // 100) + 1, 0)
    at, _ = _ranges(begin, head)
    order = np.argsort(flat[at], kind="stable")
    index, bounds = row[at][order], np.searchsorted(flat[at][order], np.arange(len(grams) + 1))
    start, stop = bounds[:-1], bounds[1:].copy()
    mark, left, links = np.zeros(len(grams), np.int32), size > 0, []
    for seed in np.flatnonzero(left).tolist():
        if not left[seed]:
            continue
        left[seed], frontier = False, [seed]
        while frontier:
            x = frontier.pop()
            keys = flat[begin[x]:begin[x] + head[x]]
            keys = keys[stop[keys] > start[keys]]
            if not len(keys):
                continue
            near, first = _ranges(start[keys], stop[keys] - start[keys])
            near = index[near]
            there = left[near]
            kept, near = np.add.reduceat(there, first, dtype=np.int64), near[there]
            index[_ranges(start[keys], kept)[0]] = near
            stop[keys] = start[keys] + kept
            near = np.unique(near)
            near = near[100 * np.minimum(size[near], size[x]) >= percent * np.maximum(size[near], size[x])]
            if not len(near):
                continue
            own = flat[begin[x]:begin[x] + size[x]]
            mark[own] = 1
            theirs, first = _ranges(begin[near], size[near])
            both = np.add.reduceat(mark[flat[theirs]], first)
            mark[own] = 0
            found = near[100 * both >= percent * (size[x] + size[near] - both)]
            links += [(x, y) for y in found.tolist()]
            left[found] = False
            frontier += found.tolist()
    return links


def _verify(shingles: Shingler, percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("block", "ascending"), ("part", "ascending")])
        ids, block, part = (table.column(c).to_numpy() for c in ("id", "block", "part"))
        sets: Sets = []
        for batch in slices(iter(table.select(["text"]).to_batches())):
            sets += shingles(*utf8(batch.column("text")))
        edges = np.flatnonzero((np.diff(block) != 0) | (np.diff(part) != 0)) + 1
        links = [(ids[a + x], ids[a + y]) for a, b in zip([0, *edges], [*edges, len(ids)], strict=True) if b - a > 1
                 for x, y in overlap_links(sets[a:b], percent)]
        found = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})
    return run


def _ties(profiles: DataFrame) -> DataFrame:
    keys = profiles.select("id", F.explode("keys").alias("key"))
    least = F.min("id").over(Window.partitionBy("key"))
    return keys.select("id", least.alias("least")).where("id > least").select(F.col("id").alias("a"), F.col("least").alias("b")).distinct()


def similar_groups(texts: DataFrame, profile: Profile, shingles: Shingler, percent: int) -> DataFrame:
    """(id, n, component) for each id of ``texts``; ``n`` is the size of its set.

    ``component`` is that of ``linked_texts``, or the id itself for a text without links.
    """
    sizes, groups = _sizes_and_groups(texts, profile, shingles, percent)
    return sizes.select("id", "n").join(groups, "id", "left").select("id", "n", F.coalesce("component", "id").alias("component"))


def linked_texts(texts: DataFrame, profile: Profile, shingles: Shingler, percent: int) -> DataFrame:
    """(id, component) for each id of ``texts`` (id long, text string; no null id) that has links.

    ``component`` is the smallest id that links reach, the text itself included. Two texts are linked if
    the Jaccard similarity of their sets is ``percent`` % or more, given that ``profile`` finds a common
    key for them. Texts with an empty set have no links. Where an id repeats, its rows hold the same text.
    """
    return _sizes_and_groups(texts, profile, shingles, percent)[1]


def _sizes_and_groups(texts: DataFrame, profile: Profile, shingles: Shingler, percent: int) -> tuple[DataFrame, DataFrame]:
    texts = texts.select("id", "text")
    profiles = stored(texts.mapInArrow(_profiles(profile), "id long, n long, f1 long, f2 long, keys array<long>"), "profiles")
    sizes = profiles.groupBy("id").agg(*(F.min(c).alias(c) for c in ("n", "f1", "f2")))
    blocks = connected_components(_ties(profiles)).select(F.col("node").alias("id"), F.col("component").alias("block"))
    same = Window.partitionBy("block", "n", "f1", "f2")
    members = blocks.join(sizes, "id").select("id", "n", "block", F.min("id").over(same).alias("first")).checkpoint()
    copies = members.where("id > first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    links = _dealt(members.where("id = first"), texts).groupBy("cell").applyInArrow(_verify(shingles, percent), "a long, b long")
    return sizes, connected_components(links.union(copies)).withColumnRenamed("node", "id")


def _dealt(members: DataFrame, texts: DataFrame) -> DataFrame:
    """(cell, block, part, id, text): texts dealt to tasks, so that every two texts of a block meet in one."""
    sizes = members.groupBy("block").agg(F.count(F.lit(1)).alias("k"), F.sum("n").alias("n")).where("k > 1").select(
        "block", F.ceil(F.col("n") * 8 / BLOCK_BYTES).cast("int").alias("parts"))
    mine = F.pmod(F.xxhash64("id"), "parts").cast("int")
    rows = members.join(sizes, "block").select("id", "n", "block", "parts", mine.alias("mine"), F.explode(F.expr("sequence(0, parts - 1)")).alias("other"))
    low, high = F.least("mine", "other"), F.greatest("mine", "other")
    rows = rows.select("id", "n", "block", "parts", (low * F.col("parts") + high).alias("part")).checkpoint()
    count, small = rows.agg(F.count(F.lit(1)), F.sum(F.when(F.col("parts") == 1, F.col("n")))).first()
    bins = 1 + 8 * (small or 0) // BLOCK_BYTES
    cell = F.when(F.col("parts") == 1, F.pmod(F.xxhash64("block"), F.lit(bins))).otherwise(F.xxhash64("block", "part"))
    rows = rows.select("id", "block", "part", cell.alias("cell"))
    rows = F.broadcast(rows) if count * 64 <= BROADCAST_BYTES else rows
    return texts.join(rows, "id").dropDuplicates(["cell", "block", "part", "id"])
