"""A probabilistic suffix tree over words: a language model whose contexts are as long as they help."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topline.llm.arrays import SPACED, Words, binary, distinct, edges, packed_by, slices, utf8
from topline.llm.storage import dropping_shuffles, stored

#: Text in a slice, and training tokens whose continuations one task counts.
SLICE_BYTES, BUCKET_TOKENS = 8 << 20, 3_000_000
#: A context and a continuation have to occur so many times in training texts, whatever the size of the corpus.
CONTEXT_COUNT, NEXT_COUNT = 20, 5
#: Longest context in words, discount on counts, and nats by which each continuation must improve the fit.
DEPTH, DISCOUNT, COST = 3, 0.5, 8.0
#: Bits of the filters that hold back sequences without an entry, at most and for each entry. A full filter lets more
#: pass, but never drops one.
FILTER_BITS, ENTRY_BITS = 1 << 27, 64
#: Texts are scored in so many parts, one after the other: the tree's entries on their way to them take less disk.
PARTS = 2

END = np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)


def _planes(numbers: np.ndarray) -> bytes:
    """Numbers as four runs of bytes, lowest first: where most are small, the higher runs compress to little."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _numbers(planes: pa.Scalar) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes.as_buffer(), np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as numbers into a list of the slice's distinct tokens, most frequent first, with each token's training count."""
    from pyspark import TaskContext

    part = TaskContext.get().partitionId() << 33
    for k, batch in enumerate(slices(batches, size=SLICE_BYTES)):
        words = Words(*utf8(batch.column("text")), SPACED)
        tokens = np.insert(words.hashes(), words.first[1:], END)
        first = words.first + np.arange(len(words.first))
        keys, at, n = np.unique(tokens, return_inverse=True, return_counts=True)
        order = np.argsort(-n, kind="stable")
        keys, at = keys[order], np.argsort(order)[at]
        learn = batch.column("learn").to_numpy(zero_copy_only=False)
        counts = np.bincount(at, np.repeat(learn, np.diff(first)), len(keys)).astype(np.int64)
        whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        yield pa.RecordBatch.from_arrays([
            pa.array([part + k]), whole(batch.column("id")), whole(pa.array(learn)), whole(pa.array(first.astype(np.int64))),
            pa.array([_planes(at)]), whole(pa.array(keys.view(np.int64))), whole(pa.array(counts))],
            ["slice", "ids", "learn", "first", "tokens", "keys", "counts"])


def _tokens(row: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first) of one slice."""
    keys = row.column("keys")[0].values.to_numpy().view(np.uint64)
    return keys[_numbers(row.column("tokens")[0])], row.column("first")[0].values.to_numpy()


def contexts(tokens: np.ndarray, first: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash of the ``depth`` tokens before each position, whether the text has so many there)."""
    value = np.zeros(len(tokens), np.uint64)
    for k in range(depth, 0, -1):
        value[k:] = value[k:] * BASE + tokens[:len(tokens) - k]
    return value, np.arange(len(tokens)) - np.repeat(first[:-1], np.diff(first)) >= depth


def _find(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Index of each value in a sorted table, or -1."""
    if not len(table):
        return np.full(len(values), -1)
    order, at = np.argsort(values), np.empty(len(values), np.int64)
    at[order] = np.searchsorted(table, values[order])  # in ascending order, neighbours are found close to each other
    at = np.minimum(at, len(table) - 1)
    return np.where(table[at] == values, at, -1)


def _filter(grams: DataFrame) -> np.ndarray:
    """A bitmap with the bit of each ``gram`` set, folded to half its size as long as few bits are."""
    bit = F.col("gram").bitwiseAND(FILTER_BITS - 1) + 1
    with dropping_shuffles(grams.sparkSession):
        parts = grams.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    out = np.zeros((FILTER_BITS >> 15, 1 << 12), np.uint8)
    for part, bits in parts:
        out[part - 1] = np.frombuffer(bits, np.uint8)
    out, entries = out.ravel(), int(np.bitwise_count(out).sum(dtype=np.int64))
    while len(out) > 1 and len(out) * 8 >= 2 * ENTRY_BITS * entries:
        out = out[:len(out) // 2] | out[len(out) // 2:]
    return out


def _passes(bits: np.ndarray, grams: np.ndarray) -> np.ndarray:
    at = grams & np.uint64(len(bits) * 8 - 1)
    return bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 > 0


def _continuations(row: pa.RecordBatch, depth: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(gram, context, shorter) at each place of training texts where a context and both shorter sequences can be common."""
    tokens, first = _tokens(row)
    context, inside = contexts(tokens, first, depth)
    shorter = contexts(tokens, first, depth - 1)[0] * BASE + tokens
    learn = np.repeat(row.column("learn")[0].values.to_numpy(zero_copy_only=False), np.diff(first))
    at = np.flatnonzero(inside & learn)
    at = at[_passes(common, context[at]) & _passes(common, shorter[at])]
    return context[at] * BASE + tokens[at], context[at], shorter[at]


def _counted(depth: int, common, buckets: int):
    """How often each slice has each continuation, packed: half a hash for each, by buckets of the other half."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                grams, n = np.unique(_continuations(batch.slice(k, 1), depth, common.value)[0], return_counts=True)
                yield pa.RecordBatch.from_pydict(packed_by(grams >> np.uint64(32), buckets, {"grams": grams & np.uint64(0xFFFFFFFF), "n": np.minimum(n, NEXT_COUNT)}, {"grams": "<u4", "n": "u1"}))
    return run


def _often(table: pa.Table) -> pa.Table:
    """The half hashes of a bucket that may belong to a continuation with NEXT_COUNT places. None of those is missed."""
    table = table.combine_chunks()
    grams, at = np.unique(utf8(table.column("grams"))[0].view("<u4"), return_inverse=True)
    return pa.table({"gram": grams[np.bincount(at, utf8(table.column("n"))[0], len(grams)) >= NEXT_COUNT].astype(np.int64)})


def _continued(depth: int, common, often):
    """Counts of contexts with their next token in training texts, where all of it can be common."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                found = _continuations(batch.slice(k, 1), depth, common.value)
                kept = _passes(often.value, found[0])
                grams, context, shorter = (x[kept] for x in found)
                order = np.argsort(grams)
                at = edges(grams[order])
                one = order[at[:-1]]
                columns = (grams[one], context[one], shorter[one], np.diff(at))
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in columns], ["gram", "context", "shorter", "n"])
    return run


def _vocabulary(buckets: int):
    """The distinct tokens of each slice with their training counts, packed by buckets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, keys, counts in zip(*(batch.column(c) for c in ("slice", "keys", "counts")), strict=True):
                keys = keys.values.to_numpy().view(np.uint64)
                sent = packed_by(keys, buckets, {"keys": keys, "n": counts.values.to_numpy()}, {"keys": "<u8", "n": "<i8"})
                yield pa.RecordBatch.from_pydict({"slice": pa.repeat(number, len(sent["bucket"]))} | sent)
    return run


def _summed(table: pa.Table) -> pa.Table:
    """The counts of a bucket's tokens over all slices, as an answer to each slice; and in a row of slice -1 its common
    tokens, the sum of all counts and the number of tokens that have one."""
    table = table.combine_chunks()
    keys, at = utf8(table.column("keys"))
    counts = utf8(table.column("n"))[0].view("<i8")
    keys, place = np.unique(keys.view("<u8"), return_inverse=True)
    total = np.zeros(len(keys), np.int64)
    np.add.at(total, place, counts)
    common = total >= NEXT_COUNT
    one = lambda values: binary(values, np.array([0, len(values)]))
    join = lambda rows, last: pa.concat_arrays([rows, last])
    slices_ = table.column("slice").combine_chunks()
    return pa.table({
        "slice": join(slices_, pa.array([-1])), "bucket": join(table.column("bucket").combine_chunks(), pa.array([0])),
        "n": join(binary(total[place], at // 8), one(total[common])), "keys": join(pa.nulls(len(slices_), pa.binary()), one(keys[common])),
        "tokens": join(pa.nulls(len(slices_), pa.int64()), pa.array([int(counts.sum())])),
        "known": join(pa.nulls(len(slices_), pa.int64()), pa.array([int((total > 0).sum())]))})


def _common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(utf8(batch.column(c))[0].view("<i8")) for c in ("keys", "n")], ["gram", "n"])


def _wanted(shared, buckets: int):
    """The sequences of each slice that can have an entry in the tree, packed by buckets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                tokens, first = _tokens(row)
                found = []
                for depth in range(DEPTH + 1):
                    before, inside = contexts(tokens, first, depth)
                    grams = before[inside] * BASE + tokens[inside]
                    found.append(distinct(grams[_passes(shared.value, grams)]))
                grams = distinct(np.concatenate(found))
                sent = packed_by(grams >> np.uint64(32), buckets, {"grams": grams}, {"grams": "<u8"})
                yield pa.RecordBatch.from_pydict({"slice": pa.repeat(row.column("slice")[0], len(sent["bucket"]))} | sent)
    return run


#: Entries of the tree for a slice, as packed numbers.
ENTRIES = {"states": "<u8", "rest": "<f8", "edges": "<u8", "share": "<f4"}


def _answers(wanted: pa.Table, tree: pa.Table) -> pa.Table:
    """The entries of a bucket that each slice asked for."""
    wanted, tree, out = wanted.combine_chunks(), tree.combine_chunks(), {}
    grams, at = utf8(wanted.column("grams"))
    grams = grams.view("<u8")
    for name, value in (("states", "rest"), ("edges", "share")):
        some = tree.filter(tree.column(value).is_valid())
        known = some.column("gram").to_numpy().view(np.uint64)
        order = np.argsort(known)
        place = _find(known[order], grams)
        hit = np.flatnonzero(place >= 0)
        bounds = np.searchsorted(hit, at // 8)
        out[name] = binary(grams[hit], bounds)
        out[value] = binary(some.column(value).to_numpy()[order][place[hit]].astype(ENTRIES[value]), bounds)
    return pa.table({"slice": wanted.column("slice")} | out)


def _entries(column: pa.Array) -> tuple[np.ndarray, ...]:
    """(states, rest, edges, share) of a slice, from its list of answers."""
    found, out = column.flatten(), []
    for name, value in (("states", "rest"), ("edges", "share")):
        grams, values = (utf8(found.field(c))[0].view(ENTRIES[c]) for c in (name, value))
        order = np.argsort(grams)
        out += [grams[order], values[order].astype(np.float64)]
    return tuple(out)


def probabilities(base: np.ndarray, tokens: np.ndarray, first: np.ndarray, states: np.ndarray, rest: np.ndarray, edges: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Chance of each token: its longest retained context, smoothed with the shorter ones and the unigrams.

    ``states`` are sorted context hashes with the weight left to shorter contexts, ``edges`` sorted hashes of
    contexts and their next token with that token's own share of the probability.
    """
    chance = base.copy()
    for depth in range(1, DEPTH + 1):
        value, inside = contexts(tokens, first, depth)
        state = np.where(inside, _find(states, value), -1)
        at = np.flatnonzero(state >= 0)
        edge = _find(edges, value[at] * BASE + tokens[at])
        chance[at] = chance[at] * rest[state[at]] + np.where(edge >= 0, share[edge] if len(share) else 0, 0)
    return chance


def grow(coded: DataFrame, words: DataFrame, buckets: int) -> DataFrame:
    """(gram, rest, share): the tree's contexts with ``rest``, and their continuations with ``share``.

    ``words`` (gram, n, chance) has the common words. A context stays if its next tokens diverge from what the
    shorter contexts foretell by more than its continuations cost. All tables are distributed.

    Most continuations are rare. Half hashes are counted first, which can only count too much, and what stays under
    NEXT_COUNT even so is never shuffled in full.
    """
    last, entries, context = words, [], coded.sparkSession.sparkContext
    for depth in range(1, DEPTH + 1):
        texts, common = coded.select("learn", "first", "tokens", "keys"), context.broadcast(_filter(last))
        counts = texts.mapInArrow(_counted(depth, common, buckets), "bucket long, grams binary, n binary").groupBy("bucket").applyInArrow(_often, "gram long")
        often = context.broadcast(_filter(counts))
        found = texts.mapInArrow(_continued(depth, common, often), "gram long, context long, shorter long, n long")
        found = found.groupBy("gram").agg(F.min("context").alias("context"), F.min("shorter").alias("shorter"), F.sum("n").alias("n")).where(F.col("n") >= NEXT_COUNT)
        found = found.join(last.where(F.col("n") >= CONTEXT_COUNT).select(F.col("gram").alias("context"), F.col("n").alias("seen")), "context")
        found = found.join(last.select(F.col("gram").alias("shorter"), F.col("chance").alias("before")), "shorter")
        found = stored(found.select("gram", "context", "n", "seen", "before", ((F.col("n") - DISCOUNT) / F.col("seen")).alias("share")), "continuations")
        for filter_ in (common, often):
            filter_.unpersist()
        rest = found.groupBy("context").agg((1 - F.sum("share")).alias("rest"))
        gain = F.sum(F.col("n") * F.log((F.col("share") + F.col("rest") * F.col("before")) / F.col("before")) - COST)
        unseen = (F.min("seen") - F.sum("n")) * F.log(F.greatest(F.min("rest"), F.lit(1e-12)))
        states = found.join(rest, "context").groupBy("context").agg((gain + unseen).alias("gain"), F.min("rest").alias("rest")).where(F.col("gain") > 0)
        states = stored(states.select("context", "rest"), "contexts")
        last = found.join(states, "context", "left").select("gram", "n", F.coalesce(F.col("before") * F.col("rest") + F.col("share"), "before").alias("chance"))
        entries += [states.select(F.col("context").alias("gram"), "rest", F.lit(None).cast("double").alias("share")),
                    found.join(states, "context", "left_semi").select("gram", F.lit(None).cast("double").alias("rest"), "share")]
    return stored(reduce(DataFrame.unionByName, entries), "tree")


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score) per row.

    Tokens are runs of anything but white space, with A-Z in lower case, and an end after each text. The model
    learns from the rows for which ``learn`` holds and scores all. ``base_score`` is the log10 probability under
    add-one unigrams, where one more word stands for all unknown ones; ``score`` is that under the suffix tree,
    whose probabilities sum to 1 over the same words. ``n_known`` counts the tokens seen in training. A null text
    counts as an empty one, with its end only. Null and repeated ids are scored row by row.

    Texts are coded once. Token counts and the tree's entries are summed in distributed tables and go back to the
    slices that need them, so no task and no broadcast holds the whole vocabulary or tree.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    coded = stored(rows.mapInArrow(_coded, f"slice long, ids array<{kind}>, learn array<boolean>, first array<long>, tokens binary, keys array<long>, counts array<long>"), "coded", "zstd")
    buckets = 1 + coded.agg(F.sum(F.octet_length("tokens"))).first()[0] // 4 // BUCKET_TOKENS if coded.head(1) else 1
    words = coded.select("slice", "keys", "counts").mapInArrow(_vocabulary(buckets), "slice long, bucket long, keys binary, n binary")
    words = stored(words.groupBy("bucket").applyInArrow(_summed, "slice long, bucket long, n binary, keys binary, tokens long, known long"), "words")
    n, known = (x or 0 for x in words.agg(F.sum("tokens"), F.sum("known")).first())
    total = float(n + known + 1)
    common = words.where("slice = -1").select("keys", "n").mapInArrow(_common, "gram long, n long")
    tree = grow(coded, common.select("gram", "n", ((F.col("n") + 1) / F.lit(total)).alias("chance")), buckets)
    shared = docs.sparkSession.sparkContext.broadcast(_filter(tree))
    dealt = tree.withColumn("bucket", F.shiftrightunsigned("gram", 32) % buckets)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                tokens, first = _tokens(row)
                found, keys = row.column("n")[0].values, row.column("keys")[0].values.to_numpy().view(np.uint64)
                found = found.take(pa.array(np.argsort(found.field("bucket").to_numpy())))
                count = np.empty(len(keys), np.int64)
                count[np.argsort(keys % np.uint64(buckets), kind="stable")] = utf8(found.field("n"))[0].view("<i8")
                count = count[_numbers(row.column("tokens")[0])]
                base = (count + 1) / total
                chance = probabilities(base, tokens, first, *_entries(row.column("entries")))
                sums = [np.add.reduceat(x, first[:-1]) for x in (count > 0, np.log10(base), np.log10(chance))]
                yield pa.RecordBatch.from_arrays([
                    row.column("ids")[0].values, pa.array(np.diff(first)), pa.array(sums[0].astype(np.int64)),
                    pa.array(np.full(len(first) - 1, n, np.int64)), pa.array(sums[1]), pa.array(sums[2])],
                    ["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    scores = []
    for part in range(PARTS):
        texts, counts = (df.where(F.pmod(F.xxhash64("slice"), F.lit(PARTS)) == part) for df in (coded, words.where("slice >= 0")))
        wanted = texts.select("slice", "first", "tokens", "keys").mapInArrow(_wanted(shared, buckets), "slice long, bucket long, grams binary")
        entries = wanted.groupBy("bucket").cogroup(dealt.groupBy("bucket")).applyInArrow(_answers, f"slice long, {', '.join(f'{c} binary' for c in ENTRIES)}")
        entries = entries.groupBy("slice").agg(F.collect_list(F.struct(*ENTRIES)).alias("entries"))
        counts = counts.groupBy("slice").agg(F.collect_list(F.struct("bucket", "n")).alias("n"))
        scores.append(stored(texts.select("slice", "ids", "first", "tokens", "keys").join(counts, "slice").join(entries, "slice", "left").mapInArrow(
            scored, f"id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"), "scores"))
    shared.unpersist()
    return reduce(DataFrame.unionByName, scores).withColumnRenamed("id", id_col)
