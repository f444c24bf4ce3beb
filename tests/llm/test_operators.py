"""The corpus operators against brute-force versions, on small made-up rows with odd ones among them."""

import hashlib
import os
import random
import re
import textwrap
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from topline.llm import arrays, contamination, licenses, line_rules, ngram_join, packing, quality, repeats, ring, storage, suffix_tree
from topline.llm.fm_index import FMIndex
from topline.llm.jaccard import overlap_links

SCHEMA = "doc_id long, text string, source string, row string, id string, n long"
SPACED = r"[^\x20\x09-\x0D]+"


def texts():
    """Invented documents: copies, near copies, a shared line, one very long text, an empty one, a null, other scripts."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeéß漢", k=rng.randint(2, 7))) for _ in range(300)]
    line = " ".join(rng.choices(vocabulary, k=14))
    plain = ["\n".join(" ".join(rng.choices(vocabulary, k=rng.randint(3, 40))) for _ in range(3)) for _ in range(24)]
    near = [" ".join("changed" if k == at else w for k, w in enumerate(plain[0].split(" "))) for at in (5, 20)]
    return [*plain, plain[3], plain[3], *near, f"{plain[5]}\n{line}", f"{line}\n{plain[6]}", line, " ".join(rng.choices(vocabulary, k=30_000)),
            "", None, " \n\t", "one", "One", "Two words", "again again again again " * 20, "\x00  \n x <|endoftext|> #*$ 12\n12"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * k, t, None if k % 7 == 0 else f"s{k % 3 // 2}", "r", "i", k) for k, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def by_id():
    return {3 * k: t or "" for k, t in enumerate(texts())}


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def components(sets, percent):
    root = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    return root


def test_ngram_groups(docs, by_id):
    sets = {}
    for k, text in by_id.items():
        words = re.findall(SPACED, lower(text))
        sets[k] = {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    want = components(sets, 80)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.ngram_groups(docs).collect()}
    assert got == {k: (len(sets[k]), want[k]) for k in by_id}
    assert len(set(want.values())) < len(want) - 3


def test_line_stage_keeps_documents_without_id(spark):
    rows = [(1, "a line of some words", "en", "s", 20, "u", 7), (2, "a line of some words", "en", "s", 20, "v", 8), (None, "another text", "en", "s", 12, None, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, url string, n_lines int")
    got = corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()
    assert {tuple(r) for r in got} == {rows[0], rows[2]}


def test_repeats(docs, by_id, monkeypatch):
    seen, want = set(), {}
    for k, text in sorted(by_id.items()):
        raw = text.encode()
        windows = [raw[i:i + 50] for i in range(len(raw) - 49)]
        gone = {j for i, w in enumerate(windows) if w in seen for j in range(i, i + 50)}
        seen.update(windows)
        kept = bytes(b for i, b in enumerate(raw) if i not in gone)
        want[k] = (len(raw), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(kept).hexdigest())
    for bucket in (repeats.BUCKET, 2):
        monkeypatch.setattr(repeats, "BUCKET", bucket)
        assert {r.doc_id: tuple(r)[1:5] for r in repeats.remove_repeats(docs).collect()} == want


def test_repeats_in_rows_that_share_an_id(spark):
    """Invented texts: id 2 has two texts and a repeated row, and one row has no id."""
    phrase, own = "".join(map(chr, range(40, 100))), "".join(map(chr, range(60, 126)))
    rows = [(1, phrase), (2, "x" + phrase), (2, own), (2, own), (2, own + "yz"), (3, own), (3, None), (4, ""), (None, phrase)]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(tuple(r)[:4] for r in got) == [
        (1, 60, 0, 0), (2, 61, 60, 1), (2, 66, 0, 0), (2, 66, 0, 0), (2, 68, 0, 0), (3, 0, 0, 0), (3, 66, 66, 1), (4, 0, 0, 0)]


def test_a_phrase_in_every_document_spreads_over_buckets(spark, monkeypatch):
    """Invented documents with the same 49 bytes amid different text."""
    rng = random.Random(5)
    own = lambda: "".join(rng.choices("abcdefghijklmnop", k=60))
    phrase = own()[:49]
    texts = spark.createDataFrame([(k, own() + phrase + own()) for k in range(1000)], "doc long, text string").withColumn("print", F.lit(0).cast("long")).repartition(4)
    monkeypatch.setattr(repeats, "BUCKET", 100)
    sizes = [r["count"] for r in repeats.shared_pieces(texts).groupBy("bucket").count().collect()]
    assert sum(sizes) > 10_000 and max(sizes) < 300


def test_pieces_of_a_bucket_travel_together(spark):
    """Invented texts that share a stretch past 64 KB, under ids of any size."""
    own, phrase = "".join(map(chr, range(0x4E00, 0x4E00 + 30_000))), "".join(map(chr, range(40, 120)))
    rows = [(1 << 40, own + phrase), (-(1 << 33) - 3, phrase), (70_000, phrase + "x")]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(tuple(r)[:4] for r in got) == [(-(1 << 33) - 3, 80, 0, 0), (70_000, 81, 80, 1), (1 << 40, 90_080, 80, 1)]
    texts = spark.createDataFrame(rows, "doc long, text string").withColumn("print", F.lit(0).cast("long")).coalesce(1)
    assert repeats.shared_pieces(texts).count() > 3 >= repeats.shared_pieces(texts, packed=True).count()


def test_contamination(spark, docs, by_id, monkeypatch):
    items = [(1, " ".join(by_id[9].split()[2:30])), (10, "two, WORDS!"), (2, None), (3, "..."), (None, "one"), (4, " ".join(by_id[93].split()[500:520]))]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t or ""))
    want = {}
    for k, text in by_id.items():
        mine, hit, found = words(text), set(), set()
        for item, wanted in items:
            wanted = words(wanted) if item else []
            for w in {tuple(wanted[i:i + 13]) for i in range(max(len(wanted) - 12, 1))} - {()}:
                for at in range(len(mine) - len(w) + 1):
                    if tuple(mine[at:at + len(w)]) == w:
                        hit.update(range(at, at + len(w)))
                        found.add(str(item))
        want[k] = (len(mine), len(hit), sorted(found))
    for size in (contamination.PASS_BYTES, 20):
        monkeypatch.setattr(contamination, "PASS_BYTES", size)
        got = {r.doc_id: tuple(r)[1:4] for r in contamination.find_contamination(docs, benchmark).collect()}
        assert got == want
    assert contamination.find_contamination(docs, benchmark.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def test_index_finds_all_places():
    rng = np.random.default_rng(0)
    text = np.append(rng.integers(0, 4, 400), 0)
    phrases = np.array([[1, 2, 0], [3, 0, 0], [2, 2, 1], [9, 0, 0]], np.int32)
    found = FMIndex(text).search(phrases, (phrases > 0).sum(axis=1))
    want = {(p, i) for p, row in enumerate(phrases) for i in range(400) if text[i:i + (row > 0).sum()].tolist() == row[row > 0].tolist()}
    assert sorted(zip(*(x.tolist() for x in found), strict=True)) == sorted((p, i) for p, i in want)


def test_packing_keeps_every_token(docs, by_id):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = packing.pack_documents(docs, os.path.join(folder, "byte_bpe_50k.tiktoken")).collect()
    got, filled = {}, Counter()
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(got.setdefault(r.doc_id, [])) == r.start and len(ids) == r.length and zlib.crc32(r.ids) == r.ids_crc32
        got[r.doc_id] += ids
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert filled[r.sequence_id] == r.offset
        filled[r.sequence_id] += r.length
    assert got == {k: [*tokenizer.encode(t, add_special_tokens=False).ids, 0] for k, t in by_id.items()}
    assert [filled[k] for k in range(len(filled) - 1)] == [1024] * (len(filled) - 1)


def test_every_sequence_holds_the_mixture(spark):
    """Invented documents of twenty sources with like numbers of tokens, and of a hundred tiny ones."""
    rng = random.Random(6)
    source = lambda k: f"s{k % 20}" if k % 50 else f"tiny{k // 50 % 100}"
    docs = spark.createDataFrame([(k, " ".join(rng.choices(["some", "words", "of", "a", "text"], k=rng.randint(5, 90))), source(k)) for k in range(6000)],
                                 "doc_id long, text string, source string")
    rows = packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).select("doc_id", "sequence_id", "length").collect()
    windows, own = {}, Counter()
    for r in rows:
        mine = source(r.doc_id) if r.doc_id % 50 else "tiny"
        windows.setdefault(r.sequence_id, Counter())[mine] += r.length
        own[mine] += r.length
    windows = {k: w for k, w in windows.items() if k < max(windows) - 1}  # the last round is short
    assert len(windows) > 200 and len(own) == 21
    assert max(abs(w[s] - 1024 * own[s] / own.total()) for w in windows.values() for s in own) <= 3


def test_a_given_mixture(spark):
    """Source b has the fewest tokens for its share, so the mixture holds until it ends."""
    docs = spark.createDataFrame([(k, "words of a text " * 30, "abc"[k % 3]) for k in range(900)], "doc_id long, text string, source string")
    rows = packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), shares={"a": 1, "b": 2}).collect()
    early = Counter()
    for r in rows:
        if r.sequence_id < 50:
            early["abc"[r.doc_id % 3]] += r.length
    assert early.total() == 50 * 1024 and abs(early["b"] / early.total() - 0.5) < 0.01 and abs(early["a"] - early["c"]) < 100


def test_one_more_shard_moves_few_rows(spark):
    rows = spark.range(50_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    before, after = (ring.assign_shards(rows, shards).select("doc_id", F.col("shard").alias(f"s{shards}")) for shards in (16, 17))
    assert before.join(after, "doc_id").where("s16 <> s17").count() < 0.15 * 50_000


def test_shards_are_equal_and_gapless(spark, docs):
    for rows, shards in ((docs, 4), (spark.range(5000).select(F.col("id").alias("doc_id"), F.lit(None).cast("string").alias("text")), 16)):
        slots = {}
        for r in ring.assign_shards(rows, shards).collect():
            slots.setdefault(r.shard, []).append(r.slot)
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
        assert sum(map(len, slots.values())) == rows.count()


def test_line_counts(docs, by_id):
    for r in line_rules.line_rules(docs).collect():
        text = by_id[r.doc_id]
        words, lines = re.findall(SPACED, text), [x for x in text.split("\n") if re.search(SPACED, x)]
        runs = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        repeated = {k + j for k, run in enumerate(runs) if Counter(runs)[run] > 1 for j in range(3)} if len(runs) < 5000 else set()
        assert tuple(r)[1:5] == (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)))
        assert len(runs) >= 5000 or r.n_repeat_words == len(repeated)


def test_boilerplate_on_a_large_host(spark):
    """Twelve invented documents of 700 share a long line; nine share another."""
    own = lambda k, n: " ".join(f"{chr(97 + k % 26)}{chr(97 + k // 26)}{chr(97 + j % 26)}{j // 26 * 'x'}" for j in range(n))
    often, seldom = (" ".join(f"{word}{chr(97 + j % 26)}{j // 26 * 'x'}" for j in range(60)) for word in ("menu", "rare"))
    rows = [(k, f"{often}\n\n{own(k, 10)}" if k < 12 else f"{seldom}\n{own(k, 10)}" if k < 21 else own(k, 60), "host") for k in range(700)]
    got = {r.doc_id: (r.n_boilerplate, r.kept, r.text) for r in line_rules.line_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got == {k: (60, False, f"\n{own(k, 10)}") if k < 12 else (0, True, text) for k, text, _ in rows}


def test_suffix_tree_base_and_sum(docs, by_id):
    learn = F.col("doc_id") % 2 == 0
    tokens = {k: [*re.findall(SPACED, lower(t)), None] for k, t in by_id.items()}
    counts = Counter(w for k, t in tokens.items() if k % 2 == 0 for w in t)
    total = sum(counts.values())
    for r in suffix_tree.score_texts(docs, learn).collect():
        mine = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(mine), sum(w in counts for w in mine), total)
        assert r.base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in mine))
        assert r.score < 0


def test_texts_are_scored_in_parts(docs, monkeypatch):
    """What the tree has for all texts is never on disk at once, and each text is in one part."""
    parts = []

    def stored(df, purpose, *codec):
        out = storage.stored(df, purpose, *codec)
        if purpose == "scores":
            parts.append(out.count())
        return out

    monkeypatch.setattr(suffix_tree, "stored", stored)
    assert suffix_tree.score_texts(docs.repartition(16), F.lit(True)).count() == docs.count() == sum(parts)
    assert max(parts) < 0.9 * docs.count()


def test_distinct_values_and_words():
    rng = np.random.default_rng(3)
    for n in (0, 1, 2, 5000):
        values = rng.integers(0, 1 << 64, max(n // 2, 1), np.uint64)[rng.integers(0, max(n // 2, 1), n)]
        assert arrays.distinct(values).tolist() == sorted(set(values.tolist()))
    texts = ["", "a b A c", " ", "b b", "a"]
    variety = quality.text_statistics(*arrays.utf8(pa.array(texts)))[:, 5]
    assert variety == pytest.approx([0, 3 / 4 ** 0.8, 0, 1 / 2 ** 0.8, 1])


def test_frequent_tokens_take_little_room():
    rng = np.random.default_rng(5)
    words = np.minimum(rng.zipf(1.3, 50_000), 20_000)
    numbers = np.argsort(np.argsort(-np.bincount(words), kind="stable"))[words]
    packed = suffix_tree._planes(numbers)
    assert len(pa.compress(packed, "lz4", asbytes=True)) < 2 * len(numbers)
    assert (suffix_tree._numbers(pa.scalar(packed)) == numbers).all()


def shuffle_files(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {name for folder in folders for _, _, names in os.walk(folder.getPath()) for name in names if name.startswith("shuffle_")}


@pytest.mark.parametrize("run", [lambda df: storage.stored(df, "sums"), suffix_tree._filter])
def test_shuffle_files_go_with_their_query(spark, run):
    before = shuffle_files(spark)
    run(spark.range(1000).groupBy((F.col("id") % 50).alias("gram")).count())
    end = time.time() + 10
    while (left := shuffle_files(spark) - before) and time.time() < end:
        time.sleep(0.1)
    assert not left


def test_benchmark_stage_hands_over_few_documents_at_once(spark, docs, tmp_path, monkeypatch):
    spark.createDataFrame([("a", "one two")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    sizes = []
    monkeypatch.setattr(corpus_pipeline, "without", lambda *_: sizes.append(int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))))
    corpus_pipeline.drop_contaminated_documents(spark, docs, str(tmp_path))
    assert sizes == [storage.BATCH_ROWS]


def test_suffix_tree_keeps_contexts_of_any_share(spark):
    """Invented texts: among 600,000 other tokens, "left" is followed by "right" 40 times."""
    words = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(200)), lambda x: F.concat(F.lit("w"), F.xxhash64("id", x) % 500)))
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), words.alias("text"))
    docs = docs.unionByName(spark.range(3000, 3041).select(F.col("id").alias("doc_id"), F.lit("left right").alias("text")))
    last = suffix_tree.score_texts(docs, F.col("doc_id") < 3040).where("doc_id = 3040").first()
    assert last.train_tokens == 603_120 and last.score > last.base_score + 6


def test_quality_on_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scores = quality.score_quality(docs, labels, F.col("doc_id") % 5 != 0).where(F.col("doc_id") % 5 == 0).join(labels, "doc_id")
    right = scores.agg(F.avg(((F.col("score") >= 0.3) == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.98


def test_licences(spark):
    templates = spark.createDataFrame([("A", "Licensed under the A License, version 2.0."), ("B", "Released under the B licence.")], "license string, text string")
    files = [("LICENSE", "x\nreleased under the B licence"), ("p/a.txt", "word " * 50), ("p/q/COPYING.md", "Licensed under the A License, Version 2.0."),
             ("p/q/r/b.txt", None), ("p/q/c.txt", "text\nReleased under the B licence.\nmore"), (None, "x"), ("p/s/", "")]
    got = {r.path: (r.license, r.origin) for r in licenses.scan_licenses(spark.createDataFrame(files, "path string, text string"), templates).collect()}
    assert got == {"LICENSE": ("B", "text"), "p/a.txt": ("B", "LICENSE"), "p/q/COPYING.md": ("A", "text"), "p/q/r/b.txt": ("A", "p/q/COPYING.md"),
                   "p/q/c.txt": ("B", "text"), "p/s/": ("B", "LICENSE")}


def test_wrapped_licences(spark):
    """Licence texts over several lines, in a licence file, in comments and in a paragraph; the wording is made up."""
    wording = ("Anyone may copy, change and sell this program for free, provided that this notice stays with every copy of it. "
               "The program comes without any warranty, and its authors are not liable for damage that arises from its use.")
    templates = spark.createDataFrame([("A", wording), ("B", "Released under the B licence.")], "license string, text string")
    lines = textwrap.wrap(wording, 40)
    halves = [*lines[:3], "", *lines[3:]]
    files = {"a/LICENSE": "\n".join(["Copyright 2020 Someone", "", *halves]), "a/b/c.py": "x = 1", "d/e.py": "#!/bin/python\n" + "\n".join(f"# {x}" for x in halves) + "\nimport os\n" * 50,
             "d/f.c": "/*\n" + "\n".join(halves) + "\n*/\n" + "int main;\n" * 50, "d/g.txt": "Some words\n\n" + "\n".join(lines) + "\n\nother words", "d/h.py": "# a comment\n# of two lines\nx = 2"}
    got = {r.path: (r.license, r.origin) for r in licenses.scan_licenses(spark.createDataFrame(list(files.items()), "path string, text string"), templates).collect()}
    assert got == {"a/LICENSE": ("A", "text"), "a/b/c.py": ("A", "a/LICENSE"), "d/e.py": ("A", "text"), "d/f.c": ("A", "text"), "d/g.txt": ("A", "text"), "d/h.py": (None, None)}


def test_many_sets_are_linked_like_few():
    """The links of a large block connect exactly the sets that are similar."""
    rng = np.random.default_rng(5)
    sets = [np.unique(rng.integers(0, 4000, rng.integers(1, 40)).astype(np.uint64)) for _ in range(120)]
    sets += [np.unique(np.append(s[rng.random(len(s)) < 0.93], rng.integers(0, 4000, 2).astype(np.uint64))) for s in sets for _ in range(3)]

    def groups(links):
        group = list(range(len(sets)))
        for a, b in links:
            group = [group[a] if g == group[b] else g for g in group]
        return [group.index(g) for g in group]

    alike = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b))]
    assert alike and groups(overlap_links(sets, 80)) == groups(alike)


def test_unlike_sets_of_a_block_are_not_all_compared():
    """Each set shares common shingles with all others, but no rare one."""
    rng = np.random.default_rng(6)
    sets = [np.concatenate((rng.choice(50, 15, replace=False), 50 + 25 * k + np.arange(25))).astype(np.uint64) for k in range(40_000)]
    began = time.process_time()
    assert overlap_links(sets, 80) == []
    assert time.process_time() - began < 20
