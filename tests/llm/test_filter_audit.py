"""The filter audit against running every chain of filters over every document."""

import os
import re
from collections import Counter
from itertools import permutations

import pytest

from topline.llm import queries
from topline.llm.filter_audit import audit_filters

TEXTS = ["", None, "one two three", "one two three", "A " * 60, "word " * 60, " ".join(f"w{k}" for k in range(60)), " ".join(f"w{k}" for k in range(60)),
         "LOUD " + " ".join(f"v{k}" for k in range(55)), "100 % of it", "a\tb\n\nc  d é漢"]


def expected(docs, labels):
    first, failed, out = {}, {}, {}
    for key, text, _ in docs:
        if key is not None:
            first[text or ""] = min(key, first.get(text or "", key))
    good = {k for k, q, _ in labels if q == 1}
    toxic = {k for k, _, t in labels if t == 1}
    rows = []
    for key, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = "".join(x for x, yes in zip("ABCDE", (
            len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            re.search(r"[#$%&*|]", text), key is not None and first[text] < key), strict=True) if yes)
        rows.append((source or "", fails, key in good, key in toxic))
    for part in {r[0] for r in rows}:
        mine = Counter(r for r in rows if r[0] == part)
        share = Counter()
        for order in map("".join, permutations("ABCDE")):
            for step, letter in enumerate(order, 1):
                row = [0] * 6
                for (_, fails, is_good, is_toxic), n in mine.items():
                    gone, here = any(x in fails for x in order[:step - 1]), letter in fails
                    for k, yes in enumerate((not gone and not here, here and not gone, here and gone, fails == letter, here and not gone and is_good, here and not gone and is_toxic)):
                        row[k] += n * bool(yes)
                out[part, order, step] = row
                share[letter] += row[1]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(share[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


def test_every_order_of_filters(spark, tmp_path):
    docs = [(3 * k % 17, t, ["a", None, "b"][k % 3]) for k, t in enumerate(TEXTS)] + [(None, "one two three", "a"), (9, "one two three", "c"), (9, "one two three", "c")]
    labels = [(k, k % 2, k % 3) for k in range(0, 17, 2)]
    spark.createDataFrame(docs, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in queries.filter_interactions(spark, str(tmp_path)).collect()}
    assert got == expected(docs, labels)


def test_the_documents_of_a_folder(spark, odd_dir):
    docs, labels = (spark.read.parquet(os.path.join(odd_dir, f"{t}.parquet")) for t in ("documents", "labels"))
    want = expected([tuple(r) for r in docs.select("doc_id", "text", "source").collect()], [tuple(r) for r in labels.select("doc_id", "quality", "toxic").collect()])
    rows = queries.filter_interactions(spark, odd_dir).collect()
    assert len(rows) == len(want) and {tuple(r)[:3]: tuple(r)[3:] for r in rows} == want


def test_two_filters_and_no_rows(spark):
    cells = spark.createDataFrame([("p", True, None, 3)], "part string, x boolean, y boolean, n long")
    got = [tuple(r) for r in audit_filters(cells, {"X": "x", "Y": "y"}).orderBy("filter_order", "step").collect()]
    assert got == [("p", "XY", 1, 0, 3, 0, 3, 6), ("p", "XY", 2, 0, 0, 0, 0, 0), ("p", "YX", 1, 3, 0, 0, 0, 0), ("p", "YX", 2, 0, 3, 0, 3, 6)]
    assert audit_filters(cells.limit(0), {"X": "x"}).count() == 0
    with pytest.raises(ValueError):
        audit_filters(cells, {})
