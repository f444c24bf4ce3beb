"""Removal of repeated passages against a search for every window, on texts made up for the test."""

import random
import re

import pytest

from topline.llm import passages
from topline.llm.passages import remove_passages


def expected(docs):
    """docs: (id, text) in their order."""
    seen, out = set(), []
    for key, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        out.append((key, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdéß漢", k=rng.randint(1, 5)))
    own = lambda n: [word() for _ in range(n)]
    shared = [own(n) for n in (19, 20, 21, 33, 60)]
    out = [None, "", " \n ", "one", " ".join(own(19)), "again " * 70, " ".join(own(20_000))]
    for _ in range(60):
        parts = [x for _ in range(rng.randint(1, 4)) for x in (own(rng.randint(0, 30)), rng.choice(shared)[rng.choice([0, 0, 1]):])]
        out.append(rng.choice([" ", "\n", "\t "]).join(w for part in parts for w in part))
    return out + out[-9:] + [out[6] + " " + out[-1]]


@pytest.mark.parametrize("sizes", [(passages.SLICE_BYTES, passages.BUCKET_BYTES), (300, 700)])
def test_every_repeated_window_goes(spark, texts, monkeypatch, sizes):
    monkeypatch.setattr(passages, "SLICE_BYTES", sizes[0])
    monkeypatch.setattr(passages, "BUCKET_BYTES", sizes[1])
    docs = [(3 * k - 20, t) for k, t in enumerate(texts)]
    rows = spark.createDataFrame([(t, k, "x", 1) for k, t in docs], "text string, doc_id long, doc string, start int").repartition(5)
    assert sorted(map(tuple, remove_passages(rows).collect())) == expected(docs)


def test_odd_ids(spark, texts):
    long = " ".join(f"w{k}" for k in range(50))
    rows = [(None, long), (7, long), (7, long), (7, "other " + long), (None, None), (9, long)]
    got = sorted(((r.doc_id, r.n_words, r.n_removed) for r in remove_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()), key=str)
    assert sum(n for _, _, n in got) in (150, 200) and (9, 50, 50) in got and (None, 50, 50) in got and (None, 0, 0) in got
    assert remove_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
