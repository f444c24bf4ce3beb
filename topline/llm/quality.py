"""Document quality: a Gaussian-kernel ridge classifier over text statistics, with calibrated scores."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topline.llm.arrays import SPACED, Words, edges, mix, slices, utf8
from topline.llm.storage import BATCH_ROWS, rows_per_batch, stored

#: Number of random Fourier features, width of the kernel (in standard deviations), and ridge penalty.
WAVES, KERNEL_WIDTH, RIDGE = 160, 3.0, 1.0
#: Score bins that the calibration is fitted on.
BINS = 400

_KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "symbol": b"#*$%&|<>@^~=+_{}[]\\/", "mark": b"!?",
    "stop": b".,;:", "break": b"\n",
}
_KIND = np.zeros(256, np.uint8)
for _k, _characters in enumerate(_KINDS.values(), 1):
    _KIND[list(_characters)] = _k
_KIND[128:] = len(_KINDS) + 1


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of numbers for each text: length, character mix, word lengths, variety and repetition of words."""
    words = Words(data, offsets, SPACED)
    hashes, first, size = words.hashes(), words.first, np.diff(offsets)
    n = np.diff(first)
    kinds = len(_KINDS) + 2
    text = np.repeat(np.arange(len(size)), size)
    mixed = np.bincount(text * kinds + _KIND[data], minlength=len(size) * kinds).reshape(-1, kinds)[:, 1:]
    owner = np.repeat(np.arange(len(n)), n)
    length = words.ends - words.starts
    mean = np.bincount(owner, length, len(n)) / np.maximum(n, 1)
    spread = np.sqrt(np.bincount(owner, (length - mean[owner]) ** 2, len(n)) / np.maximum(n, 1))
    again = np.bincount(owner[1:], (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1]), len(n)) if len(owner) else np.zeros(len(n))
    keys = mix(hashes + mix(np.arange(len(n)))[owner])  # one for each word of each text: a single sort, not one by two columns
    order = np.argsort(keys)
    distinct = np.bincount(owner[order[edges(keys[order])[:-1]]], minlength=len(n))
    columns = [np.log1p(size), np.log1p(n), mean, spread, again / np.maximum(n, 1), distinct / np.maximum(n, 1) ** 0.8]
    return np.column_stack([*columns, np.sqrt(mixed / np.maximum(size, 1)[:, None])]).astype(np.float32)


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows = text_statistics(*utf8(batch.column("text")))
        at = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1])
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(at, pa.array(rows.ravel()))], ["id", "x"])


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


@dataclass
class QualityModel:
    """What scoring needs: centre and spread of the statistics, weights of the waves, and the calibration steps."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def waves(self, x: np.ndarray) -> np.ndarray:
        """Random Fourier features: their inner product approximates a Gaussian kernel."""
        rng = np.random.default_rng(7)
        z = np.clip((x - self.centre) / self.spread, -8, 8)
        angle = z @ (rng.standard_normal((x.shape[1], WAVES)) / KERNEL_WIDTH) + rng.uniform(0, 2 * np.pi, WAVES)
        return np.column_stack([np.sqrt(2 / WAVES) * np.cos(angle), np.ones(len(x))])

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.waves(x) @ self.weights, self.knots, self.levels)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence closest to ``values``, by pooling neighbours that are out of order."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights, strict=True):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, w, k = pools.pop()
            pools[-1] = [(pools[-1][0] * pools[-1][1] + v * w) / (pools[-1][1] + w), pools[-1][1] + w, pools[-1][2] + k]
    return np.concatenate([np.full(int(k), v) for v, _, k in pools])


def fit_quality(rows: DataFrame, width: int) -> QualityModel:
    """Fit on ``rows`` (x array<float> of ``width`` statistics, y double, fold int).

    Fold 0 calibrates the scores, the others fit the ridge. All sums are made on the executors, and the
    driver gets one matrix, whatever the number of rows. Without rows every score is 0.5.
    """
    moments = rows.agg(F.count(F.lit(1)), *(f(F.element_at("x", k + 1)) for k in range(width) for f in (F.avg, F.stddev_pop))).first()
    if not moments[0]:
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(WAVES + 1), np.zeros(1), np.full(1, 0.5))
    centre, spread = np.array(moments[1::2]), np.maximum(np.array(moments[2::2]), 1e-3)
    model = QualityModel(centre, spread, np.zeros(WAVES + 1), np.zeros(1), np.zeros(1))

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((WAVES + 1, WAVES + 2))
        for batch in batches:
            z = model.waves(_rows(batch.column("x")))
            total += z.T @ np.column_stack([z, batch.column("y").to_numpy()])
        at = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(at[0]), pa.array(at[1]), pa.array(total.ravel())], ["i", "j", "v"])

    sums = np.zeros((WAVES + 1, WAVES + 2))
    for i, j, v in rows.where("fold <> 0").mapInArrow(products, "i long, j long, v double").groupBy("i", "j").agg(F.sum("v")).collect():
        sums[i, j] = v
    model.weights = np.linalg.solve(sums[:, :-1] + RIDGE * np.eye(WAVES + 1), sums[:, -1])

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = model.waves(_rows(batch.column("x"))) @ model.weights
            yield pa.RecordBatch.from_arrays([pa.array(np.clip(np.floor((raw + 0.5) * BINS / 2), 0, BINS - 1).astype(np.int32)), batch.column("y")], ["bin", "y"])

    bins = rows.where("fold = 0").mapInArrow(binned, "bin int, y double").groupBy("bin").agg(F.count(F.lit(1)), F.sum("y")).orderBy("bin").collect()
    if not bins:
        model.knots, model.levels = np.array([0.0, 1.0]), np.array([0.0, 1.0])
        return model
    at, n, y = np.array([tuple(b) for b in bins], float).T
    # Every bin starts with a small share of the overall rate, so that a few rows don't give a certain verdict.
    prior = y.sum() / n.sum()
    model.knots, model.levels = (at + 0.5) * 2 / BINS - 0.5, np.clip(isotonic((y + 0.1 * prior) / (n + 0.1), n + 0.1), 0, 1)
    return model


def score_quality(docs: DataFrame, labels: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality") -> DataFrame:
    """(id, score) for every document with an id: the calibrated chance that its label is 1.

    ``labels`` holds ``id_col`` and ``label_col`` (0 or 1); ``learn`` is a condition on the id that tells
    which labelled documents may be learnt from. Only the text is looked at: a null text counts as an
    empty one, which gets a score like any other. Null labels are left out. Rows that repeat an id are
    scored each.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    with rows_per_batch(docs.sparkSession, BATCH_ROWS):
        statistics = stored(texts.mapInArrow(_statistics, f"id {kind}, x array<float>"), "statistics")
    known = labels.where(learn & F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("y"))
    rows = statistics.join(known, "id").withColumn("fold", F.pmod(F.xxhash64("id"), F.lit(4)).cast("int"))
    model = fit_quality(rows.checkpoint(), text_statistics(np.zeros(0, np.uint8), np.zeros(2, np.int64)).shape[1])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(model.score(_rows(batch.column("x"))))], ["id", "score"])

    return statistics.mapInArrow(scored, f"id {kind}, score double").withColumnRenamed("id", id_col)
