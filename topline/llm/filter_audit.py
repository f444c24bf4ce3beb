"""What each filter of a chain removes, in every order in which the chain can run.

Documents are first reduced to cells: how many of them fail the same set of filters. A cell then folds across all
orders at once with SQL's higher-order functions, so the work after the first aggregation is independent of the
number of documents.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COUNTS = ("kept", "removed", "redundant", "unique_fails")


def repeated_first(rows: DataFrame, id_col: str, key_cols: list[str], cell_cols: list[str]) -> DataFrame:
    """(cell_cols, repeated, n): rows by cell, apart by whether a smaller id has the same key.

    Rows are counted by key and cell before keys are compared, so a key with many rows leaves one row for each cell
    and task. Rows with a null id have no smaller one.
    """
    cells = rows.groupBy(*key_cols, *cell_cols, id_col).agg(F.count(F.lit(1)).alias("n"))
    known = F.col(id_col).isNotNull()
    cells = cells.groupBy(*key_cols, *cell_cols).agg(
        F.sum("n").alias("n"), F.sum(F.when(~known, F.col("n")).otherwise(0)).alias("unknown"),
        F.min(F.when(known, F.struct(id_col, "n"))).alias("least"))
    first = F.min(f"least.{id_col}").over(Window.partitionBy(*key_cols))
    fresh = F.col("unknown") + F.when(F.col(f"least.{id_col}") == first, F.col("least.n")).otherwise(0)
    sides = F.array(F.struct(F.lit(False).alias("repeated"), F.col("fresh").alias("n")), F.struct(F.lit(True).alias("repeated"), (F.col("n") - F.col("fresh")).alias("n")))
    return cells.select(*cell_cols, "n", fresh.alias("fresh")).select(*cell_cols, F.inline(sides)).where("n > 0").groupBy(*cell_cols, "repeated").agg(F.sum("n").alias("n"))


def _steps(order: Column, losses: tuple[str, ...]) -> Column:
    """The counts of one cell at each step of ``order``, an array of places in ``failed``."""
    names = (*COUNTS, *losses)

    def step(state: Column, at: Column) -> Column:
        fails, gone = F.get(F.col("failed"), at), state["gone"]
        chosen = [(~gone & ~fails, "n"), (fails & ~gone, "n"), (fails & gone, "n"), (fails & (F.col("fails") == 1), "n"), *((fails & ~gone, c) for c in losses)]
        row = F.struct(*(F.when(condition, F.col(c)).otherwise(F.lit(0)).alias(name) for name, (condition, c) in zip(names, chosen, strict=True)))
        return F.struct((gone | fails).alias("gone"), F.concat(state["rows"], F.array(row)).alias("rows"))

    kind = ",".join(f"`{c}`:bigint" for c in names)
    start = F.struct(F.lit(False).alias("gone"), F.array().cast(f"array<struct<{kind}>>").alias("rows"))
    return F.aggregate(order, start, step, lambda state: state["rows"])


def audit_filters(cells: DataFrame, filters: Mapping[str, str], losses: tuple[str, ...] = (), part_col: str = "part", n_col: str = "n") -> DataFrame:
    """(part, filter_order, step, kept, removed, redundant, unique_fails, losses..., shapley) for each part, order and step.

    ``cells`` has for each part and combination of failures the number ``n`` of documents; ``filters`` names a boolean
    column for each one-letter filter, true where a document fails, and ``losses`` are further counts, of which the sum
    over the removed documents is returned. Null counts as passed, and as 0. A document goes at the first filter that it
    fails: ``kept`` remain after the step, ``removed`` go there, ``redundant`` fail its filter but went before, and
    ``unique_fails`` fail no other filter. ``shapley`` is what the step's filter removes, summed over all orders: divided by
    their number, its fair share. The orders grow with the factorial of the filters, of which there may be six.

    A part has at most a cell for each set of filters, so the last grouping is bounded.
    """
    letters = list(filters)
    if not 1 <= len(letters) <= 6:
        raise ValueError("from one to six filters can be audited")
    orders = list(permutations(range(len(letters))))
    failed = F.array(*(F.coalesce(F.col(filters[x]), F.lit(False)) for x in letters))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
    cells = cells.select(F.col(part_col).alias("part"), failed.alias("failed"), F.col(n_col).alias("n"), *losses)
    cells = cells.groupBy("part", "failed").agg(*(total(c) for c in ("n", *losses))).withColumn("fails", F.size(F.filter("failed", lambda x: x)))
    rows = F.flatten(F.transform(F.lit([list(order) for order in orders]), lambda order: _steps(order, losses)))

    names = (*COUNTS, *losses)
    zero = F.array_repeat(F.struct(*(F.lit(0).cast("long").alias(c) for c in names)), len(orders) * len(letters))
    both = lambda x, y: F.struct(*((x[c] + y[c]).alias(c) for c in names))
    parts = cells.select("part", rows.alias("rows")).groupBy("part").agg(F.collect_list("rows").alias("cells"))
    steps = parts.select("part", F.posexplode(F.aggregate("cells", zero, lambda done, cell: F.zip_with(done, cell, both))).alias("at", "row"))

    order = F.get(F.lit(["".join(letters[i] for i in order) for order in orders]), F.floor(F.col("at") / len(letters)).cast("int"))
    step = (F.col("at") % len(letters) + 1).cast("int")
    own = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))
    steps = steps.select("part", order.alias("filter_order"), step.alias("step"), "row.*")
    return steps.withColumn("shapley", F.sum("removed").over(own)).withColumnRenamed("part", part_col)
