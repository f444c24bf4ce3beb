"""Sharding of rows by a consistent-hash ring with virtual nodes and bounded loads."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topline.session import shared_root

#: The ring is cut into this many cells, which bounds every table but the rows themselves.
CELLS = 1 << 16


def _ring(spark, shards: int, nodes: int) -> DataFrame:
    """(cell, home, node): the shard that is first met clockwise from each cell, and whether a node lies in the cell.

    A shard's nodes have the same places whatever the number of shards, so one more shard leaves those of the others alone.
    """
    node = spark.range(shards * nodes).select(F.pmod(F.xxhash64(F.lit("node"), "id"), F.lit(CELLS)).alias("cell"), F.floor(F.col("id") / nodes).cast("int").alias("shard"))
    node = node.groupBy("cell").agg(F.min("shard").alias("shard"))
    back = Window.orderBy(F.desc("cell")).rowsBetween(Window.unboundedPreceding, 0)
    ring = spark.range(CELLS).withColumnRenamed("id", "cell").join(node, "cell", "left")
    ahead = F.last("shard", ignorenulls=True).over(back)
    start = node.agg(F.min_by("shard", "cell")).first()[0]
    return ring.select("cell", F.coalesce(ahead, F.lit(start)).alias("home"), F.col("shard").isNotNull().alias("node"))


def settle(places: list[tuple[int, int]], room: list[int]) -> list[tuple[int, int, int]]:
    """Runs (first, shard, taken) in which overflowing rows settle, from the places of the ring alone.

    ``places`` has for each place clockwise its shard and how many rows overflow there. They queue up, and each
    shard they pass takes what it has ``room`` for. Behind the last place the queue goes round once more, by
    which time every row has met every shard.
    """
    room, waiting, first, runs = list(room), 0, 0, []
    for shard, overflow in [*places, *((shard, 0) for shard, _ in places)]:
        waiting += overflow
        taken = min(waiting, room[shard])
        if taken:
            runs.append((first, shard, taken))
            waiting, first, room[shard] = waiting - taken, first + taken, room[shard] - taken
    return runs


def assign_shards(docs: DataFrame, shards: int = 16, nodes: int = 64, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, slot) for every row; shards differ by one row at most.

    A row's key is its id, hashed onto a ring on which every shard has ``nodes`` places. It belongs to the
    shard of the next place clockwise. Each shard takes an equal number of rows; what a full shard can't
    take goes on clockwise to the next with room, so only overflowing rows leave their home. ``slot`` numbers
    a shard's rows from 0. ``size`` is the text's UTF-8 length plus 1; a null text counts as an empty one.
    Null and repeated ids are placed like any other.

    Rows are counted by ring cell, and the overflow is settled on those counts alone; then each row needs
    just its rank in its cell. So no task sees more than a cell's rows, and no text is shuffled.
    """
    spark = docs.sparkSession
    shared_root(spark)
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.xxhash64(F.lit("row"), F.col(id_col))
    rows = docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                       key.alias("key"), F.pmod(key, F.lit(CELLS)).alias("cell"))
    counts = docs.select(F.pmod(key, F.lit(CELLS)).alias("cell")).groupBy("cell").agg(F.count(F.lit(1)).alias("n"))
    cells = _ring(spark, shards, nodes).join(counts, "cell", "left").na.fill(0, ["n"]).checkpoint()
    total = cells.agg(F.sum("n")).first()[0]
    capacity = F.lit(total // shards) + F.when(F.col("home") < total % shards, 1).otherwise(0)
    before = Window.partitionBy("home").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("before", F.least(F.coalesce(F.sum("n").over(before), F.lit(0)), capacity))
    cells = cells.withColumn("stay", F.least("n", capacity - F.col("before"))).withColumn("over", F.col("n") - F.col("stay"))
    around = Window.orderBy("cell")
    cells = cells.withColumn("over_before", F.sum("over").over(around.rowsBetween(Window.unboundedPreceding, 0)) - F.col("over")).checkpoint()

    home = cells.where("stay > 0").select("cell", F.lit(0).cast("long").alias("low"), F.col("stay").alias("high"), F.col("home").alias("shard"), F.col("before").alias("slot"))
    filled = dict(cells.groupBy("home").agg(F.sum("stay")).collect())
    full = [total // shards + (s < total % shards) for s in range(shards)]
    upto = F.sum("over").over(around.rowsBetween(Window.unboundedPreceding, 0))
    places, seen = [], 0
    for shard, over in cells.withColumn("upto", upto).where(F.col("node") | (F.col("cell") == CELLS - 1)).orderBy("cell").select("home", "upto").collect():
        places.append((shard, over - seen))
        seen = over
    runs, slots = [], [filled.get(s, 0) for s in range(shards)]
    for first, shard, taken in settle(places, [f - s for f, s in zip(full, slots, strict=True)]):
        runs.append({"rank": first, "shard": shard, "slot": slots[shard]})
        slots[shard] += taken
    runs = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(runs)), "array<struct<rank:bigint,shard:int,slot:bigint>>")))
    runs = runs.select("rank", F.struct("shard", "slot", "rank").alias("run"))
    spills = cells.where("over > 0").select(F.col("over_before").alias("rank"), F.struct("cell", "stay", "over", "over_before").alias("spill"))
    cuts = spills.withColumn("run", F.lit(None).cast(runs.schema["run"].dataType)).unionByName(runs, allowMissingColumns=True)
    cuts = cuts.groupBy("rank").agg(F.first("spill", ignorenulls=True).alias("spill"), F.first("run", ignorenulls=True).alias("run"))
    so_far = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    cuts = cuts.select("rank", F.last("spill", ignorenulls=True).over(so_far).alias("spill"), F.last("run", ignorenulls=True).over(so_far).alias("run"),
                       F.lead("rank").over(Window.orderBy("rank")).alias("next"))
    low = F.col("spill.stay") + F.col("rank") - F.col("spill.over_before")
    end = F.coalesce("next", F.col("spill.over_before") + F.col("spill.over"))
    moved = cuts.select("spill.cell", low.alias("low"), (low + end - F.col("rank")).alias("high"), "run.shard", (F.col("run.slot") + F.col("rank") - F.col("run.rank")).alias("slot"))

    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("cell").orderBy("key", "id")) - 1)
    return ranked.join(F.broadcast(home.union(moved)), "cell").where("rank >= low and rank < high").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("slot") + F.col("rank") - F.col("low")).cast("long").alias("slot"))
