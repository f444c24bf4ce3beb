"""Row predicates and keys of the business rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from topline.config import MOBILE_DEVICE_TYPES, SEGMENT_CODES, SEGMENT_GROUP_RANGE


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_mobile(device_type_id: Column | str = "device_type_id", mobile_types: Sequence[int] = MOBILE_DEVICE_TYPES) -> Column:
    """Mobile device classes; every other value, null included, is desktop."""
    return F.coalesce(_c(device_type_id).isin(*mobile_types), F.lit(False))


def is_qualifying_segment(
    group_cd: Column | str = "group_cd",
    segment_cd: Column | str = "segment_cd",
    group_range: tuple[int, int] = SEGMENT_GROUP_RANGE,
    codes: Sequence[int] = SEGMENT_CODES,
) -> Column:
    """Segment rows that mark a business seller on the segment-checked sites."""
    lo, hi = group_range
    return F.coalesce(_c(group_cd).between(lo, hi) & _c(segment_cd).isin(*codes), F.lit(False))


def key_has_null(cols: Sequence[str]) -> Column:
    """True when any part of a composite key is null."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def line_key(concat: bool = False) -> list[Column]:
    """Identity of a transaction line.

    By default the (trans_id, item_id) pair. With ``concat=True`` the digits of both ids
    run together with no separator, so (1, 23) and (12, 3) become the same line; a null
    part gives a null key, which is never counted.
    """
    if concat:
        return [F.concat(F.col("trans_id").cast("string"), F.col("item_id").cast("string")).alias("line")]
    return [F.col("trans_id").alias("line_trans_id"), F.col("item_id").alias("line_item_id")]
