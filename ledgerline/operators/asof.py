"""As-of join: for every row, the row of another table that is next to it in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def as_of(left: DataFrame, right: DataFrame, *, key: tuple[Column, Column], time: tuple[Column, Column], value: Column,
          name: str, later: bool = False, span: str = "month") -> DataFrame:
    """``left`` with a column ``name``: ``value`` of the last row of ``right`` at or before its time, or null.

    ``key`` and ``time`` are expressions over ``left`` and over ``right``; keys must be equal, and a null key
    finds nothing.  With ``later``, it is the first row at or after the time.  Of rows of ``right``
    at the same time, the one with the greatest value counts (with ``later``, the least).

    Both tables are sorted together, so no row is paired with all rows of its key.  Each key is
    dealt by ``span`` of time, so a frequent one is many small groups.  Where a group has no row of
    ``right`` on the wanted side, the nearest group that has one gives it.
    """
    at, of = F.date_trunc(span, "_at"), F.struct("_at", "_value").alias("_of")
    ours = left.select(key[0].alias("_key"), time[0].alias("_at"), F.struct(*left.columns).alias("_left"))
    theirs = right.select(key[1].alias("_key"), time[1].alias("_at"), value.alias("_value")).where("_key is not null and _at is not null")
    both = (ours.withColumn("_of", F.lit(None).cast(theirs.select(of).schema["_of"].dataType))
                .unionByName(theirs.select("_key", "_at", of), allowMissingColumns=True).withColumn("_span", at))
    towards = (lambda c: F.col(c).desc()) if later else (lambda c: F.col(c).asc())
    so_far = Window.unboundedPreceding

    # At the same time the rows of ``right`` come first, so they count as found.
    order = [towards("_at"), F.col("_left").isNotNull(), towards("_of")]
    found = F.last("_of", ignorenulls=True).over(Window.partitionBy("_key", "_span").orderBy(*order).rowsBetween(so_far, 0))
    near = both.withColumn("_found", found).where("_left is not null")
    # One small row per key and span.
    ends = both.groupBy("_key", "_span").agg((F.min if later else F.max)("_of").alias("_end"))
    before = F.last("_end", ignorenulls=True).over(Window.partitionBy("_key").orderBy(towards("_span")).rowsBetween(so_far, -1))
    carried = ends.select(F.col("_key").alias("_k"), F.col("_span").alias("_s"), before.alias("_carried"))
    joined = near.join(carried, (F.col("_key") == F.col("_k")) & (F.col("_span") == F.col("_s")), "left")
    return joined.select("_left.*", F.coalesce("_found", "_carried")["_value"].alias(name))
