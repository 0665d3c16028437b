"""Approximate statistics with stated error bounds, all mergeable sketches.

Each aggregate is partial per task and merged after the shuffle, so hot
groups never need their raw values in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import (
    col_ref,
    not_blank,
    plain_amount,
    tenant_of,
    trimmed_spaces,
)

# HyperLogLog++ relative standard deviation.  2 sigma = 4% < 5% at 95%.
DISTINCT_RSD = 0.02
# percentile_approx accuracy: rank error at most n / accuracy (0.01% of n).
QUANTILE_ACCURACY = 10000


def approx_distinct_accounts(df: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-blank accounts per tenant and UTC landing month."""
    key = F.when(not_blank("acct_num"), trimmed_spaces("acct_num"))
    month = F.trunc(F.to_date(col_ref("landed_at")), "month")
    return (df.select(tenant_of("src_file").alias("tenant"), month.alias("month"),
                      key.alias("acct_key"))
              .where(F.col("acct_key").isNotNull())
              .groupBy("tenant", "month")
              .agg(F.approx_count_distinct("acct_key", rsd).cast("bigint").alias("accounts")))


def approx_amount_quantiles(df: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate p50, p90, p99 of plain amounts per category."""
    amount = F.when(plain_amount("amt"), col_ref("amt").try_cast("double"))
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (df.select(col_ref("category").alias("category"), amount.alias("amount"))
              .where(F.col("amount").isNotNull())
              .groupBy("category")
              .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
              .select("category", "n",
                      F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99")))


def approx_top_merchants(df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Merchants holding at least ``min_share`` of all lines, with their counts.

    Counts are combined per task before the shuffle (a heavy merchant is one
    partial row per task), so they are exact, which meets any count bound; the
    total is a scalar subquery.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    counts = (df.where(col_ref("merchant").isNotNull())
                .groupBy("merchant").agg(F.count(F.lit(1)).alias("lines")))
    return counts.where(F.col("lines") >= total * F.lit(min_share))
