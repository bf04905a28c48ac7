"""Approximate profiles that stay cheap at scale.

* Distinct article numbers per feed: HyperLogLog sketches (``hll_sketch_agg``)
  merged map-side; feeds with few articles are counted exactly.
* Sale price quantiles per supplier: ``percentile_approx``, which returns
  values present in the data, with rank error at most n / accuracy.
* Heavy articles: plain counts, combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.operators.merge import ARTICLE_KEY

# lgConfigK 12 gives a relative standard error of about 1.6%.
HLL_LG_K = 12
# Feeds with a lower estimate are counted; far enough above 100 to catch every feed below it.
COUNTED_BELOW = 120
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.25, 0.5, 0.75, 0.99)


def approx_distinct_articles(records: DataFrame) -> DataFrame:
    """Per feed with valid records: estimated distinct article numbers, exact below 100."""
    feed = ["feed_id", "supplier_id"]
    estimates = records.groupBy(*feed).agg(
        F.round(F.hll_sketch_estimate(F.hll_sketch_agg("article_no", HLL_LG_K))).cast("bigint").alias("estimate")
    )
    few = estimates.where(F.col("estimate") < COUNTED_BELOW).select("feed_id")
    exact = records.join(few, "feed_id", "left_semi").groupBy("feed_id").agg(F.countDistinct("article_no").alias("exact"))
    return estimates.join(exact, "feed_id", "left").select(
        *feed, F.coalesce("exact", "estimate").alias("approx_articles")
    )


def approx_price_quantiles(prices: DataFrame) -> DataFrame:
    """Per supplier: count and approximate quartiles and 99th percentile of sale prices."""
    priced = prices.filter(F.col("sale_price").isNotNull())
    q = F.percentile_approx("sale_price", list(QUANTILES), QUANTILE_ACCURACY)
    return priced.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    ).select(
        "supplier_id",
        "n",
        F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"),
        F.col("q")[3].alias("p99"),
    )


def approx_heavy_articles(records: DataFrame, share: float = 0.01) -> DataFrame:
    """Articles with at least ``share`` of all records, and their number of records.

    Counts are exact: they combine in each task before the shuffle, so a hot
    article costs one row per task.
    """
    counts = records.groupBy(*ARTICLE_KEY).agg(F.count(F.lit(1)).alias("approx_records"))
    total = counts.agg(F.sum("approx_records"))
    return counts.where(F.col("approx_records") >= total.scalar() * F.lit(share))
