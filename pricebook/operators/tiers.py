"""Tier diagnostics over each article's eligible tiers in ladder order.

All checks run inside one article's ladder with array functions, after the
ladders were built by a keyed aggregation; they never pair rows across
articles or build a join of all steps with all steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebook.operators.ladder import BASES, INFINITY, is_eligible, tier_ladders
from pricebook.operators.merge import ARTICLE_KEY, Catalog


def _tiers_per_base(steps: DataFrame) -> DataFrame:
    """One row per (article, base) with a non-empty tiers array in ladder order."""
    ladders = tier_ladders(steps)
    per_base = F.array(
        F.struct(F.lit(1).cast("bigint").alias("base_price_type"), F.col("list_tiers").alias("tiers")),
        F.struct(F.lit(2).cast("bigint").alias("base_price_type"), F.col("purchase_tiers").alias("tiers")),
    )
    return (
        ladders.select(*ARTICLE_KEY, F.inline(per_base))
        .filter(F.size("tiers") > 0)
    )


def _unbounded_to_null(x: Column) -> Column:
    return F.when(x < F.lit(INFINITY), x)


def tier_overlaps(catalog: Catalog) -> DataFrame:
    """Pairs of eligible tiers of one article and base whose closed ranges overlap.

    first_step is earlier in ladder order and wins on the overlap.
    """
    tiers = _tiers_per_base(catalog.steps)
    exploded = tiers.select(
        *ARTICLE_KEY, "base_price_type", "tiers", F.posexplode("tiers").alias("pos", "t")
    )
    earlier = F.slice(F.col("tiers"), 1, F.col("pos"))
    t = F.col("t")
    overlapping = F.filter(
        earlier, lambda s: F.greatest(s["lo"], t["lo"]) <= F.least(s["hi"], t["hi"])
    )
    return (
        exploded.select(*ARTICLE_KEY, "base_price_type", "t", F.explode(overlapping).alias("s"))
        .select(
            *ARTICLE_KEY,
            "base_price_type",
            F.col("s.step_code").alias("first_step"),
            F.col("t.step_code").alias("second_step"),
            F.greatest(F.col("s.lo"), F.col("t.lo")).alias("overlap_from"),
            _unbounded_to_null(F.least(F.col("s.hi"), F.col("t.hi"))).alias("overlap_to"),
        )
    )


def _by_low(ranges: Column) -> Column:
    """Non-empty ranges sorted by low end (then high end)."""
    keyed = F.transform(
        F.filter(ranges, lambda r: r["lo"] <= r["hi"]),
        lambda r: F.struct(r["lo"].alias("lo"), r["hi"].alias("hi")),
    )
    return F.array_sort(keyed)


def tier_gaps(catalog: Catalog) -> DataFrame:
    """Maximal open quantity intervals between tiers that no eligible tier covers.

    A sweep from the lowest low end to the largest finite end: whenever the
    next range starts above everything covered so far, the interval between is
    a gap. A tier whose minimum exceeds its maximum covers nothing, but its
    ends count for where the sweep starts and stops.
    """
    tiers = _tiers_per_base(catalog.steps)
    ends = F.flatten(F.transform("tiers", lambda r: F.array(r["lo"], r["hi"])))
    last = F.array_max(F.filter(ends, lambda x: x < F.lit(INFINITY)))
    ranges = F.array_append(_by_low(F.col("tiers")), F.struct(last.alias("lo"), last.alias("hi")))
    gap_type = "array<struct<gap_from:double,gap_to:double>>"
    start = F.struct(
        F.array_min(F.transform("tiers", lambda r: r["lo"])).alias("reach"),
        F.array().cast(gap_type).alias("gaps"),
    )

    def step(acc, r):
        gap = F.struct(acc["reach"].alias("gap_from"), r["lo"].alias("gap_to"))
        return F.struct(
            F.greatest(acc["reach"], r["hi"]).alias("reach"),
            F.when(r["lo"] > acc["reach"], F.array_append(acc["gaps"], gap)).otherwise(
                acc["gaps"]
            ).alias("gaps"),
        )

    swept = F.aggregate(ranges, start, step)
    return (
        tiers.select(*ARTICLE_KEY, "base_price_type", F.explode(swept["gaps"]).alias("g"))
        .select(*ARTICLE_KEY, "base_price_type", "g.gap_from", "g.gap_to")
    )


def _covered(ranges: Column, lo: Column, hi: Column) -> Column:
    """Whether the closed interval [lo, hi] lies in the union of the ranges."""
    start = F.struct(lo.alias("cur"), F.lit(False).alias("hit"))

    def step(acc, r):
        extends = (r["lo"] <= acc["cur"]) & (r["hi"] >= acc["cur"])
        return F.struct(
            F.when(extends, r["hi"]).otherwise(acc["cur"]).alias("cur"),
            (acc["hit"] | extends).alias("hit"),
        )

    swept = F.aggregate(ranges, start, step)
    return (lo > hi) | (swept["hit"] & (swept["cur"] >= hi))


def shadowed_tiers(catalog: Catalog) -> DataFrame:
    """Eligible tiers whose whole range is covered by earlier tiers of the same base."""
    tiers = _tiers_per_base(catalog.steps)
    exploded = tiers.select(
        *ARTICLE_KEY, "base_price_type", "tiers", F.posexplode("tiers").alias("pos", "t")
    )
    earlier = _by_low(F.slice(F.col("tiers"), 1, F.col("pos")))
    shadowed = _covered(earlier, F.col("t.lo"), F.col("t.hi"))
    return exploded.filter(shadowed).select(
        *ARTICLE_KEY,
        "base_price_type",
        F.col("t.step_code").alias("step_code"),
        F.col("t.value").alias("value"),
    )


def null_value_tiers(catalog: Catalog) -> DataFrame:
    """Eligible tiers with a null value, which hide later matching tiers."""
    eligible = F.lit(False)
    for base in BASES:
        eligible = eligible | is_eligible(base)
    nulls = catalog.steps.filter(eligible & F.col("value").isNull()).select(
        *ARTICLE_KEY,
        "base_price_type",
        "step_code",
        F.coalesce(F.col("min_quantity"), F.lit(0.0)).alias("lo"),
        F.col("max_quantity").alias("hi"),
    )
    flags = catalog.articles.select(*ARTICLE_KEY, F.lit(True).alias("has_article"))
    return nulls.join(flags, ARTICLE_KEY, "left").withColumn(
        "has_article", F.coalesce(F.col("has_article"), F.lit(False))
    )
