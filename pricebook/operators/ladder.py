"""Price ladders: each article's steps as one array in ladder order.

Ladder order is ``min_quantity`` ascending with nulls first, ties broken by
``step_code`` in binary order; every "first step" rule uses it. A step is an
eligible tier for price base b (1 list, 2 purchase) when ``price_kind = 1``
and ``base_price_type = b``; kinds 2 and 3 (surcharges, discounts, percent
steps) are stored for lookups but never change a price. A tier's range is
``[coalesce(min_quantity, 0), coalesce(max_quantity, +inf)]``, both ends
inclusive.

Ladders are built by one grouped aggregation over the merged steps (one row
per step), so their size is the number of step codes of one article.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebook.operators.merge import ARTICLE_KEY

STEP_FIELDS = [
    "step_code",
    "description",
    "price_kind",
    "sign",
    "base_price_type",
    "value",
    "min_quantity",
    "max_quantity",
]
LIST_BASE = 1
PURCHASE_BASE = 2
BASES = (LIST_BASE, PURCHASE_BASE)
INFINITY = float("inf")


def ladder_key() -> Column:
    """Sort key of ladder order: min_quantity nulls first, then step_code."""
    return F.struct(
        F.col("min_quantity").isNotNull().alias("has_min"),
        F.col("min_quantity").alias("min_quantity"),
        F.col("step_code").alias("step_code"),
    )


def is_eligible(base: int) -> Column:
    return (F.col("price_kind") == 1) & (F.col("base_price_type") == base)


def tier_struct() -> Column:
    """Compact tier used for pricing: range, value and code."""
    return F.struct(
        F.coalesce(F.col("min_quantity"), F.lit(0.0)).alias("lo"),
        F.coalesce(F.col("max_quantity"), F.lit(INFINITY)).alias("hi"),
        F.col("value").alias("value"),
        F.col("step_code").alias("step_code"),
    )


def sorted_collect(item: Column, condition: Column = None) -> Column:
    """Collected items in ladder order (by ``ladder_key`` of the input row)."""
    keyed = F.struct(ladder_key().alias("k"), item.alias("x"))
    if condition is not None:
        keyed = F.when(condition, keyed)
    return F.transform(F.array_sort(F.collect_list(keyed)), lambda e: e["x"])


def price_ladder(steps: DataFrame) -> DataFrame:
    """One row per article with steps: n_steps and all steps in ladder order."""
    step = F.struct(*[F.col(c) for c in STEP_FIELDS])
    return (
        steps.groupBy(*ARTICLE_KEY)
        .agg(sorted_collect(step).alias("steps"))
        .select(*ARTICLE_KEY, F.size("steps").cast("bigint").alias("n_steps"), "steps")
    )


def tier_ladders(steps: DataFrame) -> DataFrame:
    """Per article with eligible tiers: list_tiers and purchase_tiers in ladder order."""
    return steps.filter(F.col("price_kind") == 1).groupBy(*ARTICLE_KEY).agg(
        sorted_collect(tier_struct(), is_eligible(LIST_BASE)).alias("list_tiers"),
        sorted_collect(tier_struct(), is_eligible(PURCHASE_BASE)).alias("purchase_tiers"),
    )


def eligible_tiers(steps: Column, base: int) -> Column:
    """Eligible tiers for a base from a ladder column (array of step structs)."""
    return F.transform(
        F.filter(
            steps, lambda s: (s["price_kind"] == 1) & (s["base_price_type"] == base)
        ),
        lambda s: F.struct(
            F.coalesce(s["min_quantity"], F.lit(0.0)).alias("lo"),
            F.coalesce(s["max_quantity"], F.lit(INFINITY)).alias("hi"),
            s["value"].alias("value"),
            s["step_code"].alias("step_code"),
        ),
    )


def first_tier(tiers: Column) -> Column:
    """The entry tier: first eligible tier whatever the quantity (null if none)."""
    return F.get(tiers, 0)


def matching_tier(tiers: Column, quantity: Column) -> Column:
    """First tier whose inclusive range holds the quantity (null if none)."""
    return F.get(F.filter(tiers, lambda t: (t["lo"] <= quantity) & (quantity <= t["hi"])), 0)


def entry_tier_price(steps: DataFrame) -> DataFrame:
    """Per article and base with an eligible step: the first eligible step's code and value."""
    return _per_base(tier_ladders(steps), first_tier)


def quantity_tier_price(steps: DataFrame, quantity: float = 1.0) -> DataFrame:
    """Per article and base: the first eligible step whose range holds the quantity."""
    q = F.lit(float(quantity))
    return _per_base(tier_ladders(steps), lambda tiers: matching_tier(tiers, q))


def _per_base(ladders: DataFrame, pick) -> DataFrame:
    picked = F.array(
        *[
            F.struct(F.lit(base).cast("bigint").alias("base_price_type"), pick(F.col(col)).alias("t"))
            for base, col in ((LIST_BASE, "list_tiers"), (PURCHASE_BASE, "purchase_tiers"))
        ]
    )
    return (
        ladders.select(*ARTICLE_KEY, F.explode(picked).alias("p"))
        .filter(F.col("p.t").isNotNull())
        .select(
            *ARTICLE_KEY,
            "p.base_price_type",
            F.col("p.t.step_code").alias("step_code"),
            F.col("p.t.value").alias("value"),
        )
    )
