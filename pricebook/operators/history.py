"""Catalog history: versions per feed, point-in-time catalogs, diffs and price indexes.

All of it derives from the same last-writer-wins registers as the merges.
A feed is pre-aggregated per article first, so the window over an article's
history holds one row per feed that touched it, not one per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebook.operators.merge import ARTICLE_KEY, ARTICLE_VALUES

VERSION_COLUMNS = [
    "supplier_id",
    "article_no",
    "feed_id",
    "name",
    "unit",
    "list_price",
    "purchase_price",
    "valid_from",
    "valid_to",
]


def article_versions(registers: DataFrame) -> DataFrame:
    """Merged article state after every feed holding a record of it, with validity.

    ``registers`` are article registers with feed_id and issued_at kept.
    """
    per_feed = registers.groupBy(*ARTICLE_KEY, "feed_id", "issued_at").agg(
        *[F.max(c).alias(c) for c in ARTICLE_VALUES]
    )
    history = Window.partitionBy(*ARTICLE_KEY).orderBy("issued_at", "feed_id")
    running = history.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = per_feed.select(
        *ARTICLE_KEY,
        "feed_id",
        F.col("issued_at").alias("valid_from"),
        F.lead("issued_at").over(history).alias("valid_to"),
        *[F.max(c).over(running).alias(c) for c in ARTICLE_VALUES],
    )
    return _versions_select(state)


def _versions_select(state: DataFrame) -> DataFrame:
    return state.select(
        *ARTICLE_KEY,
        "feed_id",
        F.coalesce(F.col("name.v"), F.lit("")).alias("name"),
        F.col("unit.v").alias("unit"),
        F.col("list_price.v").alias("list_price"),
        F.col("purchase_price.v").alias("purchase_price"),
        "valid_from",
        "valid_to",
    )


def catalog_at(registers: DataFrame, times: dict[str, Column]) -> DataFrame:
    """Article catalogs at several times in one aggregation.

    ``times`` maps a suffix to a timestamp column; for each, only records of
    feeds issued at or before it count. Columns per suffix: exists_<s>,
    name_<s>, unit_<s>, list_price_<s>, purchase_price_<s>.
    """
    aggs = []
    for suffix, t in times.items():
        upto = registers["issued_at"] <= t
        for c in ARTICLE_VALUES:
            aggs.append(F.max(F.when(upto, F.col(c))).alias(f"{c}_{suffix}"))
    merged = registers.groupBy(*ARTICLE_KEY).agg(*aggs)
    out = [*ARTICLE_KEY]
    for suffix in times:
        out += [
            F.col(f"raw_line_{suffix}").isNotNull().alias(f"exists_{suffix}"),
            F.coalesce(F.col(f"name_{suffix}.v"), F.lit("")).alias(f"name_{suffix}"),
            F.col(f"unit_{suffix}.v").alias(f"unit_{suffix}"),
            F.col(f"list_price_{suffix}.v").alias(f"list_price_{suffix}"),
            F.col(f"purchase_price_{suffix}.v").alias(f"purchase_price_{suffix}"),
        ]
    return merged.select(*out)


def catalog_diff(registers: DataFrame, t1, t2) -> DataFrame:
    """Articles added or changed (name, unit, list or purchase price) between two times."""
    both = catalog_at(registers, {"old": F.lit(t1).cast("timestamp"), "new": F.lit(t2).cast("timestamp")})
    same = F.lit(True)
    for c in ("name", "unit", "list_price", "purchase_price"):
        same = same & F.col(f"{c}_old").eqNullSafe(F.col(f"{c}_new"))
    change = F.when(~F.col("exists_old"), F.lit("added")).when(~same, F.lit("changed"))

    def old(c: str) -> Column:
        return F.when(F.col("exists_old"), F.col(f"{c}_old"))

    return (
        both.filter(F.col("exists_new"))
        .withColumn("change", change)
        .filter(F.col("change").isNotNull())
        .select(
            *ARTICLE_KEY,
            "change",
            old("name").alias("old_name"),
            F.col("name_new").alias("new_name"),
            old("list_price").alias("old_list_price"),
            F.col("list_price_new").alias("new_list_price"),
            old("purchase_price").alias("old_purchase_price"),
            F.col("purchase_price_new").alias("new_purchase_price"),
        )
    )


def _change_pct(old: Column, new: Column) -> Column:
    return F.when(old.isNotNull() & new.isNotNull() & (old != 0), (new / old - F.lit(1.0)) * F.lit(100.0))


def price_changes(versions: DataFrame) -> DataFrame:
    """Versions whose list or purchase price differs from the article's previous version."""
    history = Window.partitionBy(*ARTICLE_KEY).orderBy("valid_from", "feed_id")
    with_prev = versions.select(
        *ARTICLE_KEY,
        "feed_id",
        "valid_from",
        F.lag("list_price").over(history).alias("old_list_price"),
        F.col("list_price").alias("new_list_price"),
        F.lag("purchase_price").over(history).alias("old_purchase_price"),
        F.col("purchase_price").alias("new_purchase_price"),
        (F.row_number().over(history) > 1).alias("has_previous"),
    )
    changed = ~F.col("old_list_price").eqNullSafe(F.col("new_list_price")) | ~F.col(
        "old_purchase_price"
    ).eqNullSafe(F.col("new_purchase_price"))
    return with_prev.filter(F.col("has_previous") & changed).select(
        *ARTICLE_KEY,
        "feed_id",
        "valid_from",
        "old_list_price",
        "new_list_price",
        _change_pct(F.col("old_list_price"), F.col("new_list_price")).alias("list_change_pct"),
        "old_purchase_price",
        "new_purchase_price",
        _change_pct(F.col("old_purchase_price"), F.col("new_purchase_price")).alias(
            "purchase_change_pct"
        ),
    )


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of a timestamp, independent of the session zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    return F.trunc(F.date_from_unix_date(days), "month")


def supplier_price_index(versions: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Per supplier and month: list-price index against the supplier's base month.

    The state at the end of month m is the last version issued by then. Each
    version is expanded to the months it is that state in; articles priced
    in both the base month and m contribute to the index.
    """
    v = versions.select(
        *ARTICLE_KEY,
        "list_price",
        utc_month(F.col("valid_from")).alias("from_month"),
        utc_month(F.col("valid_to")).alias("to_month"),
    )
    months = feed_files.groupBy("supplier_id").agg(
        F.max(utc_month(F.col("issued_at"))).alias("last_month")
    )
    base = v.groupBy("supplier_id").agg(F.min("from_month").alias("base_month"))
    grid = months.join(base, "supplier_id").select(
        "supplier_id",
        F.explode(F.sequence("base_month", "last_month", F.expr("interval 1 month"))).alias("month"),
    )
    spans = (
        v.join(months, "supplier_id")
        .withColumn("end_month", F.coalesce(F.add_months("to_month", -1), F.col("last_month")))
        .filter(F.col("from_month") <= F.col("end_month"))
        .select(
            *ARTICLE_KEY,
            "list_price",
            F.explode(
                F.sequence("from_month", "end_month", F.expr("interval 1 month"))
            ).alias("month"),
        )
    )
    at_month = spans.filter(F.col("list_price").isNotNull())
    at_base = at_month.join(base, "supplier_id").filter(F.col("month") == F.col("base_month")).select(
        *ARTICLE_KEY, F.col("list_price").alias("base_price")
    )
    sums = at_month.join(at_base, ARTICLE_KEY).groupBy("supplier_id", "month").agg(
        F.count(F.lit(1)).alias("articles"),
        F.sum("list_price").alias("sum_m"),
        F.sum("base_price").alias("sum_base"),
    )
    return grid.join(sums, ["supplier_id", "month"], "left").select(
        "supplier_id",
        "month",
        F.coalesce(F.col("articles"), F.lit(0)).cast("bigint").alias("articles"),
        F.when(
            F.col("articles") > 0, F.lit(100.0) * F.col("sum_m") / F.col("sum_base")
        ).alias("index"),
    )
