"""Catalog states over time: an article with its price steps as it stood after a feed or at a moment.

The changes of an article are merged feed by feed, in feed order: a value is
kept until a feed sets another one, and a step until its code is sent again.
Records of one feed are merged before that, by the same rules as in
:mod:`pricebook.operators.merge`, so an article has one row for each feed that
mentions it, however many lines that feed has of it. One pass over these rows,
sorted by article and time, then carries the state along.

Requests are such rows as well: they take part in the sort and leave with the
state of their time. An article that is asked for very often is dealt out to
several tasks, each with a copy of the article's changes.

Rows may also be sorted by the time a feed arrived. Values and steps remember
the feed that set them, so a late feed doesn't undo those issued after it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricebook.functions.rounding import python_round
from pricebook.operators.ladder import BASES, LIST_BASE, PURCHASE_BASE, eligible_tiers
from pricebook.operators.merge import ARTICLE_KEY, TIER_INPUTS, record_registers
from pricebook.operators.pricing import PRICE_COLUMNS, TOTAL_COLUMNS, price_rows, priced_quotes

# Requests for one article that one task prices; more are dealt out to several.
REQUESTS_A_TASK = 100_000

# Place of a feed without an issue time, before all others.
EARLIEST = -(2**63)

VALUES = ["name", "unit", "list_price", "purchase_price"]
STEP_TYPE = "array<struct<step_code:string,price_kind:bigint,base_price_type:bigint,value:double,min_quantity:double,max_quantity:double>>"
CHANGE_TYPES = {"has_article": "boolean", "name": "string", "unit": "string", "list_price": "double", "purchase_price": "double", "steps": STEP_TYPE}


def feed_changes(records: DataFrame) -> DataFrame:
    """What each feed changes of each article: (supplier_id, article_no, issued_at, feed_id, has_article, values, steps)."""
    registers = record_registers(records, prices_only=True)
    at = F.coalesce("raw_line.at", "row.at")
    feed = ["issued_at", "feed_id"]
    by_record = registers.select("*", *[at[c].alias(c) for c in feed]).groupBy(*ARTICLE_KEY, "step_code", *feed).agg(
        *[F.max(c).alias(c) for c in (*VALUES, "raw_line", "row")]
    )
    step = F.struct("step_code", *[F.col(f"row.v.{c}").alias(c) for c in TIER_INPUTS])
    return by_record.groupBy(*ARTICLE_KEY, *feed).agg(
        F.max(F.col("raw_line").isNotNull()).alias("has_article"),
        *[F.max(f"{c}.v").alias(c) for c in VALUES],
        F.collect_list(F.when(F.col("row").isNotNull(), step)).cast(STEP_TYPE).alias("steps"),
    )


def _ladder_place(step: dict) -> tuple:
    low = step["min_quantity"]
    return low is not None, low or 0.0, step["step_code"]


def carried_states(rows: DataFrame, group: list[str]) -> DataFrame:
    """Rows that ``emit``, their change columns replaced by the article's state after all rows up to them.

    ``rows`` must be partitioned by ``group`` and sorted by it and by time. A value stays if a feed of a later place,
    (issued_at, feed_id), has set it before. Other columns pass unchanged. ``found`` says whether an article record has
    arrived by then; if not, the values are null.
    """
    changes = ["emits", *CHANGE_TYPES]
    others = [f for f in rows.schema.fields if f.name not in changes]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        article = None
        for batch in batches:
            column = {name: batch.column(name).to_pylist() for name in {*group, *changes}}
            issued = batch.column("issued_at").cast(pa.int64()).fill_null(EARLIEST).to_pylist()
            places = list(zip(issued, batch.column("feed_id").fill_null(EARLIEST).to_pylist()))
            emitted, states = [], []
            for i, here in enumerate(zip(*(column[c] for c in group))):
                if here != article:
                    article, found, steps, ladder = here, False, {}, []
                    values, set_at = [None] * len(VALUES), [(EARLIEST, EARLIEST)] * len(VALUES)
                found = found or bool(column["has_article"][i])
                for n, name in enumerate(VALUES):
                    if column[name][i] is not None and places[i] >= set_at[n]:
                        values[n], set_at[n] = column[name][i], places[i]
                if column["steps"][i]:
                    for step in column["steps"][i]:
                        code = step["step_code"]
                        if code not in steps or places[i] >= steps[code][0]:
                            steps[code] = places[i], step
                    tiers = (s for _, s in steps.values() if s["price_kind"] == 1 and s["base_price_type"] in BASES)
                    ladder = sorted(tiers, key=_ladder_place)
                if column["emits"][i]:
                    emitted.append(i)
                    states.append((True, values[0] or "", *values[1:], ladder) if found else (False, *[None] * 5))
            kept = batch.select([f.name for f in others]).take(pa.array(emitted, pa.int64()))
            types = [pa.bool_(), pa.string(), pa.string(), pa.float64(), pa.float64(), batch.schema.field("steps").type]
            columns = [pa.array([state[n] for state in states], kind) for n, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays([*kept.columns, *columns], names=[*kept.schema.names, "found", *VALUES, "steps"])

    state = [T.StructField("found", T.BooleanType()), *[T.StructField(c, rows.schema[c].dataType) for c in (*VALUES, "steps")]]
    return rows.mapInArrow(run, T.StructType([*others, *state]))


def with_tiers(states: DataFrame) -> DataFrame:
    """Replaces the steps of a state by the tiers that prices are resolved from."""
    sides = {"list_tiers": LIST_BASE, "purchase_tiers": PURCHASE_BASE}
    return states.withColumns({name: eligible_tiers(F.col("steps"), base) for name, base in sides.items()}).drop("steps")


def price_list_by_feed(records: DataFrame, overhead=12.5, quantity=20.0) -> DataFrame:
    """The price row of each article after every feed that has a record of it, with the time it was valid."""
    history = Window.partitionBy(*ARTICLE_KEY).orderBy("issued_at", "feed_id")
    # The window leaves each article in one partition and in order, as carrying states needs it.
    rows = feed_changes(records).withColumn("valid_to", F.lead("issued_at").over(history)).withColumn("emits", F.lit(True))
    in_order = rows.sortWithinPartitions(*ARTICLE_KEY, "issued_at", "feed_id")
    states = with_tiers(carried_states(in_order, ARTICLE_KEY).where("found"))
    return price_rows(states, overhead, quantity).select(
        *ARTICLE_KEY, "feed_id", F.col("issued_at").alias("valid_from"), "valid_to", *PRICE_COLUMNS[1:], *TOTAL_COLUMNS
    )


def dealt_out(requests: DataFrame, changes: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """Both tables with a ``part``: requests for one article are spread over parts of about ``most``, changes go to each part."""
    crowded = requests.groupBy(*ARTICLE_KEY).agg(F.ceil(F.count("*") / most).alias("parts")).where("parts > 1")
    parts: Column = F.coalesce("parts", F.lit(1))
    spread = requests.join(crowded, ARTICLE_KEY, "left").withColumn("part", F.pmod(F.xxhash64("request_id"), parts))
    copied = changes.join(crowded, ARTICLE_KEY, "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    return spread.drop("parts"), copied.drop("parts")


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request, with the columns that quotes need."""
    return requests.dropDuplicates(["request_id"]).select(
        "request_id", "order_ref", "requested_at", *ARTICLE_KEY, F.col("quantity").cast("double").alias("request_quantity")
    )


def quotes_over_time(changes: DataFrame, asked: DataFrame, overhead, *others: str, views: tuple[str, ...] = (), most: int = REQUESTS_A_TASK) -> DataFrame:
    """Quotes for requests at the catalog state of the time in ``at``, which both tables have; ``others`` are kept too.

    A request comes after all changes of the same instant. Columns named in ``views`` tell apart several histories of
    an article: a request meets the changes of its own view only.
    """
    asked, changes = dealt_out(asked.withColumn("emits", F.lit(True)), changes.withColumn("emits", F.lit(False)), most)
    rows = changes.unionByName(asked, allowMissingColumns=True)
    group = [*ARTICLE_KEY, *views, "part"]
    in_order = rows.repartition(*group).sortWithinPartitions(*group, "at", "emits", "issued_at", "feed_id")
    return priced_quotes(with_tiers(carried_states(in_order, group)), overhead, *others)


def quote_history(records: DataFrame, requests: DataFrame, overhead=12.5, most: int = REQUESTS_A_TASK) -> DataFrame:
    """Prices each distinct request as :func:`~pricebook.operators.pricing.quote_requests`, but at the catalog of its time.

    Only feeds issued by the time of the request count, whenever they arrived.
    """
    changes = feed_changes(records).withColumn("at", F.col("issued_at"))
    asked = distinct_requests(requests).withColumn("at", F.col("requested_at"))
    return quotes_over_time(changes, asked, overhead, "requested_at", most=most)


def order_margin_erosion(records: DataFrame, requests: DataFrame, overhead=12.5) -> DataFrame:
    """What each order was quoted, and what its goods cost in purchase today.

    Every request passes the history of its article twice: at its own time and at the end. Requests without one of the
    two totals are skipped and counted.
    """
    today = F.explode(F.array(F.lit(False), F.lit(True)))
    end = F.lit("9999-12-31 00:00:00").cast("timestamp")
    asked = distinct_requests(requests).withColumn("today", today).withColumn("at", F.when(F.col("today"), end).otherwise(F.col("requested_at")))
    quotes = quotes_over_time(feed_changes(records).withColumn("at", F.col("issued_at")), asked, overhead, "today")
    totals = quotes.groupBy("request_id", "order_ref").agg(
        F.max(F.when(~F.col("today"), F.col("total_sale_price"))).alias("quoted"),
        F.max(F.when(F.col("today"), F.col("total_calculated_purchase_price"))).alias("cost"),
    )
    counts = F.col("quoted").isNotNull() & F.col("cost").isNotNull()
    orders = totals.groupBy("order_ref").agg(
        F.count_if(counts).alias("lines"),
        F.count_if(~counts).alias("skipped_lines"),
        python_round(F.sum(F.when(counts, F.col("quoted")))).alias("quoted_sale"),
        python_round(F.sum(F.when(counts, F.col("cost")))).alias("current_cost"),
    )
    margin = orders.withColumn("margin", python_round(F.col("quoted_sale") - F.col("current_cost")))
    return margin.withColumn("loss", F.col("margin") < 0)


def with_missing_feeds(asked: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Requests made while feeds of their supplier were issued but had not arrived, with the number of such feeds.

    Feeds on their way are listed per day, so that a request only meets those of its own supplier and day.
    """
    day = F.floor(F.unix_seconds("requested_at") / 86_400)
    days = F.sequence(F.floor(F.unix_seconds("issued_at") / 86_400), F.floor(F.unix_seconds("received_at") / 86_400))
    on_their_way = feed_files.where("received_at > issued_at").select("supplier_id", "issued_at", "received_at", F.explode(days).alias("day"))
    met = asked.withColumn("day", day).join(on_their_way, ["supplier_id", "day"]).where("issued_at <= requested_at and requested_at < received_at")
    return met.groupBy(*asked.columns).agg(F.count("*").alias("missing_feeds"))


def late_feed_misquotes(records: DataFrame, feed_files: DataFrame, requests: DataFrame, overhead=12.5) -> DataFrame:
    """Requests quoted differently than they should have been, because an issued feed had not arrived yet.

    Each article has two histories: ``known`` takes feeds in when they have been issued and have arrived, the other as
    soon as they are issued. Only requests made while a feed was on its way can differ, so only these are priced.
    """
    asked = with_missing_feeds(distinct_requests(requests), feed_files)
    changes = feed_changes(records).join(asked.select(*ARTICLE_KEY), ARTICLE_KEY, "left_semi").join(feed_files.select("feed_id", "received_at"), "feed_id")
    known = F.explode(F.array(F.lit(False), F.lit(True)))
    arrival = F.when(F.col("known"), F.greatest("issued_at", "received_at")).otherwise(F.col("issued_at"))
    quotes = quotes_over_time(
        changes.withColumn("known", known).withColumn("at", arrival).drop("received_at"),
        asked.withColumn("known", known).withColumn("at", F.col("requested_at")),
        overhead,
        "requested_at",
        "missing_feeds",
        "known",
        views=("known",),
    )
    quote = F.struct("found", "sale_price", "total_sale_price")
    request = ["request_id", "order_ref", *ARTICLE_KEY, "requested_at"]
    both = quotes.groupBy(*request, "missing_feeds").agg(
        F.max(F.when(F.col("known"), quote)).alias("quoted"), F.max(F.when(~F.col("known"), quote)).alias("right")
    )
    same = F.col("quoted.found").eqNullSafe(F.col("right.found")) & F.col("quoted.sale_price").eqNullSafe(F.col("right.sale_price"))
    return both.where(~same).select(
        *request,
        F.col("quoted.found").alias("quoted_found"),
        F.col("right.found").alias("right_found"),
        F.col("quoted.sale_price").alias("quoted_sale_price"),
        F.col("right.sale_price").alias("right_sale_price"),
        python_round(F.col("right.total_sale_price") - F.col("quoted.total_sale_price")).alias("difference"),
        "missing_feeds",
    )
