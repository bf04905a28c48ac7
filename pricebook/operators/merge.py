"""Keyed merges of feed changes into the current catalog.

Records of a supplier apply in feed order (issued_at, feed_id, line_no).

* Articles, key (supplier_id, article_no): ``name`` is the last non-empty name
  (else ``""``); ``unit``, ``list_price`` and ``purchase_price`` are each the
  last non-null value; ``raw_line`` is the last line. Values are never cleared.
* Price steps, key (supplier_id, article_no, step_code): the last record
  replaces the whole row, nulls included. Steps whose article never arrived
  (orphans) are kept.

Articles and steps share one register table keyed by (supplier_id,
article_no, step_code), step_code null for articles, so one scan of the
lines and one aggregation build both. Both merges are last-writer-wins
registers: every value carries the feed position that set it. Merging is
then a grouped ``max`` over (position, value) structs, which is associative,
commutative and idempotent.
So saved state and new changes merge in any order and batch split, a late
feed lands where it belongs, and re-applying a feed changes nothing. The
aggregation combines map-side first, so a hot article is reduced in every
task before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebook.functions.text import computed_once
from pricebook.operators.records import (
    ARTICLE,
    MIN_FIELDS,
    STEP,
    article_fields,
    list_price,
    purchase_price,
    step_fields,
)

ARTICLE_KEY = ["supplier_id", "article_no"]
STEP_KEY = ["supplier_id", "article_no", "step_code"]
ARTICLE_VALUES = ["name", "unit", "list_price", "purchase_price", "raw_line"]
STEP_VALUES = [
    "description",
    "price_kind",
    "sign",
    "base_price_type",
    "value",
    "min_quantity",
    "max_quantity",
    "raw_line",
]
ARTICLE_COLUMNS = ARTICLE_KEY + ARTICLE_VALUES
STEP_COLUMNS = STEP_KEY + STEP_VALUES


def feed_position() -> Column:
    """Sortable position of a record in feed order."""
    return F.struct(
        F.col("issued_at").alias("issued_at"),
        F.col("feed_id").alias("feed_id"),
        F.col("line_no").alias("line_no"),
    )


def _position_struct(value: Column) -> Column:
    return F.struct(feed_position().alias("at"), value.alias("v"))


def _register(value: str, when: Column) -> Column:
    """(position, value) struct, null when the record does not set the value."""
    return F.when(when, _position_struct(F.col(value)))


def article_registers(changes: DataFrame) -> DataFrame:
    """Typed article changes as registers, for reports over article history only."""
    return changes.select(
        *ARTICLE_KEY,
        _register("name", F.col("name") != "").alias("name"),
        _register("unit", F.col("unit").isNotNull()).alias("unit"),
        _register("list_price", F.col("list_price").isNotNull()).alias("list_price"),
        _register("purchase_price", F.col("purchase_price").isNotNull()).alias("purchase_price"),
        _register("raw_line", F.lit(True)).alias("raw_line"),
    )


REGISTER_KEY = ["supplier_id", "article_no", "step_code"]
REGISTER_VALUES = ARTICLE_VALUES + ["row"]


# What prices depend on in a step.
TIER_INPUTS = ["price_kind", "base_price_type", "value", "min_quantity", "max_quantity"]


def record_registers(records: DataFrame, prices_only: bool = False) -> DataFrame:
    """One register row per valid article or step record, in one schema.

    Key (supplier_id, article_no, step_code), step_code null for article
    records. Article records fill name, unit, list_price, purchase_price and
    raw_line; step records fill row. One scan of the lines feeds both tables.
    With ``prices_only`` the lines' text and what steps have besides
    TIER_INPUTS are left out, so that they are not shuffled for a price list.
    """
    f = F.col("fields")
    kind = F.col("record_type")
    is_article = (kind == ARTICLE) & (F.col("n_fields") >= MIN_FIELDS[ARTICLE])
    is_step = (kind == STEP) & (F.col("n_fields") >= MIN_FIELDS[STEP])
    a = article_fields(f)
    z = step_fields(f)
    line = F.lit("") if prices_only else F.col("line")
    step_row = F.struct(*[z.get(c, line).alias(c) for c in (TIER_INPUTS if prices_only else STEP_VALUES)])
    article_row = F.struct(*[a.get(c, line).alias(c) for c in ("name", "unit", "price_type", "price_value", "raw_line")])

    # Steps, articles and registers are computed one after another: in one expression they make a method
    # of more than 8,000 bytes, which the JVM does not compile.
    valid = records.filter(is_article | is_step).select(
        "supplier_id",
        a["article_no"].alias("article_no"),
        F.when(kind == STEP, z["step_code"]).alias("step_code"),
        "record_type",
        "fields",
        "line",
        feed_position().alias("at"),
    )
    with_steps = computed_once(valid, "step", F.when(kind == STEP, step_row))
    parsed = computed_once(with_steps, "article", F.when(kind == ARTICLE, article_row))

    article, step = F.col("article"), F.col("step")
    lst = list_price(article["price_type"], article["price_value"])
    pur = purchase_price(article["price_type"], article["price_value"])

    def register(condition: Column, value: Column) -> Column:
        return F.when(condition, F.struct(F.col("at"), value.alias("v")))

    return parsed.select(
        *REGISTER_KEY,
        register(article["name"] != "", article["name"]).alias("name"),
        register(article["unit"].isNotNull(), article["unit"]).alias("unit"),
        register(lst.isNotNull(), lst).alias("list_price"),
        register(pur.isNotNull(), pur).alias("purchase_price"),
        register(article.isNotNull(), article["raw_line"]).alias("raw_line"),
        register(step.isNotNull(), step).alias("row"),
    )


def merge_registers(registers: DataFrame) -> DataFrame:
    """One row per key holding, for every value, the register of its last setting."""
    return registers.groupBy(*REGISTER_KEY).agg(*[F.max(c).alias(c) for c in REGISTER_VALUES])


def price_registers(registers: DataFrame) -> DataFrame:
    """Registers with only what prices depend on, as :func:`record_registers` gives them with ``prices_only``."""
    line, row = F.col("raw_line"), F.col("row")
    inputs = F.struct(*[row["v"][c].alias(c) for c in TIER_INPUTS])
    return registers.withColumns(
        {
            "raw_line": F.when(line.isNotNull(), F.struct(line["at"].alias("at"), F.lit("").alias("v"))),
            "row": F.when(row.isNotNull(), F.struct(row["at"].alias("at"), inputs.alias("v"))),
        }
    )


def articles_view(state: DataFrame, *extra: str) -> DataFrame:
    """Public article columns of merged article registers, plus any extra columns."""
    return state.select(
        *ARTICLE_KEY,
        F.coalesce(F.col("name.v"), F.lit("")).alias("name"),
        F.col("unit.v").alias("unit"),
        F.col("list_price.v").alias("list_price"),
        F.col("purchase_price.v").alias("purchase_price"),
        F.col("raw_line.v").alias("raw_line"),
        *extra,
    )


def steps_view(state: DataFrame) -> DataFrame:
    """Public step columns of merged step registers."""
    return state.select(*STEP_KEY, *[F.col(f"row.v.{c}").alias(c) for c in STEP_VALUES])


@dataclass(frozen=True)
class Catalog:
    """Merged catalog state: one register table for articles and steps."""

    state: DataFrame

    # The views filter on merged values, not on the grouping key, so the
    # optimizer cannot push them below the aggregation: both views then read
    # the same shuffle, and the lines are scanned once.
    @property
    def article_state(self) -> DataFrame:
        return self.state.filter(F.col("raw_line").isNotNull())

    @property
    def step_state(self) -> DataFrame:
        return self.state.filter(F.col("row").isNotNull())

    @property
    def articles(self) -> DataFrame:
        return articles_view(self.article_state)

    @property
    def steps(self) -> DataFrame:
        return steps_view(self.step_state)

    def merge(self, other: "Catalog") -> "Catalog":
        """Catalog holding the changes of both, each value ordered by feed position."""
        return Catalog(merge_registers(self.state.unionByName(other.state)))

    def restricted(self, keys: DataFrame) -> "Catalog":
        """Only the articles and steps of the given (supplier_id, article_no) keys."""
        return Catalog(self.state.join(keys, ARTICLE_KEY, "left_semi"))

    def touched_by(self, changes: "Catalog") -> "Catalog":
        """Only the registers whose key the changes have too.

        Keys are compared by hash, which is short and never null; a register
        kept by a chance match is merged with nothing and stays as it is.
        """
        key = F.xxhash64(*REGISTER_KEY)
        changed = changes.state.select(key.alias("changed"))
        return Catalog(self.state.join(changed, key == F.col("changed"), "left_semi"))

    def keys(self) -> DataFrame:
        """Distinct (supplier_id, article_no) keys with an article or a step."""
        return self.state.select(*ARTICLE_KEY).distinct()


@dataclass(frozen=True)
class Changes:
    """Unmerged registers of valid records, one row per record."""

    registers: DataFrame

    def merged(self) -> Catalog:
        return Catalog(merge_registers(self.registers))

    def as_catalog_input(self) -> Catalog:
        """The raw registers in catalog form, for merging with saved state."""
        return Catalog(self.registers)
