"""A Merkle manifest of a corpus: one digest for all rows, and a short proof for each.

Every row is a leaf, the SHA-256 of its columns. The leaves of a group (such as
a language), in order, are hashed two by two until one digest is left, and the
digests of all groups likewise. A row with its proof, the digests beside its
way up, gives the root again; a changed row gives another one.

The leaves of a group are cut into aligned *blocks* of 256. A block keeps each
of its levels as one string of 64 hexadecimal digits a node, so parents are
hashes of fixed-width substrings and the neighbours of a node are the
substrings to its left and right. The top digests of the blocks are the leaves
of the next storey, down to one block, so no task holds more than 256 nodes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebook.llm.staging import staged

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
DIGITS = 64
# Nodes that are hashed together, and how many levels a block has above its own nodes.
TOGETHER = 2
LEVELS = 8
WIDTHS = [TOGETHER**level for level in range(LEVELS)]
BLOCK = TOGETHER**LEVELS
# Pieces of the row order, about one a partition and group, up to which they are broadcast.
FEW_PIECES = 100_000


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of column values, each as its length in bytes, a colon and the value, or ``-`` if null."""
    texts = [column.cast("string") for column in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with their place (from 0) in their ``tree``, ordered by ``order`` with nulls first, and the tree's size n.

    The rows are sorted over all partitions, so a tree that holds most of them is spread as well.
    """
    keys = [F.col(c).asc_nulls_first() for c in ("tree", *order)]
    in_order = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    marked = staged(in_order.withColumn("at", F.monotonically_increasing_id()), "ordered-rows")
    piece = F.shiftright("at", 33)
    before = Window.partitionBy("tree").orderBy("piece")
    pieces = (
        marked.groupBy("tree", piece.alias("piece"))
        .agg(F.min("at").alias("first"), F.count("*").alias("rows"))
        .select(
            F.col("tree").alias("piece_tree"),
            "piece",
            (F.sum("rows").over(before) - F.col("rows") - F.col("first")).alias("shift"),
            F.sum("rows").over(Window.partitionBy("tree")).alias("n"),
        )
    )
    pieces = staged(pieces, "order-pieces")
    if pieces.count() <= FEW_PIECES:
        pieces = F.broadcast(pieces)
    same = F.col("tree").eqNullSafe(F.col("piece_tree")) & (piece == F.col("piece"))
    return marked.join(pieces, same).withColumn("place", F.col("at") + F.col("shift")).drop("at", "shift", "piece", "piece_tree")


def nodes_of(level: Column, first: Column, count: Column) -> Column:
    """Digests of ``count`` neighbouring nodes of a level, as one string."""
    return F.substring(level, (first * DIGITS + 1).cast("int"), (count * DIGITS).cast("int"))


def level_above(level: Column) -> Column:
    """The digests of all parents of a level, as one string."""
    last = F.ceil(F.length(level) / (DIGITS * TOGETHER)) - 1
    parents = F.transform(F.sequence(F.lit(0).cast("long"), last), lambda i: F.sha2(nodes_of(level, i * TOGETHER, F.lit(TOGETHER)), 256))
    return F.array_join(parents, "").cast("binary")


def block_table(nodes: DataFrame) -> DataFrame:
    """(tree, n, block, members, levels) from nodes (tree, n, place, digest, ...), which become the members.

    A tree of one block ends at its top; the blocks of a larger one all have the same number of levels.
    """
    others = [c for c in nodes.columns if c not in ("tree", "n")]
    blocks = nodes.groupBy("tree", "n", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("place", *(c for c in others if c != "place")))).alias("members")
    )
    bottom = F.array_join(F.col("members.digest"), "").cast("binary")
    needed = F.filter(F.lit(WIDTHS), lambda width: width < F.col("n"))
    levels = F.aggregate(needed, F.array(bottom), lambda levels, _: F.concat(levels, F.array(level_above(F.element_at(levels, -1)))))
    return blocks.withColumn("levels", levels)


def storeys_of(nodes: DataFrame) -> list[DataFrame]:
    """Block tables from the leaves upwards; in the last one every tree is one block."""
    storeys = []
    while True:
        blocks = staged(block_table(nodes), "merkle-blocks")
        storeys.append(blocks)
        if blocks.where(F.col("n") > BLOCK).isEmpty():
            return storeys
        nodes = blocks.select("tree", F.ceil(F.col("n") / BLOCK).alias("n"), F.col("block").alias("place"), top_digest().alias("digest"))


def top_digest() -> Column:
    return F.element_at("levels", -1).cast("string")


def way_up(place: Column) -> Column:
    """The nodes before and after a member's own on each level of its block below the top."""

    def siblings(level: Column, number: Column) -> Column:
        node = F.floor(F.pmod(place, F.lit(BLOCK)) / F.get(F.lit(WIDTHS), number))
        own = F.pmod(node, F.lit(TOGETHER))
        return F.struct(
            nodes_of(level, node - own, own).cast("string").alias("before"),
            nodes_of(level, node + 1, F.lit(TOGETHER - 1) - own).cast("string").alias("after"),
        )

    return F.transform(F.slice("levels", F.lit(1), F.size("levels") - 1), siblings)


def with_siblings(storeys: list[DataFrame], tops: DataFrame) -> DataFrame:
    """All leaves with their ``siblings`` up to the root; ``tops`` has (tree, siblings, ...) of the trees' tops."""
    above = tops.withColumn("place", F.lit(0).cast("long"))
    for blocks in reversed(storeys):
        above = above.withColumnsRenamed({"tree": "top_tree", "place": "top_place", "siblings": "upper"})
        same = F.col("tree").eqNullSafe(F.col("top_tree")) & (F.col("block") == F.col("top_place"))
        carried = [c for c in above.columns if c not in ("top_tree", "top_place", "upper")]
        above = (
            blocks.join(above, same)
            .select("tree", "levels", "upper", *carried, F.explode("members").alias("member"))
            .select("tree", *carried, "member.*", F.concat(way_up(F.col("member.place")), "upper").alias("siblings"))
            .drop(*(["digest"] if blocks is not storeys[0] else []))
        )
    return above


def folded_root(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf digest gives with its siblings."""
    return F.aggregate(siblings, leaf, lambda node, beside: F.sha2(F.concat(beside["before"], node, beside["after"]), 256))


def merkle_manifest(
    docs: DataFrame,
    columns: Sequence[str] = COLUMNS,
    group: str = "lang",
    order: str = "doc_id",
    received: Mapping[str, str] | None = None,
) -> DataFrame:
    """(``order``, leaf, received_leaf, subroot, root, siblings): one row for each row of ``docs``.

    ``subroot`` is the digest of the row's group, ``siblings`` an array of
    (before, after), the digests beside the row's way to the root. Groups and
    rows are in ascending order, nulls first and texts by their bytes; rows
    with an equal ``order`` value are ordered by their leaves. Repeated rows are
    leaves of their own. Any column may be null. Only the named columns are read.

    To check a copy that came from elsewhere, ``received`` names for each
    column that may differ the one that holds the copy's value; received_leaf
    is the leaf of that copy.
    """
    copy = [F.col(f"`{(received or {}).get(c, c)}`") for c in columns]
    leaves = docs.select(
        F.col(f"`{group}`").cast("string").alias("tree"),
        F.col(f"`{order}`").alias("key"),
        row_digest([F.col(f"`{c}`") for c in columns]).alias("digest"),
        row_digest(copy).alias("received_leaf"),
    )
    storeys = storeys_of(numbered(leaves, ["key", "digest"]))
    subroots = storeys[-1].select(F.lit(None).cast("string").alias("tree"), F.col("tree").alias("group"), top_digest().alias("digest"))
    upper = storeys_of(numbered(subroots, ["group"]))
    none = F.array().cast("array<struct<before:string,after:string>>")
    tops = with_siblings(upper, upper[-1].select("tree", top_digest().alias("root"), none.alias("siblings")))
    tops = tops.select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", "siblings")
    return with_siblings(storeys, tops).select(
        F.col("key").alias(order), F.col("digest").alias("leaf"), "received_leaf", "subroot", "root", "siblings"
    )


def verify_rows(manifest: DataFrame) -> DataFrame:
    """Replaces the siblings of a manifest by their digest, and says which received rows give the root again."""
    beside = F.array_join(F.transform("siblings", lambda s: F.concat(s["before"], s["after"])), "")
    folded = manifest.withColumn("proof_sha256", F.sha2(beside, 256)).withColumn(
        "folded_root", folded_root(F.col("received_leaf"), F.col("siblings"))
    )
    return folded.drop("siblings", "received_leaf").withColumn("verified", F.col("folded_root") == F.col("root"))
