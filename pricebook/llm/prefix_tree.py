"""The tree of turns that conversations share from their start.

Conversations that begin with the same turns need those turns computed once.
Every distinct beginning is a node of the tree, and a conversation is a member
of each node on its way. For nodes of one member nothing needs to be compared,
so a count-min sketch of all beginnings comes first: it never counts too little,
hence an estimate of one proves a single member. All longer beginnings of that
conversation are its own as well, and this *tail* is written out where the
conversation is read. Only the beginnings before it are grouped exactly.

Each node is told by the smallest conversation that is its member. From the
depth where a conversation becomes the smallest one, it stands for all deeper
nodes on its way; so sums over the distinct nodes below a node are sums over
member conversations, and are aggregated before they are shuffled. Turns are
handled as digests, texts never leave the task that reads them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebook.llm.staging import staged

KEY_BYTES = 16
# Cells in each of the two rows of the sketch: four for each beginning, up to 8 MB a row. With more
# beginnings than that fewer tails are proven, and more is grouped exactly.
CELLS_EACH = 4
FEWEST_CELLS, MOST_CELLS = 1 << 12, 1 << 23
# Cells that travel in one row when the tasks' sketches are added up.
PIECE = 1 << 12

COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def beginnings(conversations: DataFrame) -> DataFrame:
    """(conv_id, keys, sizes): a digest of each beginning of one turn or more, and the UTF-8 bytes of its last text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = []
            for turns in batch.column(1):
                key, found = b"", []
                for turn in turns.values or ():
                    key = blake2b(key + turn.as_py(), digest_size=KEY_BYTES).digest()
                    found.append(key)
                keys.append(found)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(keys, pa.list_(pa.binary())), batch.column(2)], names=["conv_id", "keys", "sizes"]
            )

    role, text = (lambda turn, c=c: F.coalesce(turn[c], F.lit("")) for c in ("role", "text"))
    turns = F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>"))
    digest = lambda turn: F.unhex(F.md5(F.concat(F.octet_length(role(turn)).cast("string"), F.lit(":"), role(turn), text(turn))))
    size = lambda turn: F.octet_length(text(turn)).cast("long")
    rows = conversations.where("conv_id is not null").select(
        "conv_id", F.transform(turns, digest).alias("turns"), F.transform(turns, size).alias("sizes")
    )
    return rows.mapInArrow(run, "conv_id long, keys array<binary>, sizes array<long>")


def cells_of(keys: pa.Array, cells: int) -> np.ndarray:
    """The cell of each key in both rows of the sketch."""
    halves = np.frombuffer(b"".join(keys.to_pylist()), np.uint64).reshape(-1, 2)
    return (halves % np.uint64(cells)).astype(np.int64) + np.array([0, cells])


def count_min_sketch(rows: DataFrame, cells: int) -> np.ndarray:
    """Counts of all keys in both rows of cells, up to two; tasks' sketches are added up piece by piece."""

    def pieces(counts: np.ndarray, numbers: range | list[int]) -> pa.RecordBatch:
        parts = [(n, part.tobytes()) for n, part in zip(numbers, counts.reshape(-1, PIECE)) if part.any()]
        return pa.RecordBatch.from_arrays(
            [pa.array([n for n, _ in parts], pa.int64()), pa.array([part for _, part in parts], pa.binary())], names=["piece", "counts"]
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * cells, np.uint8)
        for batch in batches:
            found, times = np.unique(cells_of(batch.column(0).flatten(), cells), return_counts=True)
            counts[found] = np.minimum(counts[found] + times, 2)
        yield pieces(counts, range(2 * cells // PIECE))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[number] = np.minimum(sums.get(number, 0) + np.frombuffer(part, np.uint8), 2).astype(np.uint8)
        if sums:
            yield pieces(np.concatenate(list(sums.values())), list(sums))

    schema = "piece long, counts binary"
    whole = rows.select("keys").mapInArrow(count, schema).repartition("piece").mapInArrow(add, schema).toArrow()
    sketch = np.zeros((2 * cells // PIECE, PIECE), np.uint8)
    for number, part in zip(whole.column(0).to_pylist(), whole.column(1).to_pylist()):
        sketch[number] = np.frombuffer(part, np.uint8)
    return sketch.ravel()


def without_tails(rows: DataFrame, cells: int) -> DataFrame:
    """(conv_id, length, keys, rest): keys of the beginnings that other conversations may share.

    ``rest`` has for each depth, from 0 to the one after those keys, the bytes of all texts from there on.
    """
    sketch = rows.sparkSession.sparkContext.broadcast(count_min_sketch(rows, cells))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            single = (sketch.value[cells_of(batch.column(1).flatten(), cells)] == 1).any(axis=1)
            lengths, shared, rests, at = [], [], [], 0
            for keys, sizes in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                own = np.flatnonzero(single[at : at + len(keys)])
                before = int(own[0]) if len(own) else len(keys)
                rest = np.cumsum([0, *sizes[::-1]])[::-1]
                lengths.append(len(keys))
                shared.append(keys[:before])
                rests.append([int(rest[0]), *rest[: before + 1].tolist()])
                at += len(keys)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.array(shared, pa.list_(pa.binary())), pa.array(rests, pa.list_(pa.int64()))],
                names=["conv_id", "length", "keys", "rest"],
            )

    return rows.mapInArrow(run, "conv_id long, length long, keys array<binary>, rest array<long>")


def nodes_on_the_way(heads: DataFrame, *columns: str) -> DataFrame:
    """One row for each conversation and node that is grouped exactly, the root with an empty key included."""
    way = F.concat(F.array(F.lit(b"")), "keys")
    return heads.select("conv_id", "length", "rest", "keys", *columns, F.posexplode(way).alias("depth", "key"))


def digest_of_ends(heads: DataFrame) -> DataFrame:
    """(key, ends_sha256): digest of the comma-joined ids, in ascending order, of the conversations that end at a node.

    Ids are sorted over all partitions and packed into runs there; a node's runs are then digested
    one after the other, so its ids are never held together.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            starts = [i for i, key in enumerate(keys) if not i or key != keys[i - 1]]
            runs = [",".join(map(str, ids[a:b])) for a, b in zip(starts, [*starts[1:], len(ids)])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([keys[i] for i in starts], pa.binary()), pa.array([ids[i] for i in starts], pa.int64()), pa.array(runs, pa.string())],
                names=["key", "first", "run"],
            )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in found], pa.binary()), pa.array([d.hexdigest() for _, d in found], pa.string())],
                names=["key", "ends_sha256"],
            )

        last = None
        for batch in batches:
            done = []
            for key, run in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if last and last[0] == key:
                    last[1].update(b"," + run.encode())
                else:
                    done += [last] if last else []
                    last = (key, sha256(run.encode()))
            yield rows(done)
        if last:
            yield rows([last])

    ends = heads.where(F.size("keys") == F.col("length")).select(F.coalesce(F.try_element_at("keys", F.lit(-1)), F.lit(b"")).alias("key"), "conv_id")
    runs = ends.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").mapInArrow(pack, "key binary, first long, run string")
    return runs.repartition("key").sortWithinPartitions("key", "first").mapInArrow(digest, "key binary, ends_sha256 string")


def with_parent(rows: DataFrame, nodes: DataFrame, root: int | None) -> DataFrame:
    """Adds parent_conv_id to rows with a depth and their parent's key. What hangs on the root needs no join."""
    parents = nodes.select(F.col("key").alias("parent"), F.col("first_conv").alias("parent_conv_id"))
    at_root = F.when(F.col("depth") == 1, F.lit(root)).cast("long")
    return (
        rows.where("depth > 1")
        .join(parents, "parent")
        .unionByName(rows.where("depth < 2").withColumn("parent_conv_id", at_root))
    )


def flag(condition: Column) -> Column:
    return condition.cast("long")


def prefix_tree(conversations: DataFrame, most_cells: int = MOST_CELLS) -> DataFrame:
    """One row for each distinct sequence of first turns of the conversations (conv_id, turns), the empty one included.

    ``turns`` is an array of (role, text) in order. Returned are conv_id, the
    smallest member; depth, the number of turns; parent_conv_id, the smallest
    member of the node one turn up; n_convs, the members; n_children;
    n_leaves, the childless nodes below it or itself; saved_tokens, the UTF-8
    bytes of texts that need not be computed again because members share them,
    here and below; and ends_sha256, the digest of the ids, ascending and joined
    by commas, of the members that end here.

    A null role or text counts as empty, null turns as a conversation without
    any, which is a member of the root alone. Conversations without a conv_id
    are left out; a conv_id must not occur twice. Other columns are not read.
    """
    rows = staged(beginnings(conversations), "beginnings")
    total = rows.agg(F.sum(F.size("keys"))).first()[0] or 0
    cells = min(most_cells, max(FEWEST_CELLS, 1 << (CELLS_EACH * total).bit_length()))
    heads = staged(without_tails(rows, cells), "shared-beginnings")

    nodes = staged(
        nodes_on_the_way(heads)
        .groupBy("key", "depth")
        .agg(
            F.min("conv_id").alias("first_conv"),
            F.count("*").alias("n_convs"),
            F.sum(flag(F.col("depth") == F.col("length"))).alias("n_ends"),
            F.sum(F.get("rest", F.col("depth"))).alias("bytes"),
            F.first(F.when(F.col("depth") > 1, F.get("keys", F.col("depth") - 2))).alias("parent"),
        ),
        "shared-nodes",
    )
    root = nodes.where("depth = 0").select("first_conv").first()

    # From which depth a conversation is the smallest member, and whether it stands for a childless node.
    smallest = nodes.groupBy(F.col("first_conv").alias("conv_id")).agg(
        F.min("depth").alias("since"), F.max(flag(F.col("n_convs") == F.col("n_ends"))).alias("childless")
    )
    has_tail = F.size("keys") < F.col("length")
    standing = (
        heads.join(smallest, "conv_id", "left")
        .where(has_tail | F.col("since").isNotNull())
        .withColumn("since", F.coalesce("since", F.size("keys") + 1))
        .withColumn("leaf", F.greatest(flag(has_tail), F.coalesce("childless", F.lit(0))))
    )
    below = (
        nodes_on_the_way(standing, "since", "leaf")
        .groupBy("key")
        .agg(
            F.sum("leaf").alias("n_leaves"),
            F.sum(flag((F.col("depth") < F.col("length")) & (F.col("since") <= F.col("depth") + 1))).alias("n_children"),
            F.sum(F.get("rest", F.greatest("depth", "since"))).alias("distinct_bytes"),
        )
    )
    nothing = F.sha2(F.lit(b""), 256)
    grouped = (
        with_parent(nodes, nodes, root and root[0])
        .join(below, "key")
        .join(digest_of_ends(heads), "key", "left")
        .withColumn("conv_id", F.col("first_conv"))
        .withColumn("saved_tokens", F.col("bytes") - F.col("distinct_bytes"))
        .withColumn("ends_sha256", F.coalesce("ends_sha256", nothing))
    )
    tails = heads.where(has_tail).select(
        "conv_id", "length", (F.size("keys") + 1).alias("depth"), F.try_element_at("keys", F.lit(-1)).alias("parent")
    )
    last = F.col("depth") == F.col("length")
    single = (
        with_parent(tails, nodes, root and root[0])
        .select("conv_id", "length", "parent_conv_id", F.col("depth").alias("top"), F.explode(F.sequence(F.col("depth").cast("long"), "length")).alias("depth"))
        .withColumn("parent_conv_id", F.when(F.col("depth") == F.col("top"), F.col("parent_conv_id")).otherwise(F.col("conv_id")))
        .withColumns({"n_convs": F.lit(1), "n_children": flag(~last), "n_leaves": F.lit(1), "saved_tokens": F.lit(0)})
        .withColumn("ends_sha256", F.when(last, F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(nothing))
    )
    whole = [F.col(c).cast("string" if c == "ends_sha256" else "long").alias(c) for c in COLUMNS]
    return grouped.select(whole).union(single.select(whole))
