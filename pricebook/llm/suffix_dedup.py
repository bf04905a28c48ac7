"""Removal of byte strings of LENGTH bytes that occur earlier, by refining buckets of text positions.

Positions are equal when the LENGTH bytes from them on are. Buckets of equal
positions are narrowed down in three steps:

1. Each position goes to the bucket of one SEED-byte string inside its LENGTH
   bytes, the one of smallest hash. Neighbouring positions mostly choose the
   same one; such a run, with its whole text's hash, is one row. A run whose
   text occurred before is removed whole.
2. Only runs that share a bucket with runs of other text remain, mostly the
   edges of copied passages. Their texts are gathered by bucket.
3. There, bucket-pointer refinement decides: positions start in buckets of
   their first eight bytes; each round sorts on the pair of bucket numbers at
   the position and at a later offset, which doubles the compared length by
   reusing the numbers found so far. Positions alone in a bucket drop out.

Repeats inside one document are found where the document is read.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebook.llm.occurrences import after_first, text_slices
from pricebook.llm.staging import staged
from pricebook.llm.text_hashes import BYTE_VALUES, mixed, prefix_sums, stretch_hashes

LENGTH = 100
SEED = 32
SEEDS_INSIDE = LENGTH - SEED + 1
# Runs of different text in a bucket from which on its positions are compared in buckets of their own.
CROWD = 20_000
# Bytes of text refined at a time.
REFINED_BYTES = 2_000_000


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def seed_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the SEED bytes from every position on, each doubling reusing the hashes of half the length."""
    values, width = BYTE_VALUES[data], 1
    while width < SEED:
        values = values[:-width] * np.uint64(0xD6E8FEB86659FD93) + values[width:]
        values ^= values >> np.uint64(32)
        width *= 2
    return values


def stretches(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted positions as runs of consecutive ones: first positions and lengths."""
    if not len(starts):
        return starts, starts
    first = np.flatnonzero(np.append(True, np.diff(starts) != 1))
    return starts[first], np.diff(np.append(first, len(starts)))


def inner_repeats(data: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Positions whose LENGTH bytes also start earlier in the same text."""
    starts = np.arange(len(data) - LENGTH + 1)
    codes = stretch_hashes(sums, starts, starts + LENGTH)
    ordered = np.sort(codes)
    if not (ordered[1:] == ordered[:-1]).any():
        return starts[:0]
    order = np.argsort(codes, kind="stable")
    return np.sort(order[1:][codes[order[1:]] == codes[order[:-1]]])


RUNS = "bucket long, text_hash long, doc_id long, start int, size int, settled boolean"


def run_table(texts: DataFrame) -> DataFrame:
    """Runs of positions as rows of RUNS; settled ones are known to repeat earlier text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1):
                rows = [doc_runs(doc_id, text) for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)) if len(text.as_buffer()) >= LENGTH]
                if rows:
                    yield settle(*map(np.concatenate, zip(*rows)))

    return texts.mapInArrow(run, RUNS)


def doc_runs(doc_id: int, text: pa.Scalar) -> tuple[np.ndarray, ...]:
    """(bucket, text hash, doc_id, start, size, settled) of a text's runs."""
    data = np.frombuffer(text.as_buffer(), np.uint8)
    sums = prefix_sums(data)
    chosen = sliding_min(seed_hashes(data), SEEDS_INSIDE)
    starts = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
    sizes = np.diff(np.append(starts, len(chosen)))
    inner, inner_sizes = stretches(inner_repeats(data, sums))
    own = mixed(inner.astype(np.uint64) + mixed(np.array([doc_id]).astype(np.uint64)))
    return (
        np.concatenate([chosen[starts], own]),
        np.concatenate([stretch_hashes(sums, starts, starts + sizes + LENGTH - 1), own]),
        np.full(len(starts) + len(inner), doc_id, np.int64),
        np.concatenate([starts, inner]).astype(np.int32),
        np.concatenate([sizes, inner_sizes]).astype(np.int32),
        np.repeat([False, True], [len(starts), len(inner)]),
    )


def settle(bucket, text_hash, doc_id, start, size, settled) -> pa.RecordBatch:
    """Settles runs whose text occurs earlier in the batch and deals them out evenly."""
    text_hash = np.where(settled, bucket, text_hash)
    order = np.lexsort((start, doc_id, text_hash))
    bucket, text_hash, doc_id, start, size, settled = (x[order] for x in (bucket, text_hash, doc_id, start, size, settled))
    again = after_first(text_hash, doc_id, start)
    bucket = np.where(again, mixed(text_hash + doc_id.astype(np.uint64) + start.astype(np.uint64)), bucket)
    columns = (bucket.view(np.int64), text_hash.view(np.int64), doc_id, start, size, settled | again)
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[c.split()[0] for c in RUNS.split(", ")])


def refine(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Bucket numbers of positions by their LENGTH bytes; -1 for positions that equal no other.

    ``data`` joins the texts, and ``starts`` lists the positions that have
    LENGTH bytes of their text left.
    """
    wide = np.zeros(len(data) + 8, np.uint64)
    wide[: len(data)] = data
    codes = wide[: len(data)].copy()
    for k in range(1, 8):
        codes = (codes << np.uint64(8)) | wide[k : k + len(data)]
    numbers = bucket_numbers(codes)
    for length in (8, 16, 32, 64):
        offset = min(length, LENGTH - length)
        later = np.full(len(numbers), -1)
        later[:-offset] = numbers[offset:]
        alive = np.flatnonzero((numbers >= 0) & (later >= 0))
        refined = np.full(len(numbers), -1)
        refined[alive] = bucket_numbers(numbers[alive] * len(numbers) + later[alive])
        numbers = refined
    return numbers[starts]


def bucket_numbers(codes: np.ndarray) -> np.ndarray:
    """Equal numbers for equal codes, -1 for codes found once."""
    if not len(codes):
        return np.zeros(0, np.int64)
    order = np.argsort(codes)
    new = np.append(True, codes[order[1:]] != codes[order[:-1]])
    number = np.cumsum(new) - 1
    alone = np.bincount(number)[number] == 1
    numbers = np.empty(len(codes), np.int64)
    numbers[order] = np.where(alone, -1, number)
    return numbers


def edge_texts(texts: DataFrame) -> DataFrame:
    """(bucket, doc_id, start, text) of the runs to refine; ``texts`` has doc_id, text and runs.

    Runs of crowded buckets are split into single positions, each in a bucket
    of its own bytes. Positions that repeat an earlier one of the same batch
    are settled: they come without text and are dealt out evenly.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.filter(batch.column(2).is_valid()), 1):
                rows, seen = [], {}
                part = part.sort_by("doc_id")
                for doc_id, text, runs in zip(part.column(0).to_pylist(), part.column(1), part.column(2)):
                    whole = text.as_py()
                    for item in sorted(runs.as_py(), key=itemgetter("start")):
                        start, size = item["start"], item["size"]
                        if item["crowded"]:
                            sums = prefix_sums(np.frombuffer(whole[start : start + size + LENGTH - 1], np.uint8))
                            at = np.arange(size)
                            own = stretch_hashes(sums, at, at + LENGTH).view(np.int64).tolist()
                            for k, code in enumerate(own, start):
                                string = whole[k : k + LENGTH]
                                first = seen.setdefault(string, (doc_id, k)) == (doc_id, k)
                                rows.append((code, doc_id, k, string) if first else (doc_id ^ code, doc_id, k, None))
                        else:
                            rows.append((item["bucket"], doc_id, start, whole[start : start + size + LENGTH - 1]))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["bucket", "doc_id", "start", "text"])

    return texts.mapInArrow(run, "bucket long, doc_id long, start long, text binary")


def later_positions(edges: DataFrame) -> DataFrame:
    """(doc_id, start, size) of the positions in edge texts that equal an earlier one of their bucket."""

    names = ["doc_id", "start", "size"]

    def decide(table: pa.Table) -> pa.RecordBatch:
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        doc_ids, starts = table.column("doc_id").to_numpy(), table.column("start").to_numpy()
        new_row = np.append(True, (doc_ids[1:] != doc_ids[:-1]) | (starts[1:] != starts[:-1]))
        table = table.filter(pa.array(new_row))  # a document delivered twice is one
        texts = table.column("text").to_pylist()
        lengths = np.array([len(text) for text in texts])
        first = np.cumsum(lengths) - lengths
        owner = np.repeat(np.arange(len(texts)), lengths - LENGTH + 1)
        inside = np.arange(len(owner)) - np.repeat(np.cumsum(lengths - LENGTH + 1) - (lengths - LENGTH + 1), lengths - LENGTH + 1)
        numbers = refine(np.frombuffer(b"".join(texts), np.uint8), first[owner] + inside)
        order = np.argsort(numbers, kind="stable")  # inside a bucket the order stays by document and position
        repeat = order[1:][(numbers[order[1:]] == numbers[order[:-1]]) & (numbers[order[1:]] >= 0)]
        repeat.sort()
        # Positions in a row of the same text become one span.
        new = np.append(True, (np.diff(repeat) != 1) | (owner[repeat[1:]] != owner[repeat[:-1]]))[: len(repeat)]
        spans = np.flatnonzero(new)
        at = repeat[spans]
        starts = table.column("start").to_numpy()[owner[at]] + inside[at]
        return pa.RecordBatch.from_arrays(
            [
                pa.array(table.column("doc_id").to_numpy()[owner[at]]),
                pa.array(starts.astype(np.int32)),
                pa.array(np.diff(np.append(spans, len(repeat))).astype(np.int32)),
            ],
            names=names,
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            settled = batch.filter(batch.column(3).is_null())
            ones = pa.array(np.ones(len(settled), np.int32))
            yield pa.RecordBatch.from_arrays([settled.column(1), settled.column(2).cast(pa.int32()), ones], names=names)
            for part in text_slices(batch.filter(batch.column(3).is_valid()), 3):
                held.append(part)
                if sum(x.column(3).nbytes for x in held) >= REFINED_BYTES:
                    table = pa.Table.from_batches(held)
                    buckets = table.column("bucket").to_numpy()
                    whole = int(np.searchsorted(buckets, buckets[-1]))  # rows of buckets that are complete
                    if whole:
                        yield decide(table.slice(0, whole))
                        held = table.slice(whole).to_batches()
        if held:
            yield decide(pa.Table.from_batches(held))

    return edges.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, "doc_id long, start int, size int")


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): every text without the bytes that repeat earlier text.

    Texts are taken as UTF-8. A byte goes when it lies in a string of LENGTH
    bytes that also starts earlier: in a document of smaller doc_id, or earlier
    in the same document; matches never cross documents. ``n_spans`` counts the
    removed stretches and ``kept`` joins what is left. Null and empty texts
    have no bytes. Rows without a doc_id are left out; rows repeated whole
    count as one document and give one row each; other columns are ignored.
    """
    texts = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")
    )
    in_bucket = Window.partitionBy("bucket")
    of_text = Window.partitionBy("bucket", "text_hash").orderBy("doc_id", "start")
    runs = staged(
        run_table(texts)
        .repartition("bucket")
        .withColumn("later", F.col("settled") | (F.rank().over(of_text) > 1))
        .withColumn("mixed", F.min("text_hash").over(in_bucket) != F.max("text_hash").over(in_bucket))
        .withColumn("crowded", F.count(F.when(~F.col("later"), 1)).over(in_bucket) > CROWD)
        .where("later or mixed")
        .select("bucket", "doc_id", "start", "size", "later", "crowded"),
        "repeated-runs",
    )
    open_runs = (
        runs.where("not later").groupBy("doc_id").agg(F.collect_list(F.struct("bucket", "start", "size", "crowded")).alias("runs"))
    )
    edges = edge_texts(texts.join(open_runs, "doc_id", "left"))
    spans = (
        runs.where("later")
        .select("doc_id", "start", "size")
        .union(later_positions(edges))
        .groupBy("doc_id")
        .agg(F.collect_list("start").alias("starts"), F.collect_list("size").alias("sizes"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1):
                rows = []
                for text, starts, sizes in zip(*part.columns[1:]):
                    data = np.frombuffer(text.as_buffer(), np.uint8)
                    gone = np.zeros(len(data), bool)
                    if starts.is_valid:
                        edges = np.zeros(len(data) + 1, np.int64)
                        np.add.at(edges, starts.values.to_numpy(), 1)
                        np.add.at(edges, starts.values.to_numpy() + sizes.values.to_numpy() + LENGTH - 1, -1)
                        gone = np.cumsum(edges[:-1]) > 0
                    n_spans = int((gone[1:] & ~gone[:-1]).sum()) + bool(len(gone) and gone[0])
                    rows.append((len(data), int(gone.sum()), n_spans, data[~gone].tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *map(pa.array, zip(*rows))], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
                )

    return texts.join(spans, "doc_id", "left").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
