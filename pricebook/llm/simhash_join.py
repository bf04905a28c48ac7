"""Near duplicates by SimHash: documents whose 64-bit fingerprints differ in few bits.

Two fingerprints within an even number of bits r of each other have a value in
common that lies within r / 2 bits of both. So every fingerprint stands for its
*variants*, all values within half the radius, and equal variants link. Whoever
shares a variant lies within r bits of each other, hence one link to the
smallest member of such a group keeps everything together; no group is paired up.

A 64-bit fingerprint has 2,081 variants within two bits. They are dealt out by
their leading bits: a fingerprint is sent once to each *bucket* that holds some
of its variants, and the receiving task writes out the variants that begin with
the bucket's bits. Buckets that would hold too many variants, as those around a
large group of near copies do, are split by further bits until none does.
Texts never leave the task that reads them, and equal fingerprints count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pricebook.llm.components import connected_components
from pricebook.llm.staging import staged
from pricebook.llm.text_hashes import UNIT

BITS = 64
SEED = 42
# Variants a bucket may hold, about 16 bytes each in the task that compares them, and what the first cut aims at.
MOST_VARIANTS = 8_000_000
AIM_VARIANTS = 1_000_000
# Leading bits added when a bucket is split.
SPLIT_BITS = 8
# Shingles whose bits are counted at a time.
COUNTED_AT_ONCE = 1 << 16


def fingerprint(text: bytes, words: int) -> int:
    """SimHash of a text's runs of ``words`` words, A-Z lower-cased: a bit is set if over half the run hashes have it."""
    found = text.lower().split()
    if not found:
        return 0
    joined, size = b" ".join(found), min(words, len(found))
    starts = [0, *accumulate(len(word) + 1 for word in found)]
    runs = (joined[start : end - 1] for start, end in zip(starts, starts[size:]))
    hashes = np.fromiter((xxh64_intdigest(run, SEED) for run in runs), np.uint64, len(found) - size + 1)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), COUNTED_AT_ONCE):
        some = hashes[at : at + COUNTED_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_table(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, fingerprint): one row for each row of ``docs``; the 64 bits are held in a long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), words) for text in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    texts = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    return texts.mapInArrow(run, "doc_id long, fingerprint long")


def flips(bits: int, most: int) -> list[int]:
    """All values of ``bits`` bits with at most ``most`` of them set, those with fewer first."""
    return [sum(1 << bit for bit in chosen) for n in range(most + 1) for chosen in combinations(range(bits), n)]


def flips_left(depth: int, half: int) -> Column:
    """Bits of a fingerprint that may still be flipped after the ``depth`` leading ones of the bucket."""
    return F.lit(half) - F.bit_count(F.shiftrightunsigned("fingerprint", BITS - depth).bitwiseXOR(F.col("bucket")))


def send_to_buckets(rows: DataFrame, depth: int, more: int, half: int) -> DataFrame:
    """Replaces buckets of ``depth`` leading bits by those of ``more`` further bits that hold variants of the fingerprint."""
    next_bits = F.shiftrightunsigned("fingerprint", BITS - depth - more).bitwiseAND(F.lit((1 << more) - 1))
    return (
        rows.withColumn("left", flips_left(depth, half) if depth else F.lit(half))
        .withColumn("flip", F.explode(F.lit(flips(more, half)).cast("array<bigint>")))
        .where(F.bit_count("flip") <= F.col("left"))
        .select(F.shiftleft("bucket", more).bitwiseOR(next_bits.bitwiseXOR(F.col("flip"))).alias("bucket"), "fingerprint", "class_id")
    )


def lowest_linked(members: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` items the first item linked to it by groups; ``members`` lists them group by group."""
    lengths = np.diff(np.append(starts, len(members)))
    label = np.arange(size)
    while True:
        lower = label.copy()
        np.minimum.at(lower, members, np.repeat(np.minimum.reduceat(label[members], starts), lengths))
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def bucket_links(fingerprints: np.ndarray, buckets: np.ndarray, depth: int, half: int) -> np.ndarray:
    """For each fingerprint of one bucket the place of the first one linked to it there."""
    free = BITS - depth
    top = fingerprints >> np.uint64(free) if free < BITS else np.zeros_like(fingerprints)
    left = half - np.bitwise_count(top ^ buckets).astype(np.int64)
    low = fingerprints & np.uint64((1 << free) - 1)
    parts, owners = [], []
    for n in range(half + 1):
        rows, masks = np.flatnonzero(left == n), np.array(flips(free, n), np.uint64)
        parts.append((low[rows, None] ^ masks).ravel())
        owners.append(np.repeat(rows, len(masks)))
    variants, owners = np.concatenate(parts), np.concatenate(owners)
    ordered = np.sort(variants)
    shared = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(shared):
        return np.arange(len(fingerprints))
    # Most variants have one owner: a bit table of the shared ones keeps nearly all others out of the slower sort.
    cell = lambda values: (values * UNIT) >> np.uint64(BITS - 22)
    table = np.zeros(1 << 22, bool)
    table[cell(shared)] = True
    hits = np.flatnonzero(table[cell(variants)])
    hits = hits[np.argsort(variants[hits], kind="stable")]
    starts = np.flatnonzero(np.append(True, variants[hits][1:] != variants[hits][:-1]))
    firsts = np.repeat(hits[starts], np.diff(np.append(starts, len(hits))))
    near = np.bitwise_count(fingerprints[owners[hits]] ^ fingerprints[owners[firsts]]) <= 2 * half
    if not near.all():
        raise AssertionError("fingerprints that share a variant differ in more bits than the radius")
    return lowest_linked(owners[hits], starts, len(fingerprints))


def links_in_buckets(rows: DataFrame, depth: int, half: int) -> DataFrame:
    """(a, b): links between classes whose variants meet in a bucket, to the first class of those linked there."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("class_id")
        fingerprints, buckets = (table.column(c).to_numpy().view(np.uint64) for c in ("fingerprint", "bucket"))
        ids = table.column("class_id").to_numpy()
        first = bucket_links(fingerprints, buckets, depth, half)
        later = first != np.arange(len(first))
        return pa.table({"a": ids[later], "b": ids[first[later]]})

    return rows.groupBy("bucket").applyInArrow(run, "a long, b long")


def near_fingerprints(classes: DataFrame, radius: int) -> DataFrame:
    """(a, b): links that connect all classes (class_id, fingerprint) within ``radius`` bits of each other."""
    half = radius // 2
    wanted = classes.count() * len(flips(BITS, half)) / AIM_VARIANTS
    depth = min(BITS - SPLIT_BITS, max(1, int(np.ceil(np.log2(max(wanted, 1))))))
    rows = send_to_buckets(classes.withColumn("bucket", F.lit(0).cast("long")), 0, depth, half)
    links = []
    while True:
        rows = staged(rows, "fingerprint-buckets")
        counts = F.lit([len(flips(BITS - depth, n)) for n in range(half + 1)])
        load = rows.groupBy("bucket").agg(F.sum(F.get(counts, flips_left(depth, half).cast("int"))).alias("variants"))
        crowded = load.where(F.col("variants") > MOST_VARIANTS).select("bucket")
        if depth == BITS or crowded.isEmpty():
            links.append(links_in_buckets(rows, depth, half))
            return staged(_union(links), "near-fingerprints")
        links.append(links_in_buckets(rows.join(crowded, "bucket", "left_anti"), depth, half))
        more = min(SPLIT_BITS, BITS - depth)
        rows = send_to_buckets(rows.join(crowded, "bucket", "left_semi"), depth, more, half)
        depth += more


def _union(tables: list[DataFrame]) -> DataFrame:
    whole = tables[0]
    for table in tables[1:]:
        whole = whole.union(table)
    return whole


def simhash_groups(docs: DataFrame, words: int = 5, radius: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id): one row for each row of ``docs``, of which doc_id and text are read.

    Documents are linked when their fingerprints differ in ``radius`` bits or
    fewer; component_id is the smallest doc_id reachable by links, itself
    included. A text of fewer words is one run; null, empty and blank texts
    have the fingerprint zero and are linked like any other. Rows without a
    doc_id belong to the group of documents with an equal fingerprint, or to
    none. The fingerprint is given as 16 hexadecimal digits.
    """
    if radius < 0 or radius % 2:
        raise ValueError("the radius must be an even number of bits")
    marked = staged(fingerprint_table(docs, words), "fingerprints")
    classes = marked.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("class_id"))
    components = connected_components(near_fingerprints(classes, radius))
    groups = classes.join(components, F.col("class_id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "class_id").alias("component_id")
    )
    return marked.join(groups, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
