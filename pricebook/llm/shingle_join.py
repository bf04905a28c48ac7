"""Joining documents whose word n-gram sets have a high Jaccard similarity.

The n-grams have one global order, by hash. It is cut vertically into
fragments, so each document's set falls into pieces that can be compared on
their own:

1. Two similar sets differ in few n-grams, so with more fragments than
   possible differences at least one fragment is equal in both. The fullest
   fragments of every document are hashed, and equal fragments link documents
   into families. A family holds everything a document can be similar to.
   N-grams that many documents share are left out of the fragments, as they
   would link unrelated documents; that only removes differences.
2. Inside a family the order puts rare n-grams first. Similar sets share one
   of their first n-grams, which yields the candidates. Their overlaps are
   counted fragment by fragment and summed per pair, until the sum decides.
   A large family is dealt out in blocks: every two blocks meet in a task of
   their own, so no task holds more than two blocks.

Documents with equal sets are one class from step 1 on, represented by the
smallest doc_id, so large groups of copies are never compared. Pairs never
leave a task; only links to the first set reached there do.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebook.llm.components import connected_components
from pricebook.llm.staging import staged
from pricebook.llm.text_hashes import mixed, run_hashes, word_hashes

UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
TO_LOWER = bytes.maketrans(UPPER, UPPER.lower())
# Sizes of sets are grouped in steps of this ratio; a group shares its number of fragments.
SIZE_STEP = 1.4
# Fragments per possible difference: some spare ones, since a few stay empty.
SPARE = 1.3
# An n-gram is common if one document in so many has it. There are at most so many times the n-grams of an average document.
COMMON_IN = 1000
# Documents whose n-grams are counted together; what only one of them has is not common.
COUNTED_TOGETHER = 1000
# Sets of a family in one block.
BLOCK_SETS = 1000
# Parts in which the overlap of a pair is counted.
COUNTED_PARTS = 8


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``size`` words; a shorter text is one run."""
    words = word_hashes(np.frombuffer(text.translate(TO_LOWER), np.uint8))
    return np.unique(run_hashes(words, min(size, len(words)))) if len(words) else words


def size_group(n: int) -> int:
    """Number of the size group that holds sets of ``n`` n-grams."""
    return int(np.log(n) / np.log(SIZE_STEP) + 1e-9)


def differences(n: int, percent: int) -> int:
    """Most n-grams in which a set of ``n`` and a similar one can differ."""
    return n * (100 - percent) // percent


def fragments(grams: np.ndarray, group: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and sizes of the ``count`` fragments into which the order of hashes is cut."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(grams), dtype=np.uint64)])
    cuts = (np.arange(1, count, dtype=np.float64) / count * 2.0**64).astype(np.uint64)
    edges = np.concatenate([[0], np.searchsorted(grams, cuts), [len(grams)]])
    label = mixed(np.uint64(group << 32) + np.arange(count, dtype=np.uint64))
    return mixed(sums[edges[1:]] - sums[edges[:-1]] + label), np.diff(edges)


def fragment_keys(grams: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of fragments such that any two similar sets have one in common.

    They are taken for each size group in which the smaller set of a similar
    pair may lie. With more filled fragments than possible differences d, the
    d + 1 fullest are enough: at most d of them can differ from those of a
    similar set. A set with fewer filled fragments gives all of them and, to
    meet others of its kind, those of the next kind: first with the common
    n-grams, then the empty ones too.
    """
    n, most = len(grams), differences(len(grams), percent)
    rare = grams
    if len(common):
        rare = grams[common[np.minimum(np.searchsorted(common, grams), len(common) - 1)] != grams]
    found = []
    for group in range(size_group(max(1, -(-n * percent // 100))), size_group(n) + 1):
        largest = int(np.ceil(SIZE_STEP ** (group + 1)))
        count = int(SPARE * differences(largest, percent)) + 1
        for kind, part in enumerate((rare, grams)):
            keys, sizes = fragments(part, 2 * group + kind, count)
            filled = np.flatnonzero(sizes)
            found.append(keys[filled[np.lexsort((keys[filled], -sizes[filled]))[: most + 1]]])
            if len(filled) > most:
                break
        else:
            found.append(keys[sizes == 0])
    return np.concatenate(found)


def common_grams(texts: DataFrame, words: int) -> np.ndarray:
    """Sorted hashes of the n-grams that one document in COMMON_IN has, counted over all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), COUNTED_TOGETHER):
                grams = [shingle_set(text.as_py(), words) for text in batch.column(0).slice(start, COUNTED_TOGETHER)]
                found, counts = np.unique(np.concatenate(grams), return_counts=True)
                several = counts > 1
                yield pa.RecordBatch.from_arrays([pa.array(found[several].view(np.int64)), pa.array(counts[several])], names=["gram", "n"])

    least = max(2, texts.count() // COMMON_IN)
    counts = texts.select("text").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    found = counts.where(F.col("n") >= least).select("gram").toArrow()
    return np.sort(found.column("gram").to_numpy().view(np.uint64))


def fragment_table(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(key, doc_id, n): a row for each fragment with n null, and one for the whole set with its size n."""
    common = docs.sparkSession.sparkContext.broadcast(common_grams(docs, words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                keys, rows, sizes = [], [], []
                part = batch.slice(start, 1000)
                for row, text in enumerate(part.column(1)):
                    grams = shingle_set(text.as_py(), words)
                    whole = mixed(np.array([mixed(grams).sum(dtype=np.uint64) + np.uint64(len(grams))], np.uint64))
                    found = fragment_keys(grams, common.value, percent) if len(grams) else whole[:0]
                    keys += [whole, found]
                    rows.append(np.full(1 + len(found), row))
                    sizes += [[len(grams)], np.full(len(found), -1)]
                n = np.concatenate(sizes)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate(keys).view(np.int64)),
                        part.column(0).take(pa.array(np.concatenate(rows))),
                        pa.array(n, pa.int32(), mask=n < 0),
                    ],
                    names=["key", "doc_id", "n"],
                )

    return docs.mapInArrow(run, "key long, doc_id long, n int")


def similar_within(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each set, the place of the first set reachable by links of ``percent`` Jaccard similarity."""
    grams, ids, df = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(grams), np.int64)
    rank[np.lexsort((grams, df))] = np.arange(len(grams))
    ordered = [np.sort(part) for part in np.split(rank[ids], np.cumsum([len(s) for s in sets])[:-1])]
    cuts = np.linspace(0, len(grams), COUNTED_PARTS + 1).astype(np.int64)[1:-1]
    once = int((df == 1).sum())
    parent = list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def linked(x: np.ndarray, y: np.ndarray) -> bool:
        # 100 * overlap >= percent * union, with union = |x| + |y| - overlap
        needed = -(-percent * (len(x) + len(y)) // (100 + percent))
        edges_x, edges_y = [*np.searchsorted(x, cuts), len(x)], [*np.searchsorted(y, cuts), len(y)]
        overlap = at_x = at_y = 0
        for to_x, to_y in zip(edges_x, edges_y):
            if overlap + min(len(x) - at_x, len(y) - at_y) < needed:
                return False
            if to_x > at_x and to_y > at_y:
                places = np.searchsorted(y[at_y:to_y], x[at_x:to_x])
                overlap += int((y[at_y:to_y][np.minimum(places, to_y - at_y - 1)] == x[at_x:to_x]).sum())
            at_x, at_y = to_x, to_y
        return overlap >= needed

    holders = defaultdict(list)  # first n-grams -> sets already seen with them
    for i in sorted(range(len(sets)), key=lambda i: len(ordered[i])):
        x = ordered[i]
        first = x[: len(x) - -(-percent * len(x) // 100) + 1]
        first = first[first >= once].tolist()  # an n-gram of one set finds nobody
        tried = set()
        for gram in first:
            for j in holders[gram]:
                if j not in tried and 100 * len(ordered[j]) >= percent * len(x):
                    tried.add(j)
                    if root(i) != root(j) and linked(x, ordered[j]):
                        low, high = sorted((root(i), root(j)))
                        parent[high] = low
            holders[gram].append(i)
    return [root(i) for i in range(len(sets))]


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id): one row for each doc_id.

    Documents are linked when ``100 * intersection >= percent * union`` of
    their sets of ``words``-word runs (A-Z lower-cased); component_id is the
    smallest doc_id reachable by links, itself included. A text with fewer
    words is one run; null and empty texts have none and link with nothing.
    Rows without a doc_id are left out, rows repeated whole count once.
    """
    texts = docs.where("doc_id is not null").select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    in_key = Window.partitionBy("key").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    equal = staged(
        fragment_table(texts, words, percent)
        .withColumn("first_id", F.first("doc_id").over(in_key))
        .where("n is not null or first_id <> doc_id")
        .distinct(),
        "equal-fragments",
    )
    classes = equal.where("n is not null").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.when(F.col("n") > 0, F.col("first_id")).otherwise(F.col("doc_id")).alias("class_id")
    ).distinct()
    copies = classes.where("class_id <> doc_id").select("doc_id")
    edges = equal.where("n is null").select("doc_id", "first_id").distinct().join(copies, "doc_id", "left_anti")
    families = connected_components(edges.select(F.col("doc_id").alias("a"), F.col("first_id").alias("b")))

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        ids = table.column("doc_id").to_pylist()
        first = similar_within([shingle_set(text.as_py(), words) for text in table.column("text")], percent)
        linked = [(i, ids[place]) for i, place in zip(ids, first) if ids[place] != i]
        return pa.table({"a": pa.array([a for a, _ in linked], pa.int64()), "b": pa.array([b for _, b in linked], pa.int64())})

    # Families grow with the corpus, so they are merged with the texts at every size, never broadcast.
    members = texts.join(in_blocks(families).hint("merge"), "doc_id").dropDuplicates(["doc_id"])
    own, other = F.pmod(F.xxhash64("doc_id"), F.col("blocks")), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    met = members.withColumn("own", own).withColumn("other", other)
    links = met.groupBy("component", F.least("own", "other"), F.greatest("own", "other")).applyInArrow(run, "a long, b long")
    components = connected_components(links).withColumnsRenamed({"node": "class_id", "component": "component_id"})
    return classes.join(components, "class_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "class_id").alias("component_id")
    )


def in_blocks(families: DataFrame) -> DataFrame:
    """(doc_id, component, blocks): members of families with the number of blocks that theirs is dealt out in."""
    large = families.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("blocks")).where("blocks > 1")
    return families.join(large, "component", "left").select(F.col("node").alias("doc_id"), "component", F.coalesce("blocks", F.lit(1)).cast("long").alias("blocks"))
