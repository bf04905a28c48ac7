"""Benchmark decontamination: passages of documents that (nearly) repeat a benchmark item.

Documents are cut into windows as long as the benchmark items. Each window gets
a 64-bit SimHash of its weighted five-word shingles. The fingerprint is split
into RADIUS + 1 blocks: two fingerprints within RADIUS bits of each other agree
on at least one whole block, so looking up every block finds all fingerprints
within the radius among the items of the window's length. The weighted shingle
similarity of each candidate is then computed exactly and decides.

A shingle weighs less the more items of the whole benchmark have it. Items are
handled in blocks of bounded size, one after the other. A block's shingles and
fingerprints are broadcast, each document is scanned where it lies, and nothing
but matches leaves a task. Windows that share no shingle with any item have
similarity zero and are not fingerprinted.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.llm.staging import staged
from pricebook.llm.text_hashes import mixed, run_hashes, word_hashes

SHINGLE = 5
SIMILARITY = 0.8
# Bits in which a window and an item of the wanted similarity may differ.
RADIUS = 15
# Characters of benchmark text handled, and broadcast, at a time.
BLOCK_CHARS = 4_000_000

PUNCTUATION_TO_BLANK = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
BITS = np.arange(64, dtype=np.uint64)


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words; ASCII punctuation and layout do not count."""
    return (text or "").lower().encode().translate(PUNCTUATION_TO_BLANK).split()


def shingle_codes(word_ids: np.ndarray) -> np.ndarray:
    """One 64-bit code for each run of SHINGLE words."""
    n = len(word_ids) - SHINGLE + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    codes = mixed(word_ids[:n] + np.uint64(1))
    for k in range(1, SHINGLE):
        codes = mixed(codes + word_ids[k : k + n])
    return codes


def content_hashes(words: list[bytes]) -> np.ndarray:
    """A hash of each run of SHINGLE words that is the same in every task and block."""
    return run_hashes(word_hashes(np.frombuffer(b" ".join(words), np.uint8)), SHINGLE).view(np.int64)


def fingerprints(codes: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """SimHash of every window of ``size`` consecutive shingles."""
    votes = np.where((codes[:, None] >> BITS) & np.uint64(1), weights[:, None], -weights[:, None])
    sums = np.vstack([np.zeros(64), np.cumsum(votes, 0)])
    return ((sums[size:] - sums[:-size] > 1e-9).astype(np.uint64) << BITS).sum(1, dtype=np.uint64)


def fingerprint_blocks(prints: np.ndarray) -> np.ndarray:
    """The RADIUS + 1 blocks of bits of each fingerprint, one column each."""
    edges = np.linspace(0, 64, RADIUS + 2).astype(np.uint64)
    widths = np.diff(edges)
    return (prints[:, None] >> edges[:-1]) & ((np.uint64(1) << widths) - np.uint64(1))


class ItemBlock:
    """Shingles and fingerprints of some benchmark items, ready to search documents for them."""

    def __init__(self, items: list[tuple[int, str, dict[int, int]]]):
        """``items``: id, text, and in how many items of the benchmark those of its shingles are that several have."""
        split = [(item_id, words_of(text), shared) for item_id, text, shared in items]
        split = [(item_id, words, shared) for item_id, words, shared in split if len(words) >= SHINGLE]
        self.ids = [item_id for item_id, *_ in split]
        self.vocabulary = {w: i for i, w in enumerate(sorted({w for _, words, _ in split for w in words}), 1)}
        self.codes = [shingle_codes(self.word_ids(words)) for _, words, _ in split]
        counts = {}
        for codes, (_, words, shared) in zip(self.codes, split):
            if shared:
                counts |= {code: shared.get(gram, 1) for code, gram in zip(codes.tolist(), content_hashes(words).tolist())}
        self.sizes = np.array([len(codes) for codes in self.codes], np.int64)
        items_with = defaultdict(set)
        for item, codes in enumerate(self.codes):
            for code in codes.tolist():
                items_with[code].add(item)
        self.items_with = dict(items_with)
        self.known = np.array(sorted(items_with), np.uint64)
        # A shingle of many items (a template's words) tells less than one of a single item.
        self.rarity = np.array([1 / (1 + np.log(counts.get(code, 1))) for code in self.known.tolist()])
        self.marks = np.zeros(1 << 20, bool)
        self.marks[self.known & np.uint64(0xFFFFF)] = True
        self.prints = np.array(
            [fingerprints(codes, self.weights(codes), len(codes))[0] for codes in self.codes], np.uint64
        )
        self.by_block = [defaultdict(list) for _ in range(RADIUS + 1)]
        if len(self.prints):
            for item, blocks in enumerate(fingerprint_blocks(self.prints).tolist()):
                for table, value in zip(self.by_block, blocks):
                    table[int(self.sizes[item]), value].append(item)

    def word_ids(self, words: list[bytes]) -> np.ndarray:
        """Vocabulary numbers; 0 for words of no item."""
        return np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.uint64, len(words))

    def shared_places(self, ids: np.ndarray) -> np.ndarray:
        """Places in a text's word numbers at which a shingle of some item starts."""
        known = ids > 0
        for gap in (1, 2, 1):  # runs of 2, 4, then 5 known words
            known = known[:-gap] & known[gap:]
        places = np.flatnonzero(known)
        if not len(places) or not len(self.known):
            return places[:0]
        codes = mixed(ids[places] + np.uint64(1))
        for k in range(1, SHINGLE):
            codes = mixed(codes + ids[places + k])
        marked = self.marks[codes & np.uint64(0xFFFFF)]
        places, codes = places[marked], codes[marked]
        at = np.minimum(np.searchsorted(self.known, codes), len(self.known) - 1)
        return places[self.known[at] == codes]

    def weights(self, codes: np.ndarray) -> np.ndarray:
        """Weight of each shingle: its rarity among the items, 1 for shingles of no item."""
        at = np.minimum(np.searchsorted(self.known, codes), len(self.known) - 1)
        return np.where(self.known[at] == codes, self.rarity[at], 1.0)

    def similarity(self, window: np.ndarray, item: int) -> float:
        """Weighted Jaccard similarity of two bags of shingles."""
        both, at = np.unique(np.concatenate([window, self.codes[item]]), return_inverse=True)
        here = np.bincount(at[: len(window)], minlength=len(both))
        there = np.bincount(at[len(window) :], minlength=len(both))
        weights = self.weights(both)
        return float((weights * np.minimum(here, there)).sum() / (weights * np.maximum(here, there)).sum())

    def near(self, prints: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
        """(window, item) of all items of ``size`` shingles whose fingerprints lie within the radius."""
        for window, blocks in enumerate(fingerprint_blocks(prints).tolist()):
            found = {item for table, value in zip(self.by_block, blocks) for item in table.get((size, value), ())}
            items = np.array(sorted(found), np.int64)
            if len(items):
                apart = np.bitwise_count(self.prints[items] ^ prints[window])
                yield from ((window, int(item)) for item in items[apart <= RADIUS])

    def matches(self, text: str | None) -> list[tuple[int, int, int, float]]:
        """(item_id, first word, words, similarity) of the best window for each item that the text repeats."""
        ids = self.word_ids(words_of(text))
        hits = self.shared_places(ids)
        if not len(hits):
            return []
        codes = shingle_codes(ids)
        best: dict[int, tuple[float, int, int]] = {}
        touched = defaultdict(list)  # window length -> places of shingles shared with items of that length
        for place in hits.tolist():
            for size in {int(self.sizes[item]) for item in self.items_with[int(codes[place])]}:
                touched[size].append(place)
        for size, places in touched.items():
            for first, last in regions(places, size, len(codes)):
                part = codes[first:last]
                length = min(size, len(part))
                for window, item in self.near(fingerprints(part, self.weights(part), length), size):
                    score = self.similarity(part[window : window + length], item)
                    if score >= SIMILARITY and (item not in best or score > best[item][0]):
                        best[item] = (score, first + window, length + SHINGLE - 1)
        return [(self.ids[item], start, words, score) for item, (score, start, words) in sorted(best.items())]


def regions(places: list[int], size: int, n: int) -> Iterator[tuple[int, int]]:
    """Stretches of shingles that hold every window of ``size`` in which enough of ``places`` lie.

    A window of the wanted similarity shares at least half of its shingles
    with the item, so stretches around fewer shared shingles are left out.
    """
    least = max(1, size // 2)
    start = 0
    for i in range(1, len(places) + 1):
        if i == len(places) or places[i] - places[i - 1] >= size:
            if i - start >= least:
                yield max(0, places[start] - size + 1), min(n, places[i - 1] + size)
            start = i


def with_shared_shingles(items: DataFrame) -> DataFrame:
    """Items (item_id, text) with ``shared``: (gram, n) of their shingles that n > 1 items have, counted over all items."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [np.unique(content_hashes(words_of(text.as_py()))) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(grams, pa.list_(pa.int64()))], names=["item_id", "text", "grams"])

    grams = items.mapInArrow(run, "item_id long, text string, grams array<long>").select("item_id", "text", F.explode("grams").alias("gram"))
    several = grams.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1")
    shared = grams.join(several, "gram").groupBy("item_id", "text").agg(F.collect_list(F.struct("gram", "n")).alias("shared"))
    return items.join(shared, ["item_id", "text"], "left")


def item_blocks(benchmark: DataFrame) -> Iterator[ItemBlock]:
    """The benchmark (item_id, text) in blocks of at most BLOCK_CHARS characters, or of one longer item, built one by one."""
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    block, room = [], BLOCK_CHARS
    for row in staged(with_shared_shingles(items), "benchmark-items").orderBy("item_id", "text").toLocalIterator():
        if block and len(row.text) > room:
            yield ItemBlock(block)
            block, room = [], BLOCK_CHARS
        block.append((row.item_id, row.text, {gram: n for gram, n in row.shared or ()}))
        room -= len(row.text)
    if block:
        yield ItemBlock(block)


def find_benchmark_passages(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, start_word, n_words, similarity): one row for each item that a document repeats.

    Rows name the most similar window. Null and empty texts, and items of
    fewer than five words, match nothing; repeated rows each give their
    matches; other columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, item_id long, start_word long, n_words long, similarity double"
    names = ["doc_id", "item_id", "start_word", "n_words", "similarity"]

    def search(block) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(row, *match) for row, text in enumerate(batch.column(1)) for match in block.value.matches(text.as_py())]
                if found:
                    rows, *columns = zip(*found)
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *map(pa.array, columns)], names=names)

        return docs.select("doc_id", "text").mapInArrow(run, schema)

    found = spark.createDataFrame([], schema)
    for block in item_blocks(benchmark):
        sent = spark.sparkContext.broadcast(block)
        found = found.union(staged(search(sent), "benchmark-passages"))
        sent.destroy()
    return found


def drop_contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that repeat no benchmark item, with all their columns unchanged."""
    at = docs.columns.index("text")

    def clean(docs: DataFrame, block) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not block.value.matches(text.as_py()) for text in batch.column(at)], pa.bool_()))

        return docs.mapInArrow(run, docs.schema)

    for block in item_blocks(benchmark):
        sent = spark.sparkContext.broadcast(block)
        docs = staged(clean(docs, sent), "clean-documents")
        sent.destroy()
    return docs
