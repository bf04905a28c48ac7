"""Removal of long word sequences that occur earlier, found by difference-cover anchors.

Anchors are runs of ANCHOR words that start at positions whose remainder
modulo PERIOD lies in COVER. COVER is a difference cover: whatever the two
offsets of a repeated passage, some place among PERIOD consecutive ones is a
cover position in both documents. A passage of WINDOW = PERIOD + ANCHOR - 1
words or more therefore shares an anchor with its earlier occurrence, though
less than a third of all positions are hashed.

Anchors that occur more than once mark where a passage may repeat. They are
extended to the full windows around them; these windows are compared over the
corpus, and all but the first occurrence of each are removed. Whole texts that
occurred before are found along the way, by one more hash per document.

The texts are shuffled once, compressed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebook.llm.occurrences import (
    SCHEMA,
    batch_rows,
    covered,
    later_occurrences,
    places_by_document,
    text_slices,
)
from pricebook.llm.text_hashes import mixed, prefix_sums, run_hashes, stretch_hashes, word_spans

PERIOD = 13
COVER = (0, 1, 3, 9)
ANCHOR = 8
WINDOW = PERIOD + ANCHOR - 1
IN_COVER = np.isin(np.arange(PERIOD), COVER)


# Stands for the whole text in place of a word number.
WHOLE = -1
NO_ROWS = (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))


def compressed(texts: DataFrame) -> DataFrame:
    """(doc_id, text) with every text compressed on its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            for part in text_slices(batch, 1):
                texts = pa.array([compress(text.as_buffer()) for text in part.column(1)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), texts], names=["doc_id", "text"])

    return texts.mapInArrow(run, "doc_id long, text binary")


def anchor_rows(texts: DataFrame) -> DataFrame:
    """Occurrences of all anchors and whole texts, place being twice the word number, plus 1 if the batch holds it again."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1):
                found = []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                    words = hashed_words(np.frombuffer(text.as_buffer(), np.uint8))
                    codes = run_hashes(words, ANCHOR)
                    at = np.flatnonzero(IN_COVER[np.arange(len(codes)) % PERIOD])
                    whole = mixed(np.cumsum(mixed(words + np.arange(len(words), dtype=np.uint64)), dtype=np.uint64)[-1:])
                    found.append((
                        np.concatenate([codes[at], whole]), np.full(len(at) + len(whole), doc_id), np.append(at, np.full(len(whole), WHOLE))
                    ))
                keys, doc_ids, places = map(np.concatenate, zip(*found))
                rows = batch_rows(keys, doc_ids, 2 * places)
                settled = rows.column("settled").to_numpy(zero_copy_only=False)
                again = np.append(settled[1:], False) | settled
                places = pa.array(rows.column("place").to_numpy() + again)
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), places, rows.column(3)], names=rows.schema.names)

    return texts.mapInArrow(run, SCHEMA)


def hashed_words(data: np.ndarray) -> np.ndarray:
    return stretch_hashes(prefix_sums(data), *word_spans(data))


def repeated_anchors(rows: DataFrame) -> DataFrame:
    """(doc_id, place): word numbers of the anchors that occur more than once, WHOLE for texts that occurred before."""
    in_key = Window.partitionBy("key", "settled").orderBy("doc_id", "place")
    return (
        rows.withColumn("beside", F.coalesce(F.lag("doc_id").over(in_key), F.lead("doc_id").over(in_key)))
        .withColumn("rank", F.rank().over(in_key))
        .where(F.when(F.col("place") < 0, F.expr("settled or rank > 1")).otherwise(F.expr("place % 2 = 1 or beside is not null")))
        .select("doc_id", F.shiftright("place", 1).cast("int").alias("place"))
    )


def window_rows(texts: DataFrame) -> DataFrame:
    """Occurrences of the windows around repeated anchors; ``texts`` has doc_id, compressed text and places.

    A text that occurred before gives one settled row instead.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for part in text_slices(batch.filter(batch.column(2).is_valid()), 1):
                found, copies = [NO_ROWS], []
                for doc_id, text, places in zip(part.column(0).to_pylist(), part.column(1), part.column(2)):
                    anchors = places.values.to_numpy()
                    words = hashed_words(np.frombuffer(unpack(text.as_buffer()), np.uint8))
                    codes = run_hashes(words, WINDOW)
                    if len(codes) and anchors.min() == WHOLE:
                        copies.append(doc_id)
                        continue
                    # An anchor at p extends to the windows that start at p - PERIOD + 1 ... p.
                    near = covered(anchors[anchors >= 0], PERIOD, len(codes) + PERIOD)[PERIOD - 1 :][: len(codes)]
                    at = np.flatnonzero(near)
                    found.append((codes[at], np.full(len(at), doc_id), at))
                yield batch_rows(*map(np.concatenate, zip(*found)))
                keys = mixed(np.array(copies, np.int64).astype(np.uint64)).view(np.int64)
                columns = [keys, np.array(copies, np.int64), np.full(len(copies), WHOLE), np.ones(len(copies), bool)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "doc_id", "place", "settled"])

    return texts.mapInArrow(run, SCHEMA)


def remove_repeated_words(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept): every text without the words that repeat an earlier passage.

    Words are runs of characters other than ASCII white space. A word goes when
    it lies in a window of WINDOW words whose sequence also starts earlier:
    in a document of smaller doc_id, or earlier in the same document. ``kept``
    holds the other words, joined by single blanks, as UTF-8 bytes. Null and
    empty texts have no words. Rows without a doc_id are left out; rows
    repeated whole count as one document and give one row each; other columns
    are ignored.
    """
    texts = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")
    )
    anchors = places_by_document(repeated_anchors(anchor_rows(texts)))
    texts = compressed(texts)
    windows = later_occurrences(window_rows(texts.join(anchors, "doc_id", "left")))
    starts = places_by_document(windows.select("doc_id", F.col("place").cast("int").alias("place")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for part in text_slices(batch, 1):
                rows = []
                for text, places in zip(part.column(1), part.column(2)):
                    words = unpack(text.as_buffer()).split()
                    kept = words
                    if places.is_valid:
                        starts = places.values.to_numpy()
                        starts = np.arange(len(words)) if starts.min() == WHOLE else starts
                        gone = covered(starts, WINDOW, len(words)).tolist()
                        kept = [word for word, out in zip(words, gone) if not out]
                    rows.append((len(words), len(words) - len(kept), b" ".join(kept)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *map(pa.array, zip(*rows))], names=["doc_id", "n_words", "n_removed", "kept"]
                )

    return texts.join(starts, "doc_id", "left").mapInArrow(run, "doc_id long, n_words long, n_removed long, kept binary")
