"""Finding repeated and first occurrences of hashed strings across documents.

Tasks emit rows (key, doc_id, place): an occurrence of the string with hash
``key``. Before they are shuffled, rows of one batch with equal keys are told
apart: the earliest stays as the batch's candidate, the others are settled and
are dealt out evenly. A string found in a third of all documents so reaches
the task of its key as one row per batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebook.llm.text_hashes import mixed

# Bytes of text whose occurrences are held in a task at a time.
BATCH_BYTES = 8_000_000

SCHEMA = "key long, doc_id long, place long, settled boolean"


def text_slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into parts of about BATCH_BYTES of text, or of one longer text."""
    start = size = 0
    for row, text in enumerate(batch.column(column)):
        size += len(text.as_buffer())
        if size >= BATCH_BYTES:
            yield batch.slice(start, row + 1 - start)
            start, size = row + 1, 0
    if start < len(batch):
        yield batch.slice(start)


def after_first(keys: np.ndarray, doc_ids: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Of rows sorted by key, document and place: which have another, earlier place of their key."""
    first = np.maximum.accumulate(np.where(np.append(True, keys[1:] != keys[:-1]), np.arange(len(keys)), 0)) if len(keys) else []
    return (doc_ids != doc_ids[first]) | (places != places[first]) if len(keys) else np.zeros(0, bool)


def batch_rows(keys: np.ndarray, doc_ids: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    """Occurrences of one batch as rows of SCHEMA; settled ones have an equal, earlier one in the batch."""
    order = np.lexsort((places, doc_ids, keys))
    keys, doc_ids, places = keys[order], doc_ids[order], places[order]
    settled = after_first(keys, doc_ids, places)
    spread = mixed(doc_ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + places.astype(np.uint64))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.where(settled, spread, keys).view(np.int64)), pa.array(doc_ids), pa.array(places), pa.array(settled)],
        names=["key", "doc_id", "place", "settled"],
    )


def later_occurrences(rows: DataFrame) -> DataFrame:
    """(doc_id, place) of every occurrence with an earlier one: smaller doc_id, or same document, smaller place."""
    in_key = Window.partitionBy("key", "settled").orderBy("doc_id", "place")
    return rows.withColumn("rank", F.rank().over(in_key)).where("settled or rank > 1").select("doc_id", "place")


def places_by_document(rows: DataFrame) -> DataFrame:
    """(doc_id, places): all places of a document in one array."""
    return rows.groupBy("doc_id").agg(F.collect_list("place").alias("places"))


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in a stretch of ``size`` from one of the starts."""
    edges = np.zeros(n + size + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.minimum(starts + size, n + size), -1)
    return np.cumsum(edges[:n]) > 0
