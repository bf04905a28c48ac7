"""Quality rules: which documents hold enough content to train on.

Base rules count words, signs and repetition in the whole text and reject very
short or very repetitive documents. For the others a line labeller
(:mod:`pricebook.llm.line_crf`) marks every line as content or boilerplate;
the share of characters in content lines decides.

Every row is judged on its own, inside the task that reads it: nothing is
shuffled, and a hot source or a group of copies costs no more than other rows.
The labeller is fitted on a bounded sample of labelled documents.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.llm.line_crf import LINE_FEATURES, TRAINING_RUN, LineCrf, fit, line_features

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\r\x0b\x0c"


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a five-word window found twice or more in the text, its first place included."""
    n = len(words)
    if n <= WINDOW:
        return 0
    place = dict(zip(words, range(n)))
    ids = np.array(list(map(place.__getitem__, words)), np.int64)
    codes, range_ = ids, n
    for k in range(1, WINDOW):
        if range_ > 2**62 // n:  # renumber, so that codes stay exact
            codes = np.unique(codes, return_inverse=True)[1].astype(np.int64)
            range_ = len(codes)
        codes = codes[:-1] * n + ids[k:]
        range_ *= n
    ordered = np.sort(codes)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(twice[np.minimum(np.searchsorted(twice, codes), len(twice) - 1)] == codes)
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return int((np.cumsum(edges) > 0).sum())


def judge(text: str | None, model: LineCrf | None) -> tuple:
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, content_share) of a text."""
    text = text or ""
    lines = text.encode().split(b"\n")
    line_words = [line.split() for line in lines]
    words = [word for found in line_words for word in found]
    filled = [line for line, found in zip(lines, line_words) if found]
    repeated = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words)
    share = 1.0 if filled else 0.0
    if model is not None and filled:
        content = model.content_lines([line_features(a, b) for a, b in zip(lines, line_words) if b])
        share = sum(len(line) for line, good in zip(filled, content) if good) / sum(map(len, filled))
    return (
        len(words),
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        len(filled) - len(set(filled)),
        repeated,
        failed,
        not failed and share >= 0.5,
        share,
    )


MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, content_share double"
)


def measure_documents(docs: DataFrame, model: LineCrf | None) -> DataFrame:
    """Measures and verdict of every row: doc_id and the columns of ``MEASURES``.

    A null or empty text has no words and fails. Without a model all lines
    count as content, so only the base rules decide. Repeated rows each give
    a row; other columns are ignored.
    """
    names = ["doc_id", *(part.split()[0] for part in MEASURES.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                rows = [judge(text.as_py(), model) for text in batch.column(1)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows))], names=names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, {MEASURES}")


def keep_documents(docs: DataFrame, model: LineCrf | None) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns unchanged."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([judge(text.as_py(), model)[6] for text in batch.column(at)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def mixed_sequences(good: list[np.ndarray], bad: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sequences of lines with their labels, in which lines of a good and of a bad document follow each other.

    Every document takes part; those of the smaller group do so again and again. Every other sequence begins
    with the bad lines, and every third has good lines on both sides of them.
    """
    found = []
    for i in range(max(len(good), len(bad))):
        parts = [(good[i % len(good)], 1), (bad[i % len(bad)], 0)]
        parts = parts[::-1] if i % 2 else parts
        if i % 3 == 0:
            parts.append((good[(i + 1) % len(good)], 1))
        found.append((np.concatenate([x for x, _ in parts]), np.concatenate([np.full(len(x), y) for x, y in parts])))
    return found


def fit_line_labels(docs: DataFrame, labels: DataFrame, max_documents: int = 1000) -> LineCrf | None:
    """Fit the line labeller on labelled documents (labels: doc_id, quality 0 or 1).

    Takes at most ``max_documents`` labelled documents, picked by a hash of
    their id, and of each at most as many lines as half a training run. Lines
    of good documents count as content, those of bad ones as boilerplate, and
    the labeller learns from sequences that mix both. Returns None when
    either label is missing.
    """
    picked = (
        labels.where("quality in (0, 1) and doc_id is not null")
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(1):
                rows = [(line, line.split()) for line in (text.as_py() or "").encode().split(b"\n")]
                found.append([v for a, b in rows if b for v in line_features(a, b)][: TRAINING_RUN // 2 * LINE_FEATURES])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.list_(pa.float64()))], names=["quality", "features"]
            )

    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("quality", "text")
    rows = [r for r in texts.mapInArrow(run, "quality int, features array<double>").collect() if r.features]
    if len({r.quality for r in rows}) < 2:
        return None
    # The order of collected rows varies; sums over sorted rows do not.
    rows.sort(key=lambda r: (r.quality, r.features))
    good, bad = ([np.array(r.features).reshape(-1, LINE_FEATURES) for r in rows if r.quality == label] for label in (1, 0))
    # Sorted documents differ gradually; a fixed shuffle pairs all kinds with each other.
    for group in (good, bad):
        random.Random(len(group)).shuffle(group)
    return fit(mixed_sequences(good, bad))
