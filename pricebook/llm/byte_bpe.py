"""Byte-level BPE encoding and decoding with a public vocabulary.

A text is cut by the vocabulary's split pattern; each piece is encoded on its
own. Inside a piece the adjacent pair of lowest rank is merged again and again,
the leftmost one on ties. A segment tree over the piece's byte positions holds
the leftmost minimum pair rank, so a merge costs a few logarithmic point
updates and a piece of many thousand bytes (a long run of letters or blanks)
takes n log n steps.

The vocabulary comes as a rank file: one base64 token and its rank a line.
Executors receive the ranks as a broadcast; the file is fixed and small, and
it does not grow with the data.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import sys
import unicodedata
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The vocabulary's split pattern: contractions, then words, numbers and signs with one blank before, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Code points with the Unicode property White_Space.
WHITE_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"

# Encoded pieces a worker remembers; later ones are encoded each time. Only speed depends on it.
REMEMBERED_PIECES = 500_000


def rank_file(folder: str | None = None) -> str:
    """Path of the 50k rank file in a tokenizer folder (default: TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece: merge the leftmost lowest-ranked pair until none is left."""
    whole = ranks.get(piece)
    if whole is not None:
        return [whole]
    n = len(piece)
    rank_of = ranks.get
    no_rank = len(ranks)
    none = no_rank * n
    leaves = 1 << (n - 1).bit_length()
    # Leaf i holds rank * n + i of the pair that starts at byte i: the minimum is the leftmost best pair.
    tree = [none] * (2 * leaves)
    tree[leaves : leaves + n - 1] = [rank_of(piece[i : i + 2], no_rank) * n + i for i in range(n - 1)]
    for node in range(leaves - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right
    ends = list(range(1, n + 2))  # end of the part that starts at byte i
    before = list(range(-1, n))  # start of the part left of the one at byte i
    while tree[1] < none:
        i = tree[1] % n
        gone = ends[i]
        end = ends[i] = ends[gone]
        before[end] = i
        tree[leaves + gone] = none
        tree[leaves + i] = rank_of(piece[i : ends[end]], no_rank) * n + i if end < n else none
        first = i
        if i:
            first = before[i]
            tree[leaves + first] = rank_of(piece[first:end], no_rank) * n + first
        # The three changed leaves climb together; their paths soon meet.
        low, middle, high = (leaves + first) >> 1, (leaves + i) >> 1, (leaves + gone) >> 1
        while low:
            left, right = tree[2 * low], tree[2 * low + 1]
            tree[low] = left if left < right else right
            if high != low:
                left, right = tree[2 * high], tree[2 * high + 1]
                tree[high] = left if left < right else right
                if middle != low and middle != high:
                    left, right = tree[2 * middle], tree[2 * middle + 1]
                    tree[middle] = left if left < right else right
            low, middle, high = low >> 1, middle >> 1, high >> 1
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : ends[i]]])
        i = ends[i]
    return ids


def code_points(category: str, last: int) -> str:
    """Ranges of the code points up to ``last`` of one general category (L or N), for a character class."""
    inside = [unicodedata.category(chr(c))[0] == category for c in range(last + 1)] + [False]
    edges = [c for c, now in enumerate(inside) if now != (c > 0 and inside[c - 1])]
    return "".join(f"\\U{a:08x}-\\U{b - 1:08x}" for a, b in zip(edges[::2], edges[1::2]))


def compiled_split_pattern(last: int = sys.maxunicode) -> re.Pattern:
    """The split pattern with its Unicode classes written out, for texts of code points up to ``last``.

    Classes that end at U+FFFF are matched by table look-up, many times faster than the full ones.
    """
    letters, numbers = code_points("L", last), code_points("N", last)
    pattern = SPLIT_PATTERN.replace(r"[^\s\p{L}\p{N}]", f"[^{WHITE_SPACE}{letters}{numbers}]")
    pattern = pattern.replace(r"\p{L}", f"[{letters}]").replace(r"\p{N}", f"[{numbers}]")
    return re.compile(pattern.replace(r"\s", f"[{WHITE_SPACE}]").replace(r"\S", f"[^{WHITE_SPACE}]"))


class EncodedPieces(dict):
    """Packed ids by piece; a missing piece is encoded, and remembered while there is room."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        ids = array("I", merge_piece(piece.encode(), self.ranks)).tobytes()
        if len(self) < REMEMBERED_PIECES:
            self[piece] = ids
        return ids


class ByteBpe:
    """Encoder and decoder over one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split_basic = compiled_split_pattern(0xFFFF).findall
        self.split_any = compiled_split_pattern().findall
        self.known = EncodedPieces(ranks)

    def split(self, text: str) -> list[str]:
        """Pieces of a text; joined, they give the text."""
        basic = len(text.encode("utf-16-le")) == 2 * len(text)
        return self.split_basic(text) if basic else self.split_any(text)

    def encode(self, text: str) -> array:
        """Ids of a text as unsigned 32-bit integers; special tokens are ordinary text."""
        return array("I", b"".join(map(self.known.__getitem__, self.split(text))))

    def decode(self, ids: array) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


def little_endian(ids: array) -> bytes:
    if array("I", [1]).tobytes()[0] != 1:
        ids = array("I", ids)
        ids.byteswap()
    return ids.tobytes()


def encode_texts(
    spark: SparkSession, docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Tokens of every text: (doc_id, ids, decoded), one row per row of ``docs``.

    ``ids`` are the token ids as little-endian unsigned 32-bit integers in one
    binary value, ``decoded`` the bytes they decode to. A null text counts as
    empty and gives two empty values; repeated rows each give a row.
    """
    return spark_map(spark, docs, vocabulary, id_column, text_column, digests=False)


def token_digests(
    spark: SparkSession, docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Encode and decode every text, keeping digests instead of the ids.

    Returns (doc_id, n_tokens, ids_sha256, decoded_sha256); nulls as in
    :func:`encode_texts`.
    """
    return spark_map(spark, docs, vocabulary, id_column, text_column, digests=True)


def spark_map(
    spark: SparkSession, docs: DataFrame, vocabulary: str, id_column: str, text_column: str, digests: bool
) -> DataFrame:
    ranks = spark.sparkContext.broadcast(read_ranks(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(ranks.value)
        for batch in batches:
            for start in range(0, len(batch), 500):  # bounds the output held at a time
                part = batch.slice(start, 500)
                rows = []
                for text in part.column(1):
                    ids = bpe.encode(text.as_py())
                    packed, decoded = little_endian(ids), bpe.decode(ids)
                    if digests:
                        rows.append((len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(decoded).hexdigest()))
                    else:
                        rows.append((packed, decoded))
                columns = [pa.array(c) for c in zip(*rows)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=names)

    id_type = docs.schema[id_column].dataType.simpleString()
    if digests:
        names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
        schema = f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    else:
        names = ["doc_id", "ids", "decoded"]
        schema = f"doc_id {id_type}, ids binary, decoded binary"
    rows = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    return rows.mapInArrow(run, schema)
