"""Removal of passages of several lines that repeat across documents.

Every line is hashed, and so is every pair of neighbouring lines; how often each
pair occurs in the corpus is counted. Boundaries between chunks depend on that
alone, so an inserted or missing line shifts nothing after it, and a passage
shared by two documents falls into the same chunks in both:

* a chunk starts where the pairs from a line on are more frequent than the one
  before, and after the last line of a frequent pair. So a repeated passage is
  cut out at its edges, however short it is;
* inside long passages the rolling hash of the pairs chooses further boundaries.

Chunks of two lines or more are compared over the whole corpus, in two steps.
Hashes alone find the chunks that may repeat; only their texts are then
compared byte by byte. The first occurrence, by doc_id and line, stays.

Everything is built-in DataFrame work. Counts and first occurrences are
aggregated before they are shuffled, and a chunk learns by its own place
whether it is the first, so those of one text never have to meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebook.llm.staging import staged

# Half of all pairs of lines could end a chunk; the first of a row of such pairs does, so chunks have two lines or more.
CANDIDATES_IN = 2


def pair_table(docs: DataFrame) -> DataFrame:
    """(doc_id, place, pair): the hash of every two neighbouring lines, ``place`` being the number of the first."""
    hashes = docs.select("doc_id", F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line)).alias("hashes"))
    pairs = F.transform(F.slice("hashes", F.lit(1), F.size("hashes") - 1), lambda own, i: F.xxhash64(own, F.get("hashes", i + 1)))
    return hashes.select("doc_id", F.posexplode(pairs).alias("place", "pair"))


def starts_chunk(i: Column) -> Column:
    """Whether a passage begins at line ``i`` or ended before it, by the counts of the pairs around."""
    count = lambda place: F.get("counts", place)
    begins = F.coalesce(count(i) > count(i - 1), F.lit(False))
    return begins | F.coalesce(count(i - 1) < count(i - 2), F.lit(False))


def boundaries() -> Column:
    """Line numbers (from 0) at which a new chunk starts, the first line not counted."""
    candidate = lambda i: F.pmod(F.get("pairs", i - 1), F.lit(CANDIDATES_IN)) == 0
    inside = lambda i: candidate(i) & ~F.coalesce(candidate(i - 1), F.lit(False)) & ~starts_chunk(i - 1) & ~starts_chunk(i + 1)
    return F.filter(F.sequence(F.lit(1), F.size("pairs")), lambda i: starts_chunk(i) | ((i > 1) & (i < F.size("pairs")) & inside(i)))


def chunk_table(docs: DataFrame) -> DataFrame:
    """(doc_id, start, size, hash) of the chunks of two lines or more whose lines all lie in repeated pairs.

    A single line left between two boundaries is taken together with the neighbour it is repeated with.
    """
    pairs = staged(pair_table(docs), "line-pairs")
    counts = pairs.groupBy("pair").agg(F.count("*").alias("count")).where("count > 1")
    in_order = F.array_sort(F.collect_list(F.struct("place", "pair", F.coalesce("count", F.lit(1)).alias("count"))))
    rows = pairs.join(counts, "pair", "left").groupBy("doc_id").agg(in_order.alias("rows"), F.max("count").alias("most"))
    cut = rows.where("most > 1").select("doc_id", F.col("rows.pair").alias("pairs"), F.col("rows.count").alias("counts"))
    cut = cut.withColumn("cuts", boundaries())
    spans = F.arrays_zip(
        F.concat(F.array(F.lit(0)), "cuts").alias("start"), F.concat("cuts", F.array(F.size("pairs") + 1)).alias("stop")
    )
    repeated = lambda place: F.coalesce(F.get("counts", place) > 1, F.lit(False))
    single = F.col("stop") - F.col("start") == 1
    back = single & ~repeated(F.col("start"))
    return (
        cut.select("doc_id", "pairs", "counts", F.inline(spans))
        .withColumn("first", F.when(back, F.col("start") - 1).otherwise(F.col("start")))
        .where(repeated(F.col("first")))
        .withColumn("size", F.when(single, 2).otherwise(F.col("stop") - F.col("start")))
        .select("doc_id", F.col("first").alias("start"), "size", F.xxhash64(F.slice("pairs", F.col("first") + 1, F.col("size") - 1)).alias("hash"))
        .distinct()
    )


def repeated_chunks(docs: DataFrame) -> DataFrame:
    """(doc_id, start, size) of every chunk whose text occurs earlier: smaller doc_id, or same document, earlier line.

    Chunks with fewer than two lines that are not blank are left alone.
    """
    chunks = staged(chunk_table(docs), "line-chunks")
    places = chunks.groupBy("doc_id").agg(F.collect_list(F.struct("start", "size", "hash")).alias("chunks"))
    lines = F.slice("lines", F.col("start") + 1, F.col("size"))
    passages = staged(
        docs.join(places, "doc_id")
        .select("doc_id", F.split("text", "\n").alias("lines"), "chunks")
        .select("doc_id", "lines", F.inline("chunks"))
        .where(F.size(F.filter(lines, lambda line: F.trim(line) != "")) > 1)
        .select("doc_id", "start", "size", "hash", F.array_join(lines, "\n").alias("text")),
        "repeated-passages",
    )
    place = ["doc_id", "start", "size"]
    first = passages.groupBy("hash", "text").agg(F.min(F.struct(*place)).alias("first")).select("first.*")
    return passages.select(place).join(first, place, "left_anti")


def cut_documents(docs: DataFrame) -> DataFrame:
    """(doc, n_lines, n_removed_lines): each row of ``docs`` as a struct, repeated passages cut out of its text."""
    removed = (
        repeated_chunks(docs.where("doc_id is not null and text is not null").select("doc_id", "text"))
        .groupBy(F.col("doc_id").alias("cut_doc"))
        .agg(F.array_distinct(F.flatten(F.collect_list(F.sequence("start", F.col("start") + F.col("size") - 1)))).alias("cut_lines"))
    )
    text = F.col("doc.text")
    lines = F.split(text, "\n")
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "cut_lines"), lambda i: F.get(lines, i))
    rows = docs.select(F.struct("*").alias("doc")).join(removed, F.col("doc.doc_id") == F.col("cut_doc"), "left")
    return rows.select(
        F.col("doc").withField("text", F.when(F.col("cut_lines").isNull(), text).otherwise(F.array_join(kept, "\n"))).alias("doc"),
        F.when(text.isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
        F.when(F.col("cut_lines").isNull(), 0).otherwise(F.size("cut_lines")).cast("long").alias("n_removed_lines"),
    )


def without_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; all other columns pass unchanged, whatever their names.

    A null text stays null. Rows without a doc_id are neither compared nor changed. Rows repeated whole count as one
    document and all get its result.
    """
    return cut_documents(docs).select("doc.*")


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """The columns of :func:`without_repeated_chunks`, with n_lines and n_removed_lines added.

    Columns called n_lines or n_removed_lines are replaced. A null text has no lines, an empty text is one empty line.
    """
    names = [c for c in docs.columns if c not in ("n_lines", "n_removed_lines")]
    return cut_documents(docs).select(*[F.col("doc")[c].alias(c) for c in names], "n_lines", "n_removed_lines")
