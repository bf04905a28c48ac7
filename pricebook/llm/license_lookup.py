"""Licence scan: entire texts looked up by a canonical digest.

A text is brought to a canonical form (lower case, no copyright notices, one
spelling for equivalent words, letters and digits only) and its SHA-256 digest
is joined with the digests of known licences. The same is done for every single
line, which finds one-line notices inside longer documents.

Known licences are the files in the ``licences`` folder beside this module, one
text each, named by SPDX identifier (and ``_variant`` for another wording);
``notices.txt`` there lists one-line notices, ``titles.txt`` the titles that
stand above some copies of a text. The set is fixed and has some dozens of
texts, so its digests are broadcast and the documents are never shuffled.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LICENCE_FOLDER = Path(__file__).parent / "licences"

# A line with a copyright notice: the word, then (c), a year or a holder. Wording such as "copyright notice" at the start of a line is none.
COPYRIGHT_NOTICE = (
    r"(?m)^[^\p{L}\n]*(?:(?i:copyright)[ \t:]*(?:(?i:\(c\))|©|[\[<{(]?(?:\d{4}|(?i:yyyy|year)))"
    r"|(?:\([cC]\)|©)[ \t]*(?i:copyright|\d{4})"
    r"|Copyright[ \t]+(?!(?:Holder|Owner|License|Licence|Notice|Law|Act|Statement)s?\b)[\p{Lu}\[<{]\p{Ll}).*$"
)
TERMS_END = "END OF TERMS AND CONDITIONS"

# Spellings that licence texts use for the same word: as written, canonical form.
EQUIVALENT_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "sub licensable": "sublicensable",
    "sub license": "sublicense",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "merchantibility": "merchantability",
    "non infringement": "noninfringement",
    "organisation": "organization",
    "per cent": "percent",
    "whilst": "while",
}


def canonical(text: Column) -> Column:
    """The canonical form: equal for texts that differ only in case, layout, punctuation, spelling or copyright notices."""
    form = F.lower(F.regexp_replace(text, COPYRIGHT_NOTICE, " "))
    form = F.regexp_replace(form, r"\ball\s+rights\s+reserved\b", " ")
    form = F.concat(F.lit(" "), F.regexp_replace(form, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for written, meant in EQUIVALENT_SPELLINGS.items():
        form = F.replace(form, F.lit(f" {written} "), F.lit(f" {meant} "))
    return F.trim(form)


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def known_licences(spark: SparkSession) -> DataFrame:
    """(licence_id, digest) of the licences and notices that come with the library."""
    lists = {name: [line.partition(" ")[::2] for line in (LICENCE_FOLDER / name).read_text("utf-8").splitlines()] for name in ("notices.txt", "titles.txt")}
    texts = list(lists["notices.txt"])
    for path in sorted(LICENCE_FOLDER.glob("*.txt")):
        if path.name in lists:
            continue
        licence_id, text = path.stem.partition("_")[0], path.read_text("utf-8")
        texts.append((licence_id, text))
        texts += [(licence_id, f"{title}\n\n{text}") for of, title in lists["titles.txt"] if of == licence_id]
        if TERMS_END in text:  # many copies leave out the advice on applying the licence
            terms = text.partition(TERMS_END)[0]
            texts += [(licence_id, terms), (licence_id, terms + TERMS_END)]
    table = spark.createDataFrame(texts, "licence_id string, text string")
    return table.select("licence_id", digest(F.col("text")).alias("digest"))


def scan_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, licence_id, notice_ids) for every row of ``docs``.

    ``licence_id`` is the known licence that the whole text equals in canonical
    form, or null; ``notice_ids`` are the sorted licences that single lines
    equal. Null and empty texts match nothing. Rows are looked up on their own:
    repeated rows each give a row, other columns are ignored. ``known`` must be
    a small table (licence_id, digest); of equal digests the smallest licence_id
    counts.
    """
    by_digest = known.groupBy("digest").agg(F.min("licence_id").alias("licence_id"))
    notices = F.create_map(*[F.lit(value) for row in sorted(by_digest.collect()) for value in row])
    # Only lines that name a licence can be a notice; the others are not digested.
    lines = F.filter(F.split("text", "\n"), lambda line: F.lower(line).rlike("licen[cs]e"))
    found = F.transform(lines, lambda line: F.try_element_at(notices, digest(line)))
    return (
        docs.select(
            "doc_id",
            digest(F.col("text")).alias("digest"),
            F.coalesce(F.array_sort(F.array_distinct(F.array_compact(found))), F.array().cast("array<string>")).alias("notice_ids"),
        )
        .join(F.broadcast(by_digest), "digest", "left")
        .select("doc_id", "licence_id", "notice_ids")
    )
