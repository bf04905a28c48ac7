"""Merkle manifests compared with plain hashing of all levels."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from pricebook.llm.merkle_manifest import COLUMNS, merkle_manifest, verify_rows

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, copy_chars long, tree string, digest int"


def plain_leaf(values):
    texts = [None if v is None else str(v).encode() for v in values]
    return sha256(b"".join(b"-" if t is None else b"%d:%s" % (len(t), t) for t in texts)).hexdigest()


def plain_tree(nodes):
    """The root, and for each node the digests beside its way up."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = place - place % 2
            beside[i].append((nodes[run:place], nodes[place + 1 : run + 2]))
        nodes = [sha256("".join(nodes[i : i + 2]).encode()).hexdigest() for i in range(0, len(nodes), 2)]
        at = [place // 2 for place in at]
    return nodes[0], beside


def plain_manifest(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, plain_leaf(row[:5]), plain_leaf((*row[:3], row[5], row[4]))))
    langs = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: plain_tree([leaf[2] for leaf in sorted(groups[lang])]) for lang in langs}
    root, above = plain_tree([trees[lang][0] for lang in langs])
    found = []
    for lang, upper in zip(langs, above):
        subroot, below = trees[lang]
        for (has_id, doc_id, leaf, copy), lower in zip(sorted(groups[lang]), below):
            folded = copy
            for before, after in lower + upper:
                folded = sha256("".join([*before, folded, *after]).encode()).hexdigest()
            proof = sha256("".join("".join(b + a) for b, a in lower + upper).encode()).hexdigest()
            found.append((str(doc_id if has_id else None), leaf, subroot, root, proof, folded, folded == root))
    return sorted(found)


@pytest.mark.parametrize("crowd", [1, 256, 257, 700])
def test_manifest(spark, crowd):
    rows = [(i * 3, "s", "en", i, f"text {i}", i + (i % 7 == 0), "x", 1) for i in range(crowd)]
    rows += [(i, None, lang, None, t, None, None, None) for i, lang, t in [(5, None, ""), (6, None, None), (7, "é", "é"), (8, "z", "x" * 90_000), (None, "z", "no id")]]
    rows += [(9, "s", "de", 1, "twice", 1, None, None)] * 2 + [(9, "s", "de", 2, "same id", 3, None, None)]
    rows += [(100 + i, "s", f"l{i % 13}", 1, "small groups", 1, None, None) for i in range(40)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    manifest = verify_rows(merkle_manifest(docs, received={"n_chars": "copy_chars"}))
    assert manifest.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted((str(r[0]), *r[1:]) for r in manifest.collect()) == plain_manifest(rows)


def test_many_groups_and_no_rows(spark):
    """More groups than a block holds, and an empty table."""
    docs = spark.range(600).select(
        F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.format_string("g%d", "id").alias("lang"), F.lit(1).alias("n_chars"), F.lit("t").alias("text")
    )
    rows = [(i, "s", f"g{i}", 1, "t", 1) for i in range(600)]
    found = verify_rows(merkle_manifest(docs))
    assert sorted((str(r[0]), *r[1:]) for r in found.collect()) == plain_manifest(rows)
    assert merkle_manifest(docs.where("doc_id < 0").select(*COLUMNS)).collect() == []
