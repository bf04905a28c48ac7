"""SimHash groups compared with brute force over all pairs."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from pricebook.llm import simhash_join
from pricebook.llm.simhash_join import fingerprint, near_fingerprints, simhash_groups


def plain_fingerprint(text, size):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    runs = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict, radius: int) -> dict:
    component = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if component[b] < component[a] and (prints[a] ^ prints[b]).bit_count() <= radius:
                    component[a], changed = component[b], True
    return component


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    words = ["".join(draw.choices("abCDé", k=draw.randrange(2, 8))) for _ in range(200)]
    texts = {i: " ".join(draw.choices(words, k=draw.randrange(1, 300))) for i in range(30)}
    for i in range(30, 60):
        copy = texts[i - 30].split(" ")
        copy[draw.randrange(len(copy))] = "other"
        texts[i] = "\n".join(copy)
    return texts | {60: None, 61: "", 62: " \t\x0b ", 63: texts[4].upper(), -7: texts[5], 64: "a\xa0b c", 65: "x " * 70_000}


def test_fingerprints(texts):
    for text in texts.values():
        assert fingerprint((text or "").encode(), 4) == plain_fingerprint(text, 4)


def test_groups(spark, texts):
    rows = [(i, t, "x", 1) for i, t in texts.items()] + [(4, texts[4], "x", 1), (None, texts[5], None, None), (None, "lonely", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string, bucket long").repartition(3)
    prints = {i: plain_fingerprint(t, 4) for i, t in texts.items()}
    component = plain_components(prints, 4)
    found = sorted((r.doc_id is None, r.doc_id or 0, r.fingerprint, r.component_id or 0) for r in simhash_groups(docs, words=4).collect())
    expected = [(False, i, f"{prints[i]:016x}", component[i]) for i in [*texts, 4]]
    expected += [(True, 0, f"{prints[5]:016x}", component[5]), (True, 0, f"{plain_fingerprint('lonely', 4):016x}", 0)]
    assert found == sorted(expected)
    assert component[30] == 0 or len(set(component.values())) < len(component)


@pytest.mark.parametrize("most, radius", [(8_000_000, 4), (3000, 4), (3000, 2), (8_000_000, 0)])
def test_near_fingerprints_in_a_crowd(spark, most, radius, monkeypatch):
    """A crowd around one value, chains at exactly the radius and beyond it, and far values."""
    monkeypatch.setattr(simhash_join, "MOST_VARIANTS", most)
    draw = random.Random(radius)
    around = lambda value, n: value ^ sum(1 << bit for bit in draw.sample(range(64), n))
    centre, chain = draw.getrandbits(64), [draw.getrandbits(64)]
    for n in (4, 4, 5, 2, 3, 4, 1) * 3:
        chain.append(around(chain[-1], n))
    values = list({*chain, *(around(centre, draw.randrange(7)) for _ in range(60)), *(draw.getrandbits(64) for _ in range(40)), 0, 2**64 - 1})
    prints = dict(enumerate(values))
    signed = [(i, int(np.uint64(v).view(np.int64))) for i, v in prints.items()]
    classes = spark.createDataFrame(signed, "class_id long, fingerprint long")
    parent = dict(zip(prints, prints))
    root = lambda i: i if parent[i] == i else root(parent[i])
    for a, b in near_fingerprints(classes, radius).collect():
        assert root(a) == root(b) or parent.update({max(root(a), root(b)): min(root(a), root(b))}) is None
    assert {i: root(i) for i in prints} == plain_components(prints, radius)


def test_odd_radius_and_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash_groups(empty).collect() == []
    with pytest.raises(ValueError):
        simhash_groups(empty, radius=3)
