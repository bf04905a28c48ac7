"""Deduplication compared with brute force on small made-up texts, odd rows included."""

import random

import pytest

from pricebook.llm.cover_dedup import remove_repeated_words
from pricebook.llm.line_chunks import remove_repeated_chunks, without_repeated_chunks
from pricebook.llm.shingle_join import similar_documents
from pricebook.llm import shingle_join, suffix_dedup

SCHEMA = "doc_id long, text string, key string, place string, n_removed long"


def made_up_texts() -> dict:
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeé", k=draw.randrange(2, 8))) for _ in range(300)]
    text = lambda n: " ".join(draw.choices(words, k=n))
    passage = text(60)
    texts = {i: text(draw.randrange(1, 200)) for i in range(20)}
    texts |= {i: f"{text(7)}\n{passage}\n{text(9)}" for i in range(20, 30)}
    texts |= {30: texts[3], 31: texts[3], 32: None, 33: "", 34: " \n\t ", 35: "la " * 400, 36: "x" * 5000, 37: text(4000)}
    edited = texts[37].split()
    for place in range(0, 4000, 200):
        edited[place] = "other"
    return texts | {38: " ".join(edited), -5: passage}


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "k", "p", 1) for i, t in texts.items()]
    rows += [(4, texts[4], "k", "p", 1), (None, "no id", None, None, None)]  # a repeated row and one without id
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def without_repeats(texts: dict, cut, size: int) -> dict:
    """Number of items and of removed items by document, for runs of ``size`` items."""
    seen, found = set(), {}
    for doc_id in sorted(texts):
        items = cut(texts[doc_id] or "")
        gone = [False] * len(items)
        for i in range(len(items) - size + 1):
            run = tuple(items[i : i + size])
            if run in seen:
                gone[i : i + size] = [True] * size
            seen.add(run)
        found[doc_id] = (len(items), sum(gone), [x for x, out in zip(items, gone) if not out])
    return found


def test_repeated_words(docs, texts):
    expected = without_repeats(texts, lambda t: t.encode().split(), 20)
    rows = remove_repeated_words(docs).collect()
    assert len(rows) == len(texts) + 1
    assert {r.doc_id: (r.n_words, r.n_removed, bytes(r.kept).split()) for r in rows} == expected


@pytest.mark.parametrize("crowd", [20_000, 1])
def test_repeated_bytes(docs, texts, crowd, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "CROWD", crowd)
    expected = without_repeats(texts, lambda t: list(t.encode()), 100)
    rows = suffix_dedup.remove_repeated_bytes(docs).collect()
    assert len(rows) == len(texts) + 1
    assert {r.doc_id: (r.n_bytes, r.n_removed, list(r.kept)) for r in rows} == expected


@pytest.mark.parametrize("size, percent, block", [(3, 90, 1000), (5, 80, 1000), (2, 50, 3)])
def test_similar_documents(docs, texts, size, percent, block, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK_SETS", block)
    sets = {}
    for doc_id, text in texts.items():
        words = (text or "").split()
        sets[doc_id] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, size, percent).collect()}
    assert found == {i: (len(sets[i]), component[i]) for i in sets}


def test_similar_documents_of_a_large_family(spark, monkeypatch):
    """Edited copies of one text, some only linked through others, dealt out in blocks."""
    monkeypatch.setattr(shingle_join, "BLOCK_SETS", 20)
    draw = random.Random(2)
    text = [f"w{draw.randrange(10**6)}" for _ in range(300)]
    texts = {}
    for doc_id in range(150):
        copy = list(texts[draw.randrange(doc_id)].split() if doc_id and doc_id % 3 else text)
        for place in draw.choices(range(300), k=draw.randrange(1, 8)):
            copy[place] = f"x{draw.randrange(10**6)}"
        texts[doc_id] = " ".join(copy)
    sets = {i: {tuple(t.split()[n : n + 3]) for n in range(298)} for i, t in texts.items()}
    component, changed = {i: i for i in sets}, True
    while changed:
        changed = False
        for a in sets:
            for b in range(a):
                low = min(component[a], component[b])
                if component[a] != component[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    component[a], component[b], changed = low, low, True
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    assert {r.doc_id: r.component_id for r in similar_documents(docs, 3, 90).collect()} == component
    assert 1 < len(set(component.values())) < 150


def test_repeated_line_chunks(spark):
    shared = "\n".join(f"shared line {i}" for i in range(30))
    rows = [(1, f"a\n{shared}\nb"), (2, f"c\nd\ne\n{shared}\nf"), (3, None), (4, ""), (5, "alone"), (None, shared)]
    result = {r.doc_id: r for r in remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [result[i].text for i in (1, 3, 4, 5, None)] == [rows[0][1], None, "", "alone", shared]
    assert result[2].n_removed_lines == 30
    assert result[2].text == "c\nd\ne\nf"


@pytest.mark.parametrize("size", [2, 3, 4, 6, 10, 20])
def test_short_repeated_passages(spark, size):
    """Passages of any length go, also where documents share different parts of them."""
    draw = random.Random(size)
    own = lambda n: [f"line {draw.random()}" for _ in range(n)]
    passages = [own(size) for _ in range(40)]
    docs, repeated = {}, {}
    for doc_id in range(160):
        passage = passages[doc_id % 40]
        part = passage if doc_id < 120 else passage[: max(2, size - 3)]
        before, after = own(draw.randrange(5)), own(draw.randrange(5))
        docs[doc_id], repeated[doc_id] = before + part + after, set(part) if doc_id >= 40 else set()
    rows = [(i, "\n".join(lines), "x", 1, {"a": 1}) for i, lines in docs.items()]
    table = spark.createDataFrame(rows, "doc_id long, text string, `cut_lines` string, `n_lines` int, `a.b` map<string,int>")
    result = without_repeated_chunks(table)
    assert result.schema.names == table.schema.names
    gone = {r.doc_id: set(docs[r.doc_id]) - set(r.text.split("\n")) for r in result.collect()}
    assert all(gone[i] <= repeated[i] for i in docs)
    assert sum(map(len, gone.values())) >= 0.95 * sum(map(len, repeated.values()))


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    for job in (remove_repeated_words, suffix_dedup.remove_repeated_bytes, similar_documents, remove_repeated_chunks):
        assert job(empty).collect() == []
