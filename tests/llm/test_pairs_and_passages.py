"""Similar documents and repeated passages against brute force, on small made-up texts."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from incidentlens.llm.repeats import repeat_report, without_repeats
from incidentlens.llm.similarity import similar_documents, without_near_copies
from incidentlens.llm.suffixes import suffix_order

SCHEMA = "doc_id long, text string, size string, key int"  # the last two clash with names used inside


def made_up_texts() -> list[tuple]:
    """Random words, near copies, shared passages, repeated texts, and odd rows."""
    random = np.random.default_rng(1)
    words = [f"w{n}é" for n in range(300)]
    text = lambda n: " ".join(random.choice(words, n))
    base, passage = text(120), text(40)
    near = [" ".join(w if random.random() > rate else "changed" for w in base.split()) for rate in (0.005, 0.01, 0.02, 0.04, 0.08)]
    texts = [base, *near, base, text(90) + " " + passage + " " + text(60), passage + " " + text(80), "a b c", "A b C", "", None, " \n", text(2000), base + " " + base]
    return [(n, t, "x", None) for n, t in enumerate(texts)]


def test_similar_documents(spark):
    rows = made_up_texts()
    found = {r["doc_id"]: r for r in similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    sets, root = {}, {}
    for doc, text, *_ in rows:
        words = (text or "").lower().encode().split()
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        root[doc] = doc
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]) and root[b] < root[a]:
                    root[a], changed = root[b], True
    assert {d: (r["n_shingles"], r["component_id"]) for d, r in found.items()} == {d: (len(sets[d]), root[d]) for d in sets}
    assert sum(r["component_id"] == 0 for r in found.values()) >= 4
    kept = without_near_copies(spark.createDataFrame(rows + rows[:3], SCHEMA))
    assert kept.columns == ["doc_id", "text", "size", "key"]
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(root.values()))


def test_links_of_a_large_group_grow_with_its_size(spark, monkeypatch):
    from incidentlens.llm import similarity
    monkeypatch.setattr(similarity, "BLOCK_SETS", 20)
    words = [f"w{n}" for n in range(200)]
    for n in (100, 200):  # near copies, cut into 5 and 10 blocks
        docs = spark.createDataFrame([(d, " ".join([*words, f"own{d}"])) for d in range(n)] + [(n, "another text")], "doc_id long, text string")
        members = similarity.set_members(docs).cache()
        assert similarity.set_links(docs, members).count() == n - 1
        assert {(r["doc_id"], r["component_id"]) for r in similar_documents(docs).collect()} == {*((d, 0) for d in range(n)), (n, n)}


def test_links_to_many_leaders_are_reduced_before_they_are_followed(spark, monkeypatch):
    from incidentlens.llm import components
    written = []
    monkeypatch.setattr(components, "stored", lambda df, purpose: written.append((purpose, df.cache().count())) or df)
    links = spark.range(100, 600).selectExpr("id as a", "explode(sequence(0, 49)) as b").union(spark.createDataFrame([(900, 901)], "a long, b long"))
    found = {r["node"]: r["component"] for r in components.connected(links).collect()}
    assert found == {**{n: 0 for n in [*range(50), *range(100, 600)]}, 900: 900, 901: 900}
    assert dict(written[:1]) == {"links": 550}


def test_repeated_passages(spark):
    rows = made_up_texts()
    found = {r["doc_id"]: r for r in repeat_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    seen, left = set(), {}
    for doc, text, *_ in rows:
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for at in range(len(raw) - 99):
            if raw[at : at + 100] in seen:
                gone[at : at + 100] = True
            seen.add(raw[at : at + 100])
        left[doc] = np.frombuffer(raw, np.uint8)[~gone].tobytes()
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        assert tuple(found[doc])[1:] == (len(raw), int(gone.sum()), spans, hashlib.sha256(left[doc]).hexdigest())
    kept = {r["doc_id"]: r["text"] for r in without_repeats(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {d: (t or "") for d, t in kept.items()} == {d: t.decode("utf-8", "ignore") for d, t in left.items() if t or not rows[d][1]}


def test_missing_and_repeated_ids_lose_no_text(spark):
    random = np.random.default_rng(3)
    texts = [" ".join(f"w{n}" for n in random.integers(0, 5000, 60)) for _ in range(5)]
    rows = [(1, texts[0]), (1, texts[1]), (None, texts[2]), (None, texts[3]), (None, texts[0]), (2, texts[4]), (2, texts[4]), (None, None), (None, None)]
    docs = spark.createDataFrame([(d, t, "x", None) for d, t in rows], SCHEMA)
    whole = sorted([(1, texts[0]), (1, texts[1]), (None, texts[2]), (None, texts[3]), (2, texts[4]), (None, None), (None, None)], key=str)
    for cut in (without_near_copies, without_repeats):
        assert sorted([(r["doc_id"], r["text"]) for r in cut(docs).collect()], key=str) == whole
    shared = spark.createDataFrame([(1, texts[0] + " " + texts[3], "x", None), (1, texts[0] + " " + texts[1], "x", None), (1, texts[2], "x", None)], SCHEMA)
    left = [r["text"] for r in without_repeats(shared).collect()]
    assert len(left) == 3 and texts[2] in left and sum(texts[0] in t for t in left) == 1


@pytest.mark.parametrize("operator", [similar_documents, repeat_report])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).collect() == []


def test_suffix_order_is_the_sorted_order():
    random = np.random.default_rng(2)
    part = random.integers(97, 99, 300, np.uint8)
    text = np.concatenate([part, part[50:250], random.integers(97, 100, 300, np.uint8), part])
    starts = np.arange(len(text) - 60)
    ordered, equal = suffix_order(text, starts, 60)
    strings = [text[s : s + 60].tobytes() for s in ordered]
    assert strings == sorted(strings)
    assert all((a == b) == (x == y) for a, b, x, y in zip(strings, strings[1:], equal, equal[1:], strict=False))
