"""Repeated passages, near duplicates and components against brute force."""

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from snapwarden.llm import near_duplicates, repeats
from snapwarden.llm.components import components

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("width", [4, 50])
def test_repeats_equal_brute_force(odd_docs, no_docs, width):
    words = {r.doc_id: WORDS.findall(r.text or "") for r in odd_docs.collect()}
    first = {}
    for doc_id in sorted(words):
        for k in range(len(words[doc_id]) - width + 1):
            first.setdefault(tuple(words[doc_id][k:k + width]), doc_id)
    rows = repeats.drop_repeats(odd_docs, width).collect()
    assert len(rows) == len(words)
    for row in rows:
        own = words[row.doc_id]
        gone = {j for k in range(len(own) - width + 1)
                if first[tuple(own[k:k + width])] < row.doc_id for j in range(k, k + width)}
        assert (row.n_words, row.n_removed) == (len(own), len(gone))
        assert WORDS.findall(row.text or "") == [w for k, w in enumerate(own) if k not in gone]
        assert {j for s in row.repeats for j in range(s.start, s.start + s.words)} == gone
    assert repeats.drop_repeats(no_docs, width).count() == 0
    assert repeats.drop_repeats(odd_docs, width, details=False).schema == odd_docs.schema


def brute_groups(docs, words, percent):
    sets = {}
    for doc_id, text in docs.items():
        w = WORDS.findall(ascii_lower(text))
        sets[doc_id] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    root = {d: d for d in docs}
    for a, b in combinations(sorted(docs), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = {d: new if r == old else r for d, r in root.items()}
    return {d: (len(sets[d]), root[d]) for d in docs}


@pytest.mark.parametrize("block", [4096, 3])
def test_groups_equal_brute_force(spark, odd_docs, no_docs, block, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", block)
    docs = {r.doc_id: r.text for r in odd_docs.collect()}
    random = np.random.default_rng(3)
    passage = [f"p{k}" for k in range(80)]
    for k in range(40):  # near copies of one passage, some linked only through others
        copy = passage.copy()
        for at in random.integers(0, 80, k % 5):
            copy[at] = f"new{random.integers(1000)}"
        docs[100 + k] = " ".join(copy)
    frame = spark.createDataFrame(list(docs.items()), "doc_id long, text string").repartition(3)
    want = brute_groups(docs, 4, 85)
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in near_duplicates.groups(frame, 4, 85).collect()}
    assert got == want
    kept = {r.doc_id for r in near_duplicates.keep_one_of_each(frame, 4, 85).collect()}
    assert kept == {root for _, root in want.values()}
    assert near_duplicates.groups(no_docs).count() == 0


def test_short_texts_are_one_shingle():
    sets = [*near_duplicates.shingle_sets(pa.chunked_array([["a b", "A  b", "a", None]]), 4)]
    assert [len(s) for s in sets] == [1, 1, 1, 0]
    assert sets[0] == sets[1] != sets[2]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(50)] + [(100, k) for k in range(101, 130)] + [(7, 7)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {k: 0 for k in range(51)} | {k: 100 for k in range(100, 130)}
