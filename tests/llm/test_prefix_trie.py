"""The trie of conversations against sets of beginnings, built one by one."""

import hashlib
from collections import defaultdict

from snapwarden.llm.prefix_trie import prefix_trie


def expected(talks):
    members, below = defaultdict(list), defaultdict(set)
    for conv, talk in talks.items():
        for depth in range(len(talk) + 1):
            members[talk[:depth]].append(conv)
            if depth:
                below[talk[:depth - 1]].add(talk[:depth])
    rows = set()
    for path, convs in members.items():
        inside = [p for p in members if p[:len(path)] == path]
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(path))
        rows.add((min(convs), min(members[path[:-1]]) if path else None, len(path), len(convs),
                  len(below[path]), sum(not below[p] for p in inside),
                  sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in inside if p),
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def trie_of(spark, talks, silent=()):
    rows = [(c, n, r, t, "old") for c, talk in talks.items() for n, (r, t) in enumerate(talk)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, path string")
    named = spark.createDataFrame([(c,) for c in silent], "conv_id long")
    return [tuple(r) for r in prefix_trie(turns.repartition(3), named).collect()]


def test_every_beginning_is_a_node(spark):
    # Made-up talks: copies of one (more than fit one stretch), a very long one, empty texts,
    # beginnings of others, equal texts under other roles, and conversations without turns.
    hello = (("user", "hello"), ("assistant", "hé"), ("user", "bye"))
    talks = {k: hello for k in range(100, 140)}
    talks |= {k: (*hello[:k % 4], ("user", f"{k % 3}")) for k in range(40)}
    talks |= {50: hello[:1], 51: hello[:2], 52: (("system", "hello"),), 53: (("", ""),) * 3, 54: (("", ""),),
              55: tuple(("user", "x" * (k % 7)) for k in range(3000)), 60: (), 61: ()}
    found = trie_of(spark, talks, [*talks, 60])
    assert len(found) == len(set(found))
    short = {c: t for c, t in talks.items() if c != 55}
    # The long talk has too many beginnings for the plain construction; its own nodes follow.
    of_long = {r for r in found if r[0] == 55}
    assert sorted(r[2] for r in of_long) == [*range(1, 3001)]
    others = {r for r in found if r[0] != 55 and r[2] > 0}
    assert others == {r for r in expected(short) if r[2] > 0}


def test_null_fields(spark):
    rows = [(1, 2, "b", "y"), (1, None, None, None), (1, 0, "a", "x"), (2, 5, "", ""), (None, 1, "a", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {tuple(r) for r in prefix_trie(turns).collect()}
    assert found == expected({1: (("", ""), ("a", "x"), ("b", "y")), 2: (("", ""),)})


def test_no_conversation_has_no_root(spark):
    assert trie_of(spark, {}) == []
    assert [r[:6] for r in trie_of(spark, {}, [7, 7])] == [(7, None, 0, 1, 0, 1)]
