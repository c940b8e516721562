"""Benchmark leaks, nearest neighbours and shards, each against a plain version."""

import itertools
import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from snapwarden.llm import decontamination, neighbours, slots


def test_leaks_survive_changed_words(spark):
    item = [f"term{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(40)]
    changed = [f"new{chr(97 + k)}" if k % 9 == 4 else w for k, w in enumerate(item)]
    filler = " ".join(f"filler{chr(97 + k % 26)}" for k in range(60))
    docs = spark.createDataFrame([
        (1, f"{filler} {' '.join(item)} {filler}"), (2, f"{filler} {', '.join(changed).upper()}"),
        (3, filler), (4, None), (5, ""), (6, " ".join(item[:8])), (7, "six short words make an item"),
        (None, " ".join(item)), (8, " ".join(item[5:30]))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(10, " ".join(item)), (11, "Six short words make an item!"),
                                       (12, None), (13, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(1, 10), (2, 10), (None, 10), (8, 10), (7, 11)}
    kept = {r.doc_id for r in decontamination.drop_leaks(docs, benchmark).collect()}
    assert kept == {3, 4, 5, 6}
    assert decontamination.drop_leaks(docs, benchmark.where("false")).count() == docs.count()


def test_leaks_are_found_wherever_the_changed_words_lie():
    words = [f"term{chr(97 + k)}" for k in range(26)]
    for n in range(5, 27):
        width = min(n, decontamination.WINDOW)
        changes = width - math.ceil(decontamination.AGREEMENT * width)
        held = words[n - width:n]
        texts = [" ".join("new" if k in changed else w for k, w in enumerate(held))
                 for changed in itertools.combinations(range(width), changes)]
        found = decontamination.Items([1], [" ".join(words[:n])]).find(pa.array(texts))
        assert [f[0] for f in found] == [*range(len(texts))], n
        more = " ".join("new" if k <= changes else w for k, w in enumerate(held))
        assert not len(decontamination.Items([1], [" ".join(words[:n])]).find(pa.array([more])))


def test_leaks_of_short_items_digits_and_scripts_without_spaces():
    # Items and texts are made up for the test.
    items = ["水的沸点在海平面是多少度？", "ประเทศไทยมีกี่จังหวัด", "富士山の高さは何メートルですか。", "12 + 34 = ?",
             "17 * 23 + 5 * 81 = 796", "Name three rivers.", "北京", None, "", "?!"]
    texts = ["他问：水的沸点在高平面是多少度，然后", "ว่าประเทศไทยมีกี่จังหวัดครับ", "では、富士山の高さは何メートルですか？",
             "so 12+34 is", "It is 17*23 + 5*81 = 796.", "please NAME three\nrivers now", "我在北京住",
             "from 12 - 34 or 112 + 345", "name three big rivers", "北方的京城", "海平面", None, "?!"]
    found = decontamination.Items([*range(len(items))], items).find(pa.array(texts))
    assert [(f[0], f[1]) for f in found] == [(k, k) for k in range(7)]


def test_neighbours_near_brute_force(spark):
    random = np.random.default_rng(1)
    vectors = random.normal(size=(3000, 16)).round(3)
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    rows[5], rows[6], rows[7] = (5, None), (6, [0.0] * 16), (7, [float("nan")] * 16)
    rows[8] = (8, rows[100][1])
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    found = neighbours.nearest(frame.where("vec_id % 100 = 0"), frame).toPandas()
    held = np.array([v if v is not None else [np.nan] * 16 for _, v in rows], np.float32).astype(float)
    good = np.isfinite(held).all(1) & (held != 0).any(1)
    hits = 0
    for query, near in found.groupby("query_id"):
        far = np.where(good, np.sqrt(((held - held[query]) ** 2).sum(1)), np.inf)
        far[query] = np.inf
        hits += len({*np.lexsort([np.arange(3000), far])[:10]} & {*near.vec_id})
        assert [*near.sort_values("rank")["rank"]] == [*range(1, 11)]
        assert np.allclose(near.score, far[near.vec_id])
    assert hits >= 0.9 * 10 * 30
    assert found[(found.query_id == 100) & (found["rank"] == 1)].vec_id.item() == 8


@pytest.mark.parametrize("dimensions", [64, 256, 768])
def test_neighbours_at_any_number_of_dimensions(dimensions):
    random = np.random.default_rng(dimensions)
    vectors, ids = random.normal(size=(6000, dimensions)), np.arange(6000)
    asked = ids[::50]
    lines = neighbours.Lines(vectors)
    exact = lines.nearest(vectors[asked], ids, asked, 10, recall=1)
    found = lines.nearest(vectors[asked], ids, asked, 10, recall=neighbours.RECALL)
    hits = 0
    for own, (rows, far), (near, _) in zip(asked, exact, found, strict=True):
        plain = np.sqrt(((vectors - vectors[own]) ** 2).sum(1))
        plain[own] = np.inf
        assert [*rows] == [*np.argsort(plain, kind="stable")[:10]]
        assert np.array_equal(far, plain[rows])
        hits += np.isin(rows, near).sum()
    assert hits >= 0.9 * 10 * len(asked)


def test_exact_neighbours_of_copies_come_by_id():
    vectors = np.repeat(np.random.default_rng(3).normal(size=(3, 30)) * 1e3, 500, 0)
    ids = np.random.default_rng(4).permutation(1500)
    lines = neighbours.Lines(vectors)
    (rows, far), = lines.nearest(vectors[:1], ids, ids[:1], 10, recall=1)
    others = sorted({*ids[:500].tolist()} - {int(ids[0])})
    assert ids[rows].tolist() == others[:10] and not far.any()


def test_vectors_of_different_lengths_are_not_compared(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0, 0.0]), (1, [1.0, 1.0]), (2, [1.0, 1.0, 0.0])],
                                  "vec_id long, embedding array<float>")
    found = neighbours.nearest(frame, frame).collect()
    assert {(r.query_id, r.vec_id, r.score) for r in found} == {(0, 2, 1.0), (2, 0, 1.0)}


def test_few_candidates_are_all_returned(spark):
    frame = spark.createDataFrame([(k, [float(k), 1.0]) for k in range(4)],
                                  "vec_id long, embedding array<float>")
    assert neighbours.nearest(frame.where("vec_id = 0"), frame).count() == 3
    assert neighbours.nearest(frame.where("false"), frame).count() == 0


def test_rebalancing_moves_few_slots_and_evens_bytes():
    sizes = {slot: 100 + slot * 37 % 900 for slot in range(slots.SLOTS)}
    first = slots.initial_map(8)
    second = slots.rebalance(first, sizes, 8)
    grown = slots.rebalance(second, sizes, 9)
    for edited, shards in ((second, 8), (grown, 9)):
        held = np.bincount([*edited.values()], [sizes[s] for s in edited], shards)
        assert held.max() - held.min() <= 0.01 * held.mean()
    assert sum(grown[s] != second[s] for s in grown) < slots.SLOTS / 6
    shrunk = slots.rebalance(grown, sizes, 7)
    assert set(shrunk.values()) == set(range(7))


def test_positions_are_gapless(spark, scratch_dir):
    rows = spark.range(5000).withColumnRenamed("id", "doc_id").withColumn(
        "virtual_slot", slots.slot_of("doc_id"))
    path = f"{scratch_dir}/maps"
    slots.store_map(spark, path, 1, slots.initial_map(5))
    slots.store_map(spark, path, 2, slots.initial_map(4))
    assert slots.load_map(spark, path, 1).agg(F.max("shard")).first()[0] == 4
    placed = slots.place(rows, slots.load_map(spark, path), "doc_id").toPandas()
    assert len(placed) == 5000 and set(placed.shard) == {0, 1, 2, 3}
    for _, shard in placed.groupby("shard"):
        assert sorted(shard.position) == [*range(len(shard))]
