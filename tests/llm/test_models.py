"""Classifiers by accuracy on unseen rows, the language model against direct counting."""

import math
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from snapwarden.llm import language_model, quality, toxicity

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def judged(spark):
    """Made-up texts: toxic only if a mild insult meets a group; low quality if full of bars."""
    rows = []
    for k in range(1200):
        insult, group, bad = k % 2, k // 2 % 2, k % 5 == 0
        words = [f"word{(k * 31 + j * 17) % 200}" for j in range(20)]
        words[5:5] = ["silly"] * insult + ["neighbours"] * group
        rows.append((k, (" | " if bad else " ").join(words), "en", f"s{k % 7}", insult * group,
                     int(not bad)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, "
                                       "toxic int, quality int").repartition(2).cache()


def test_toxicity_learns_a_pair_of_terms(judged, odd_docs):
    docs, labels = judged.select("doc_id", "text"), judged.select("doc_id", "toxic")
    model = toxicity.train(docs, labels)
    held = toxicity.score(docs, model).join(labels, "doc_id").where(toxicity.held_out())
    right = F.avg(((F.col("score") >= toxicity.THRESHOLD).cast("int") == F.col("toxic")).cast("int"))
    assert held.agg(right).first()[0] > 0.95
    odd = toxicity.score(odd_docs, model).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.score <= 1 for r in odd)


def test_toxicity_of_a_rare_pair_of_common_words():
    # Made-up texts: 30 are toxic by two words that 400 clean texts each hold as well, 300 by one.
    random = np.random.default_rng(2)

    def text(*more):
        return " ".join([*(f"word{k}" for k in random.integers(0, 300, 20)), *more])

    texts = [text("silly", "neighbours") for _ in range(30)] + [text("rotten") for _ in range(300)]
    texts += [text("silly") for _ in range(400)] + [text("neighbours") for _ in range(400)]
    texts += [text() for _ in range(2900)]
    labels = np.arange(len(texts)) < 330
    model = toxicity.fit(*toxicity.batch_terms(pa.RecordBatch.from_pydict({"text": texts})),
                         labels.astype(float))

    def share_caught(*more):
        return (model.scores(pa.array([text(*more) for _ in range(200)])) >= toxicity.THRESHOLD).mean()

    assert share_caught("silly", "neighbours") > 0.9 and share_caught("rotten") > 0.9
    assert max(share_caught("silly"), share_caught("neighbours"), share_caught()) < 0.02


def test_telling_pairs_among_many_terms_fit_in_little_memory():
    # Made-up documents of 600 terms each; terms 7 and 3990 tell only together.
    random = np.random.default_rng(5)
    docs = [set(random.integers(10, 3980, 600)) for _ in range(3000)]
    labels = np.arange(3000) % 10 == 0
    for k, doc in enumerate(docs):
        doc.update([7, 3990] if k % 20 == 0 else [[7], [3990], []][k % 3] if k % 10 else [])
    terms = np.concatenate([sorted(doc) for doc in docs]).astype(np.int32)
    at = np.concatenate([[0], np.cumsum([len(doc) for doc in docs])])
    tracemalloc.start()
    try:
        pairs = toxicity.telling_pairs(terms, at, labels.astype(float))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert pairs.tolist() == [[7, 3990]]
    assert peak < 150e6


def test_toxicity_without_labels_scores_all_alike(odd_docs):
    none = odd_docs.select("doc_id", F.lit(None).cast("int").alias("toxic"))
    model = toxicity.train(odd_docs, none)
    assert toxicity.score(odd_docs, model).select("score").distinct().count() == 1


def test_quality_on_held_out_rows(judged, odd_docs):
    model = quality.train(judged.drop("toxic", "quality"), judged.select("doc_id", "quality"))
    held = quality.score(judged, model).where(quality.held_out())
    right = F.avg(((F.col("score") >= 0.5).cast("int") == F.col("quality")).cast("int"))
    assert held.agg(right).first()[0] > 0.95
    odd = odd_docs.withColumns({"lang": F.lit(None).cast("string"), "source": F.lit("s")})
    assert all(0 <= r.score <= 1 for r in quality.score(odd, model).collect())


def test_sources_and_languages_get_terms_of_their_own():
    names = [f"source{k}" for k in range(20)] + ["s" * 70 + "a", "s" * 70 + "b", None]
    rows = pa.RecordBatch.from_pydict({"text": ["same"] * 23, "lang": ["en"] * 23, "source": names})
    terms, at = quality.metadata_view(rows)
    assert len({tuple(terms[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)}) == 23
    rows = pa.RecordBatch.from_pydict({"text": ["same"] * 2, "lang": ["en", "de"], "source": ["s"] * 2})
    terms, at = quality.metadata_view(rows)
    assert [*terms[:at[1]]] != [*terms[at[1]:]]


def test_quality_set_by_the_source_alone(judged):
    good = (F.col("source").isin("s1", "s4", "s6")).cast("int").alias("quality")
    model = quality.train(judged.drop("toxic", "quality"), judged.select("doc_id", good))
    held = quality.score(judged, model).where(quality.held_out())
    right = F.avg(((F.col("score") >= 0.5).cast("int") == good).cast("int"))
    assert held.agg(right).first()[0] > 0.95


def test_a_rare_kind_of_page_enters_the_exchange(spark):
    # Made-up pages: bars mark bad texts; 8 unlabelled ones come from a source without any label.
    rows = []
    for k in range(3000):
        source = "rare" if k % 375 == 374 else f"s{k % 6}"
        bad = source in ("rare", "s4", "s5")
        rows.append((k, (" | " if bad else " ").join(f"word{(k * 31 + j * 17) % 200}" for j in range(20)),
                     "en", source, int(not bad) if k < 374 else None))
    pages = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, "
                                        "quality int").repartition(2)
    model = quality.train(pages.drop("quality"), pages.select("doc_id", "quality"), taught_rows=60)
    asked = pa.RecordBatch.from_pydict({"text": [rows[0][1]] * 2, "lang": ["en"] * 2,
                                        "source": ["rare", "never seen"]})
    rare, unseen = quality.logits(model.views[1], quality.metadata_view(asked))
    assert rare < unseen - 0.5


def test_quality_without_labels_or_documents(judged):
    docs = judged.drop("toxic", "quality")
    none = judged.select("doc_id", F.lit(None).cast("int").alias("quality"))
    assert quality.score(docs, quality.train(docs, none)).count() == docs.count()
    empty = docs.where("false")
    assert quality.score(empty, quality.train(empty, none)).count() == 0


def test_language_model_equals_direct_counting(odd_docs, no_docs):
    texts = {r.doc_id: [*WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")), None]
             for r in odd_docs.collect()}
    counts, pairs = Counter(), Counter()
    for doc_id, tokens in texts.items():
        if not language_model.is_held_out(doc_id):
            counts.update(tokens)
            pairs.update(zip([None, *tokens], tokens, strict=False))
    total, distinct = sum(counts.values()), len(counts)
    every, once = Counter(), Counter()
    for (a, _), n in pairs.items():
        every[counts[a].bit_length()] += n
        once[counts[a].bit_length()] += n == 1
    rows = language_model.score(odd_docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        tokens, base, score = texts[row.doc_id], 0.0, 0.0
        for a, b in zip([None, *tokens], tokens, strict=False):
            root = (counts[b] + 0.1) / (total + 0.1 * (distinct + 1))
            base += math.log10(root)
            kind = counts[a].bit_length()
            trust = 1 - once[kind] / every[kind] if counts[a] else 0.0
            score += math.log10((1 - trust) * root +
                                (trust * pairs[a, b] / counts[a] if counts[a] else 0))
        assert row.n_tokens == len(tokens) and row.train_tokens == total
        assert row.n_known == sum(t in counts for t in tokens)
        assert row.base_score == pytest.approx(base) and row.score == pytest.approx(score, rel=1e-5)
    assert language_model.score(no_docs).count() == 0
