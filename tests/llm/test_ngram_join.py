"""Links between similar documents against a comparison of all pairs, on texts made up for the test."""

import random

from pyspark.sql import functions as F

from fleetlens.llm import ngram_join


def shingles(text):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    return frozenset(tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))) if words else frozenset()


def expected(texts):
    """Component of each text under 100 * shared >= 80 * joined, by comparing all pairs."""
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if group[a] != group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


def corpus(rng):
    def words(n):
        return [f"w{rng.randrange(3000)}" for _ in range(n)]

    passage = words(40)
    texts = [None, "", " \t\n", "one", "One ", "one two three four", "ONE two\tthree four"]
    for length in (5, 9, 12, 30, 60, 150, 400):
        for _ in range(4):
            base = words(length)
            texts.append(" ".join(base))
            for _ in range(rng.randrange(14)):
                copy = list(base)
                for _ in range(rng.randrange(length // 25 + 3)):
                    copy[rng.randrange(len(copy))] = f"edit{rng.randrange(10**6)}"
                copy += words(rng.choice([0, 0, 1, 5, length // 5]))
                texts.append(" ".join(copy))
    # Many documents share a passage, but little else.
    texts += [" ".join(words(rng.randrange(5, 90)) + passage) for _ in range(60)]
    rng.shuffle(texts)
    return texts


def by_id(df):
    rows = df.collect()
    return {r.doc_id: (r.n_shingles, r.component_id) for r in rows}, len(rows)


def test_components_equal_those_of_all_pairs(spark):
    texts = corpus(random.Random(1)) + corpus(random.Random(2))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id int, text string, shingle string").repartition(6)
    found, n = by_id(ngram_join.join_documents(docs))
    wanted = expected(texts)
    assert n == len(texts) and len({c for _, c in wanted.values()}) < len(texts) - 100
    assert found == wanted


def test_repeated_rows_and_rows_without_id(spark):
    text = " ".join(f"w{k}" for k in range(50))
    rows = [(None, text), (4, text), (4, text), (2, text + " end"), (None, text), (None, None), (9, None)]
    found = ngram_join.join_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in found if r.doc_id) == [(2, 2), (4, 2), (4, 2), (9, 9)]
    assert [r.component_id for r in found if r.doc_id is None] == [None] * 3


def test_empty_table(spark):
    rows = spark.createDataFrame([(1, "x")], "doc_id bigint, text string").where(F.lit(False))
    assert ngram_join.join_documents(rows).count() == 0
