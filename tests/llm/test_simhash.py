"""SimHash groups against a comparison of all pairs."""

import itertools
import random

import pytest
import xxhash
from pyspark.sql import functions as F

from tablegate.llm import simhash


def slow_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    values = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in values) > len(values))


def slow_components(prints, bits=4):
    parent = list(range(len(prints)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, j in itertools.combinations(range(len(prints)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= bits:
            a, b = sorted((root(i), root(j)))
            parent[b] = a
    return [root(i) for i in range(len(prints))]


def made_up_texts():
    rng = random.Random(5)
    texts = [None, "", " \n", "one", "ONE", "two words", "aÉb é c d e", "x " * 5000]
    for _ in range(12):
        words = [rng.choice("ab cd ef gh ij kl mn op".split()) + str(rng.randrange(99)) for _ in range(200)]
        texts.append(" ".join(words))
        for _ in range(5):
            words[rng.randrange(200)] = "edited"
            texts.append(" ".join(words))
    return texts


def test_groups_equal_comparison_of_all_pairs(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    prints = [slow_fingerprint(t) for t in texts]
    roots = slow_components(prints)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (f"{p:016x}", r) for i, (p, r) in enumerate(zip(prints, roots))}


@pytest.mark.parametrize("most", [20_000, 40])
def test_links_connect_chains_and_dense_groups(spark, most):
    rng = random.Random(9)
    prints = set()
    for _ in range(30):
        p = rng.getrandbits(64)
        for _ in range(20):
            prints.add(p)
            for b in rng.sample(range(64), 4):
                p ^= 1 << b
    centre = rng.getrandbits(64)
    prints |= {centre ^ 1 << a ^ 1 << b for a in range(64) for b in range(a, a + 8) if b < 64}
    prints = sorted(prints)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    frame = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    links = simhash.linked_fingerprints(frame, most=most).collect()
    assert {r.a for r in links} | {r.b for r in links} <= set(signed)
    at = {p: i for i, p in enumerate(signed)}
    parent = list(range(len(prints)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for r in links:
        a, b = sorted((root(at[r.a]), root(at[r.b])))
        parent[b] = a
    assert [root(i) for i in range(len(prints))] == slow_components(prints)


def test_every_value_lies_within_one_bit_of_an_anchor():
    for s in simhash.SEGMENTS[:2]:
        assert all(row and row[0].bit_count() <= 1 for row in s.patterns())


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0
    assert simhash.first_of_each_group(docs).count() == 0


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame([(3, "a b c d e"), (1, "A b c d e"), (2, "quite another text here")], "doc_id long, text string")
    assert sorted(r.doc_id for r in simhash.first_of_each_group(docs).withColumn("n", F.lit(1)).collect()) == [1, 2]


def test_rows_with_missing_and_repeated_ids(spark):
    rows = [
        (1, "the same row twice over", 5), (1, "the same row twice over", 5), (1, "another text under that id", 6),
        (None, "the same row twice over", 7), (None, "only here and without an id", 8), (None, "only here and without an id", 8), (None, "one more unnamed text", 9),
        (4, None, 1), (5, "", 2),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept_id int")
    kept = simhash.first_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.kept_id for r in kept.collect()) == [1, 5, 6, 8, 9]
