"""Repeated strings against a count of every string."""

import random
from collections import Counter

import pytest

from tablegate.llm import substrings


def slow_cleaning(texts, length):
    data = [(t or "").encode() for t in texts]
    count = Counter(t[i : i + length] for t in data for i in range(len(t) - length + 1))
    for t in data:
        covered = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if count[t[i : i + length]] > 1:
                covered[i : i + length] = b"\1" * length
        yield len(t), sum(covered), sum(covered[i] and not (i and covered[i - 1]) for i in range(len(t))), bytes(c for c, x in zip(t, covered) if not x)


def made_up_texts():
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 6)))
    plain = lambda n: " ".join(word() for _ in range(n))
    passages = [plain(rng.randrange(5, 60)) for _ in range(8)]
    texts = [None, "", "x", "a" * 500, "ab" * 130, "a" * 49, "a" * 51]
    for _ in range(60):
        texts.append(" ".join(rng.choice([plain(rng.randrange(0, 30)), rng.choice(passages)]) for _ in range(rng.randrange(1, 8))))
    for t in texts[20:40]:
        at = rng.randrange(len(t))
        texts.append(t[:at] + "edit" + t[at + 2 :])
    return [*texts, texts[-1], texts[12], texts[12]]


@pytest.mark.parametrize("most", [50_000, 3])
def test_removed_bytes_equal_count_of_every_string(spark, monkeypatch, most):
    monkeypatch.setattr(substrings, "GROUP_CONTEXTS", most)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, texts[9], "x")] * 2, "doc_id long, text string, row string")
    rows = substrings.remove_repeated_strings(docs, length=50, gram=20, batches=5).collect()
    found = sorted(((r.doc_id is None, r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows), key=str)
    expected = zip([*range(len(texts)), None, None], slow_cleaning([*texts, texts[9], texts[9]], 50))
    assert found == sorted(((i is None, i, *x) for i, x in expected), key=str)
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("suffixes_")]


def test_empty_table(spark):
    assert substrings.remove_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0
