"""Repetition rules against plain Python, and the additive model on held-out rows."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablegate.llm import quality_model, quality_rules
from tests.conftest import data_root

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def slow_base(text):
    text = text or ""
    words = WORD.findall(text)
    runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {i + k for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for k in range(8)}
    seen, again = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            again += line in seen
            seen.add(line)
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered), failed


def made_up_texts():
    rng = random.Random(2)
    texts = [None, "", "\n\n", " \x0b\x1c x ", "one " * 30, "é𝄞 | # " * 12, "a b c d e f g h\n" * 3 + "unlike that line"]
    # The Thue-Morse sequence and its opposite, whose sums of powers modulo 2**64 are equal.
    order = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    texts.append(f"{order}\n{order.translate({97: 98, 98: 97})}\n{order}")
    for n in (5, 40, 300):
        for _ in range(12):
            texts.append("".join(rng.choice("abcdé") + rng.choice([" ", " ", "\n", "", "\t"]) for _ in range(n)))
            texts.append(" ".join(str(rng.randrange(10**6)) for _ in range(n)) + "\n")
    return texts


def test_measures_equal_plain_counts(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, texts[4], "x")], "doc_id long, text string, kept string")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    report = quality_rules.repetition_report(docs).collect()
    found = {r.doc_id: tuple(r[n] for n in names) for r in report}
    assert found == {i: slow_base(t) for i, t in [*enumerate(texts), (None, texts[4])]}
    good = sorted(r.doc_id for r in report if r.kept)
    kept = quality_rules.keep_unrepetitive(docs)
    assert good and kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == good


def test_repeated_paragraph_is_rejected_and_plain_text_kept():
    rng = random.Random(8)
    plain = [" ".join(str(rng.randrange(10**6)) for _ in range(60)) for _ in range(4)]
    texts = ["\n".join(plain), "\n".join([*plain[:2], *plain[:2]]), "\n".join([*plain, *plain[:1]])]
    assert quality_rules._measure([t.encode() for t in texts], quality_rules.RepetitionRules())["kept"].tolist() == [True, False, False]


def test_model_learns_an_interaction():
    rng = np.random.default_rng(0)
    x = rng.random((6000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    model = quality_model.fit(x[:4000], y[:4000], n_pairs=1)
    assert (0, 1) in model.pairs
    assert ((model.score(x[4000:]) > 0.5) == y[4000:]).mean() > 0.95


def test_held_out_accuracy(spark):
    folder = os.path.join(data_root(), "sf0.1")
    docs, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    labels = labels.select("doc_id", F.col("quality").alias("label"))
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality_model.fit_on(docs, labels.where(~held))
    rows = quality_model.scored(docs, model).join(labels.where(held), "doc_id").collect()
    good, bad = ([r.score >= 0.3 for r in rows if r.label == k] for k in (1, 0))
    assert np.mean(good) > 0.98 and np.mean(bad) < 0.1


@pytest.mark.parametrize("rows", [[], [(1, 1)], [(None, 0), (2, None), (77, 1)]])
def test_few_labels(spark, rows):
    docs = spark.createDataFrame([(1, "some text"), (2, None), (None, "x")], "doc_id long, text string")
    model = quality_model.fit_on(docs, spark.createDataFrame(rows, "doc_id long, label int"))
    assert all(0 <= r.score <= 1 for r in quality_model.scored(docs, model).collect())
    assert quality_model.scored(docs.limit(0), model).count() == 0
