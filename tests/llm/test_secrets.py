"""Secret spans against Python's own regular expressions.  All credentials are made up for the test."""

import re

from tablegate.llm import secrets

TEXTS = [
    None,
    "",
    "nothing here",
    'Token = "abcdef123" and PASSWORD:x, api_key=\'zzzzzz\' apikey : 12345',
    "secret:token:abcdef password = token=abcdef",
    "é𝄞 AKIA" + "A1" * 9 + " AKIAshort AKIA" + "Q" * 16,
    "deadbeef" * 3 + " " + "0123456789abcdef" * 2 + "G" + "a" * 23,
    "token=" + "0a" * 14 + "\ntoken=" + "0a" * 14,
    "-----BEGIN RSA PRIVATE KEY----- ghp_" + "x" * 36 + " xoxb-123456789012",
    "toKen=abcdefg ſecret=abcdefg",
    ("word " * 500 + "passwd=hunter22 ") * 20,
]


def slow_spans(text):
    found = []
    for order, rule in enumerate(secrets.BASE_RULES + secrets.FORMAT_RULES):
        pattern = {"hex": "[0-9a-f]+"}.get(rule.kind, rule.pattern)
        for m in re.finditer(pattern, text or "", re.ASCII):
            if len(m[rule.group]) >= rule.least:
                found.append((m.start(), order, m.end(), rule.kind))
    return sorted(found)


def test_spans_equal_plain_search(spark):
    rows = [*enumerate(TEXTS), (None, TEXTS[3]), (3, TEXTS[3])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, candidates string")
    found = sorted(((r.doc_id, [tuple(s) for s in r.secrets]) for r in secrets.find_secrets(docs).collect()), key=str)
    assert found == sorted(((i, slow_spans(t)) for i, t in rows), key=str)


def test_many_matches_in_one_text(spark):
    text = " ".join(f"{i:032x}" for i in range(200_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = secrets.find_secrets(docs).selectExpr("size(secrets) AS n", "secrets[256].start AS a", "secrets[199999].end AS b").first()
    assert tuple(found) == (200_000, 256 * 33, len(text))


def test_trigram_queries():
    assert secrets.trigram_query("[0-9a-f]{24,}") == []
    assert secrets.trigram_query("AKIA[A-Z0-9]+") == [[frozenset({"aki", "kia"})]]
    keys = secrets.trigram_query(secrets.BASE_RULES[0].pattern)
    assert len(keys) == 1 and frozenset({"api", "pik", "ike", "key"}) in keys[0] and frozenset({"tok", "oke", "ken"}) in keys[0]
    assert secrets.trigram_query("ab(c|d)*x") == []


def test_every_step_is_built_in(spark):
    docs = spark.createDataFrame([(1, "token=abcdef")], "doc_id long, text string")
    plan = secrets.find_secrets(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_empty_table(spark):
    assert secrets.find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0
