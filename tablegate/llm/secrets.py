"""Finds secrets in texts by regular expressions, with a trigram index to skip most texts.

Each pattern implies trigrams that any match must contain, as a Boolean query.  Postings list which texts hold which of
these trigrams; intersecting them leaves candidate texts for each rule, and only those are searched.  A pattern that
implies no trigram is searched for in every text.  Everything runs as built-in SQL functions.
"""

from __future__ import annotations

import re._constants as op
import re._parser as parser
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegate.llm.texts import row_key, with_text


@dataclass(frozen=True)
class Rule:
    """A kind of secret.  Matches count if their ``group`` has at least ``least`` characters; the whole match is reported."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# Assigned credentials, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)
# Well-known token formats that carry their own marks.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)

# Spellings followed at once while reading a pattern, before the piece read so far is closed.
_SPELLINGS = 64
# Matches of a text whose spans are listed together.  Adding to a list copies it, so long lists are put together from short ones.
_BLOCK = 256


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Trigrams any match contains, in lower case: all clauses hold, each by all trigrams of one of its sets.

    An empty list means that nothing is certain.
    """
    clauses: list[list[frozenset[str]]] = []

    def close(spellings: set[str]) -> set[str]:
        if min(map(len, spellings)) >= 3:
            clauses.append(sorted({frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in spellings}, key=sorted))
        return {""}

    def exact(items) -> set[str] | None:
        """Every string that the items can match, or None if there are too many."""
        out = {""}
        for kind, value in items:
            if kind is op.LITERAL:
                some = {chr(value).lower()}
            elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
                some = {chr(v).lower() for _, v in value}
            elif kind is op.SUBPATTERN:
                some = exact(value[3])
            elif kind is op.BRANCH:
                parts = [exact(x) for x in value[1]]
                some = None if None in parts else set().union(*parts)
            elif kind is op.MAX_REPEAT and value[1] is not op.MAXREPEAT and value[1] <= 8:
                part = exact(value[2])
                some = None if part is None else {""} if value[0] == 0 else set()
                for n in range(max(1, value[0]), value[1] + 1) if part else ():
                    some |= reduce(lambda a, _: {x + y for x in a for y in part}, range(n), {""})
                    if len(some) > _SPELLINGS:
                        return None
            else:
                some = None
            if some is None or len(some) * len(out) > _SPELLINGS:
                return None
            out = {a + b for a in out for b in some}
        return out

    spellings = {""}
    for item in parser.parse(pattern):
        some = exact([item])
        if some is None or len(some) * len(spellings) > _SPELLINGS:
            spellings = close(spellings)
            if some is None:
                continue
        spellings = {a + b for a in spellings for b in some}
    close(spellings)
    return clauses


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The index: ``trigram, row`` for each of the given trigrams that a row's text holds, letter case aside."""
    folded = docs.select("row", F.lower("text").alias("folded"))
    held = F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains(F.col("folded"), t))
    return folded.select("row", F.explode(held).alias("trigram"))


def candidate_rules(postings: DataFrame, rules: dict[str, list[list[frozenset[str]]]]) -> DataFrame:
    """``row, candidates``: the kinds whose trigram query the row's postings satisfy."""
    held = postings.groupBy("row").agg(F.collect_set("trigram").alias("held"))

    def satisfied(query) -> Column:
        some = lambda sets: reduce(Column.__or__, (F.size(F.array_except(F.array(*map(F.lit, sorted(s))), "held")) == 0 for s in sets))
        return reduce(Column.__and__, map(some, query))

    kinds = F.array_compact(F.array(*(F.when(satisfied(q), F.lit(kind)) for kind, q in rules.items())))
    return held.select("row", kinds.alias("candidates")).where(F.size("candidates") > 0)


def _spans(rule: Rule, order: int) -> Column:
    """Where the rule's matches lie in ``text``, in code points.

    The text between matches and the matches themselves alternate, so their lengths add up to the positions.  The matches
    are gone through in blocks, each of which starts where the one before ended.
    """
    pattern = F.lit(rule.pattern)
    gaps = F.transform(F.split("text", rule.pattern, -1), F.length)
    pairs = F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all("text", pattern, F.lit(0)).alias("found"), F.regexp_extract_all("text", pattern, F.lit(rule.group)).alias("part"))
    span = "struct<start:int,order:int,end:int,kind:string>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def add(done: Column, pair: Column) -> Column:
        begin = done["at"] + pair["gap"]
        end = begin + F.coalesce(F.length(pair["found"]), F.lit(0))
        one = F.struct(begin.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        counts = F.coalesce(F.length(pair["part"]), F.lit(0)) >= rule.least
        return F.struct(end.alias("at"), F.when(counts, F.concat(done["spans"], F.array(one))).otherwise(done["spans"]).alias("spans"))

    def add_block(done: Column, block: Column) -> Column:
        begin = F.struct(F.element_at(done, -1)["at"].alias("at"), F.array().cast(f"array<{span}>").alias("spans"))
        return F.concat(done, F.array(F.aggregate(block, begin, add)))

    def in_blocks(pairs: Column) -> Column:
        first = F.sequence(F.lit(1), F.size(pairs), F.lit(_BLOCK))
        return F.aggregate(F.transform(first, lambda i: F.slice(pairs, i, _BLOCK)), F.array(start), add_block, lambda done: F.flatten(done["spans"]))

    # As the only element of an array, the pairs are computed once and then named.
    return F.transform(F.array(pairs), in_blocks)[0]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + FORMAT_RULES) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and ``secrets``, an array of ``start, order, end, kind``.

    Spans count code points, end exclusive, and are sorted by start and then by the order of ``rules``.  The matches of a
    kind do not overlap, those of different kinds may.  NULL and empty texts have none.  Repeated rows are listed each.
    """
    docs = with_text(docs).select("doc_id", "text", row_key("doc_id", "text").alias("row"))
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    searched = docs
    if queries:
        trigrams = sorted({t for q in queries.values() for clause in q for s in clause for t in s})
        searched = docs.join(candidate_rules(trigram_postings(docs, trigrams), queries), "row", "left")
    found = []
    for order, rule in enumerate(rules):
        due = F.array_contains("candidates", rule.kind) if rule.kind in queries else F.lit(True)
        found.append(F.when(due & F.col("text").rlike(rule.pattern), _spans(rule, order)))
    return searched.select("doc_id", F.array_sort(F.flatten(F.array_compact(F.array(*found)))).alias("secrets"))


def span_list(secrets: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
