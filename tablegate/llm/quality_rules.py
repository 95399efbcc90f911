"""Quality rules on repetition: how much of a text lies inside repeated word runs and repeated lines.

Rolling hashes of several run lengths find the words that stand inside a run seen before in the same text.
One pass over each text gives all measures; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tablegate.llm.texts import Texts, chunks, mix, repeated, windows, with_text

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

# Sums of powers modulo 2**64 are equal for some pairs of different texts of 1,024 bytes or more, so long ones are hashed by xxHash.
LONG = 512


@dataclass(frozen=True)
class RepetitionRules:
    """What a text may not exceed.

    ``repeat_window``: words of a run that counts as repeated, first occurrence included; at most ``max_repeat_pct``
    per cent of a text's words may lie in such runs, and a text needs ``min_words`` words.
    ``run_shares``: for each run length, the largest share of the words' characters inside runs that occurred earlier.
    ``max_line_share``: the same for whole lines that occurred earlier.
    ``max_symbols_per_word``: markup and filler characters ``#*$%&|<>`` for each word.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_pct: int = 30
    run_shares: tuple[tuple[int, float], ...] = ((2, 0.40), (3, 0.35), (5, 0.30), (10, 0.25))
    max_line_share: float = 0.30
    max_symbols_per_word: float = 0.25


def _covered(starts: np.ndarray, n: int, total: int) -> np.ndarray:
    """Which of ``total`` words lie in a run of ``n`` words that begins at one of ``starts``."""
    change = np.zeros(total + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + n, -1)
    return np.cumsum(change[:-1]) > 0


def _hashes(flat: Texts, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each word or line."""
    out = flat.hashes(start, end)
    for i in np.flatnonzero(end - start >= LONG):
        out[i] = xxhash.xxh3_64_intdigest(flat.data[start[i] : end[i]])
    return out


def _later(keys: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Positions of ``among`` whose key occurred at an earlier one."""
    at = among[np.argsort(keys[among], kind="stable")]
    return at[1:][keys[at[1:]] == keys[at[:-1]]]


def _measure(texts: list[bytes], rules: RepetitionRules) -> dict[str, np.ndarray]:
    flat = Texts(texts)
    start, end, first = flat.words()
    n_words = np.diff(first)
    doc = np.repeat(np.arange(flat.n), n_words)
    salt = mix(np.arange(1, flat.n + 1, dtype=np.uint64))
    points = np.concatenate([[0], np.cumsum((flat.data & 0xC0) != 0x80)])
    chars = points[end] - points[start]
    per_doc = lambda weights, where: np.bincount(where, weights, flat.n).astype(np.int64)
    word_chars = per_doc(chars, doc)
    symbols = np.concatenate([[0], np.cumsum(SYMBOLS[flat.data])])

    words = _hashes(flat, start, end)
    out = {"n_words": n_words, "word_chars": word_chars, "n_symbols": symbols[flat.end] - symbols[flat.start]}
    share = lambda covered: per_doc(chars * covered, doc) / np.maximum(word_chars, 1)
    for n in dict.fromkeys([rules.repeat_window, *(n for n, _ in rules.run_shares)]):
        runs = windows(words, n)
        whole = doc[: len(runs)] == doc[n - 1 :] if len(runs) else np.zeros(0, bool)
        keys = runs ^ salt[doc[: len(runs)]]
        twice = np.flatnonzero(whole)
        twice = twice[repeated(keys[twice])]
        if n == rules.repeat_window:
            out["n_repeat_words"] = per_doc(_covered(twice, n, len(words)), doc)
        if n in dict(rules.run_shares):
            out[f"run_share_{n}"] = share(_covered(_later(keys, twice), n, len(words)))

    feeds = np.flatnonzero(flat.data == 10)
    from_, to = feeds[:-1] + 1, feeds[1:]
    a, b = np.searchsorted(start, from_), np.searchsorted(start, to)
    filled = b > a
    from_, to, a, b = from_[filled], to[filled], a[filled], b[filled]
    of = doc[a] if len(a) else np.zeros(0, np.int64)
    again = _later(_hashes(flat, from_, to) ^ salt[of], np.arange(len(a)))
    upto = np.concatenate([[0], np.cumsum(chars)])
    out["n_dup_lines"] = np.bincount(of[again], minlength=flat.n)
    out["line_share"] = per_doc((upto[b] - upto[a])[again], of[again]) / np.maximum(word_chars, 1)

    out["base_failed"] = (n_words < rules.min_words) | (100 * out["n_repeat_words"] > rules.max_repeat_pct * n_words)
    over = out["base_failed"] | (out["line_share"] > rules.max_line_share)
    over |= out["n_symbols"] > rules.max_symbols_per_word * n_words
    for n, most in rules.run_shares:
        over |= out[f"run_share_{n}"] > most
    return out | {"kept": ~over}


def repetition_report(docs: DataFrame, rules: RepetitionRules = RepetitionRules()) -> DataFrame:
    """One row per document with its measures, ``base_failed`` and the verdict ``kept``.

    Repeated rows are reported once each.  An empty or NULL text has no words and fails.  Columns besides ``doc_id``
    and ``text`` are ignored.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    shares = [*(f"run_share_{n}" for n, _ in rules.run_shares), "line_share"]
    flags = ["base_failed", "kept"]
    docs = with_text(docs)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in chunks(batches):
            found = _measure(texts, rules)
            columns = [pa.array(found[c], t) for names, t in ((counts, pa.int64()), (flags, pa.bool_()), (shares, pa.float64())) for c in names]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", *counts, *flags, *shares])

    schema = ", ".join([f"doc_id {docs.schema['doc_id'].dataType.simpleString()}", *(f"{c} long" for c in counts), *(f"{c} boolean" for c in flags), *(f"{c} double" for c in shares)])
    return docs.mapInArrow(measured, schema)


def keep_unrepetitive(docs: DataFrame, rules: RepetitionRules = RepetitionRules()) -> DataFrame:
    """The rows of ``docs``, all columns as they were, whose text passes the rules."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in chunks(batches):
            yield part.filter(pa.array(_measure(texts, rules)["kept"]))

    return docs.mapInArrow(kept, docs.schema)
