"""Finds benchmark questions in a corpus, also with other numbers, names and units.

Texts become templates: numbers, names and units turn into typed placeholders.  Runs of template words are joined by
their hash.  Where enough runs of a question stand in a row, the placeholders must agree: one value of the question
always stands for one value of the text, as when the same question was written with other parameters.  A text that keeps
nearly all values of the question is a copy of it, whatever the others say.

A capital letter at the start of a sentence may begin a name or not, so texts are read in both ways, and a third time word
for word, for questions that consist mostly of numbers, names and units or are short.  Each reading of a text is compared
with the same reading of the questions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.llm.filters import bit_filter, passes
from tablegate.llm.texts import RangeHashes, Texts, chunks, row_key, staged, windows

UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams pound pounds ounce ounces ton tons ml l litre litres liter liters "
    "gallon gallons second seconds minute minutes hour hours day days week weeks month months year years cent cents dollar dollars euro euros "
    "percent degree degrees kmh mph watt watts volt volts"
).split()

_NUMBER, _NAME, _UNIT = (np.uint64(k) for k in (1, 2, 3))
# A filter of the questions' runs, one bit for a hash: always 1 MB, whatever the questions' number.
FILTER_BITS = 23
# Values of more or fewer words shift what follows them; shifts that differ by up to half of this are one standing.
SHIFTS = 8
# A copy may have other values in this share of the question's places for values, and always in one.
CHANGED = 0.25
# The place of the reading word for word among the readings.
LITERAL = 2


def _byte_set(chars: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(chars)] = True
    return out


_DIGIT = _byte_set(b"0123456789")
_UPPER = _byte_set(bytes(range(65, 91)))
_LETTER = _byte_set(bytes([*range(65, 91), *range(97, 123), *range(128, 256)]))
_POINT = _byte_set(b".,")
_STOP = _byte_set(b".!?:;\"\n")
_JOINT = _byte_set(b" \t-")
_LOWER = np.arange(256, dtype=np.uint8) + 32 * _UPPER.astype(np.uint8)


Reading = tuple[np.ndarray, np.ndarray, np.ndarray]


def readings(texts: list[bytes]) -> list[Reading]:
    """For each word of the texts: its template hash, the hash of the value in its slot or 0, and the text's number.

    Words are runs of letters and digits; a point or comma between digits belongs to the number.  In the first reading a
    capital letter makes a name if no sentence begins there.  In the second it always does, and neighbouring names are
    one word.  In the third every word is plain.
    """
    flat = Texts(texts)
    data = flat.data
    digit = _DIGIT[data]
    inside = _LETTER[data] | digit
    inside[1:-1] |= _POINT[data[1:-1]] & digit[:-2] & digit[2:]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    start, end = edges[0::2], edges[1::2]
    flat.data = _LOWER[data]
    value = flat.hashes(start, end)
    doc = np.searchsorted(flat.start, start, "right") - 1
    digits = np.concatenate([[0], np.cumsum(digit)])
    stops = np.concatenate([[0], np.cumsum(_STOP[data])])
    number = digits[end] > digits[start]
    before = np.concatenate([[0], end[:-1]]) if len(end) else end
    capital = _UPPER[data[start]] & ~number
    units = Texts([u.encode() for u in UNITS])
    unit = np.isin(value, units.hashes(units.start, units.end)) & np.concatenate([[False], number[:-1]])[: len(number)]

    def read(name: np.ndarray) -> Reading:
        slot = np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], np.uint64(0))
        return np.where(slot > 0, slot, value), np.where(slot > 0, value, np.uint64(0)), doc

    word, slot, _ = read(capital)
    other = np.concatenate([[0], np.cumsum(~_JOINT[data])])
    name = word == _NAME
    goes_on = name & np.concatenate([[False], name[:-1]])[: len(name)] & (other[start] == other[before])
    head = np.flatnonzero(~goes_on)
    whole = RangeHashes(value)(head, np.append(head[1:], len(value))) if len(head) else value
    return [read(capital & (stops[start] == stops[before])), (word[head], np.where(name[head], whole, slot[head]), doc[head]), (value, np.zeros(len(value), np.uint64), doc)]


def template_runs(texts: DataFrame, n: int, shorter: Iterable[int], only: np.ndarray | None = None) -> DataFrame:
    """``key, reading, at, run, slots`` for each run of ``n`` template words in ``texts`` (columns ``key, text``).

    Half of a run's words are plain.  Word for word, there are also runs of the ``shorter`` numbers of words.  With
    ``only``, the runs that pass this filter.  Without, shorter runs must be whole texts, and texts are read word for word
    only if the first reading leaves out over half of their runs.  Runs of different readings differ.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, some in chunks(batches):
            for reading, (word, slot, doc) in enumerate(readings(some)):
                first = np.searchsorted(doc, np.arange(len(some) + 1))
                plain = np.concatenate([[0], np.cumsum(slot == 0)])
                for size in [n, *shorter] if reading == LITERAL else [n]:
                    run = windows(word, size) + np.uint64(reading)
                    good = (doc[: len(run)] == doc[size - 1 :][: len(run)]) & (2 * (plain[size:][: len(run)] - plain[: len(run)]) >= size)
                    if only is not None:
                        good &= passes(only, run)
                    elif size < n:
                        good &= np.diff(first)[doc[: len(run)]] == size
                    elif reading == 0:
                        templates = np.bincount(doc[: len(run)][good], minlength=len(some))
                    elif reading == LITERAL:
                        good &= (2 * templates < np.diff(first) - n + 1)[doc[: len(run)]]
                    at = np.flatnonzero(good)
                    slots = slot[at[:, None] + np.arange(size)].reshape(-1) if len(at) else slot[:0]
                    flat = pa.ListArray.from_arrays(pa.array(np.arange(0, len(slots) + 1, size, dtype=np.int32)), pa.array(slots.view(np.int64)))
                    columns = [part.column("key").take(pa.array(doc[at])), pa.array(np.full(len(at), reading, np.int32)), pa.array(at - first[doc[at]]), pa.array(run[at].view(np.int64)), flat]
                    yield pa.RecordBatch.from_arrays(columns, ["key", "reading", "at", "run", "slots"])

    return texts.mapInArrow(hashed, f"key {texts.schema['key'].dataType.simpleString()}, reading int, at long, run long, slots array<long>")


def _found_rows(docs: DataFrame, questions: DataFrame, run_words: int, min_share: float) -> DataFrame:
    """``key, item_id, n_runs, size`` for each standing of a question; ``key`` has the ``doc_id`` and the row's content hash."""
    items = questions.select(F.col("item_id").alias("key"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    asked = template_runs(items, run_words, range(1, run_words))
    shorter = [r[0] for r in asked.select(F.size("slots").alias("words")).where(F.col("words") < run_words).distinct().collect()]
    passing = bit_filter(asked.select("run"), FILTER_BITS)
    asked = asked.select(F.col("key").alias("item_id"), "reading", F.col("at").alias("item_at"), "run", F.col("slots").alias("item_slots"))
    sizes = asked.groupBy("item_id", "reading").agg(F.count_distinct("item_at").alias("size"))
    keyed = docs.select(F.struct("doc_id", row_key("doc_id", "text").alias("row")).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    met = template_runs(keyed, run_words, shorter, passing).drop("reading").join(asked, "run").withColumn("shift", F.col("at") - F.col("item_at"))
    met = staged(met, "question-runs")
    # Equal shifts, and near ones in two overlapping divisions, so that no border parts them in both.
    near = [F.floor((F.col("shift") + k) / SHIFTS) for k in (0, SHIFTS // 2)]
    met = met.withColumn("shift", F.explode(F.array(*(F.struct(F.lit(k).alias("by"), x.alias("value")) for k, x in enumerate([F.col("shift"), *near])))))
    # The same question may stand in a text several times, with other values; each standing is judged by itself.
    standing = ["key", "item_id", "reading", "shift"]
    counted = met.groupBy(standing).agg(F.count_distinct("item_at").alias("n_runs"))
    slots = met.select(*standing, "item_at", F.posexplode(F.arrays_zip("item_slots", "slots")).alias("i", "s")).where("s.slots <> 0")
    # Runs overlap, so each place of the question is met several times.
    places = slots.groupBy(*standing, F.col("s.item_slots").alias("value"), (F.col("item_at") + F.col("i")).alias("place")).agg(
        F.min("s.slots").alias("least"), F.max("s.slots").alias("most"), F.bool_or(F.col("s.slots") == F.col("s.item_slots")).alias("same"))
    values = places.groupBy(*standing, "value").agg((F.min("least") < F.max("most")).alias("differs"), F.count_if(~F.col("same")).alias("changed"), F.count(F.lit(1)).alias("places"))
    judged = values.groupBy(standing).agg(F.bool_or("differs").alias("clashes"), F.sum("changed").alias("changed"), F.sum("places").alias("places"))
    other = judged.where(F.col("clashes") & (F.col("changed") > F.greatest(F.lit(1), CHANGED * F.col("places"))))
    found = counted.join(other, standing, "left_anti").join(sizes, ["item_id", "reading"]).where(F.col("n_runs") >= min_share * F.col("size"))
    return found.select("key", "item_id", "n_runs", "size")


def contaminated(docs: DataFrame, questions: DataFrame, run_words: int = 8, min_share: float = 0.5) -> DataFrame:
    """``doc_id, item_id, n_runs, share``: the questions that stand in each document, and how much of them.

    ``questions`` has ``item_id`` and ``text``.  A question counts if at least ``min_share`` of its runs of ``run_words``
    template words follow each other in a document as they do in the question, in one of the readings.  Their slots must be
    consistent, or nearly all hold the question's own values.  A few words more or less between them do no harm.
    Questions shorter than a run count if all their words stand in a row.  NULL and empty texts match nothing.  Repeated
    rows give one result.
    """
    found = _found_rows(docs, questions, run_words, min_share)
    best = found.groupBy("key.doc_id", "item_id").agg(F.max(F.struct((F.col("n_runs") / F.col("size")).alias("share"), "n_runs")).alias("best"))
    return best.select("doc_id", "item_id", "best.n_runs", "best.share")


def without_contaminated(docs: DataFrame, questions: DataFrame, run_words: int = 8, min_share: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns as they were, in which no question stands.

    Rows are told apart by id and text, so that a NULL or repeated id takes no other row with it.
    """
    found = _found_rows(docs, questions, run_words, min_share).select(F.col("key.row").alias("found_row")).distinct()
    return docs.join(found, row_key("doc_id", "text") == F.col("found_row"), "left_anti")
