"""Removes every byte that lies in a long string which stands more than once in the corpus.

A full suffix array has an entry for each byte.  Here it is sparse: any string of ``length`` bytes contains an anchor, the
``gram`` of bytes with the smallest hash among those in it, and equal strings have the same anchor at the same place.  So
only suffixes at anchors are kept, sorted by their first ``gram`` bytes (by hash: order matters only between equals).
Around an anchor, the context spans all strings that have this anchor.  A context that stands twice is repeated as a whole;
contexts that only share the anchor, at the edges of matches, are compared string by string.

Batches arrive one after another.  Each gets its own sorted array, is merge-scanned against the levels there are, and
becomes a level; levels of equal size merge, so there are never more than about log2(batches) of them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.llm.filters import bit_filter, passes
from tablegate.llm.texts import Texts, chunks, mix, repeated, row_key, staged, with_text

# Bits of a packed number that hold a position; the rest hold the hash by which anchors are chosen.
_POSITION_BITS = np.uint64(34)
_POSITION = np.uint64((1 << 34) - 1)
# Filter of the contexts that matter: always 8 MB.
FILTER_BITS = 26
# Anchors that a task holds, 16 bytes each, to combine equal ones before they are dealt out.
COMBINED_ANCHORS = 500_000
# Contexts with one anchor that are compared in one task.
GROUP_CONTEXTS = 50_000


def anchors(flat: Texts, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """For each anchor: its text, the first string that has it (byte position), how many strings do, gram and context hash."""
    valid = np.zeros(len(flat.data) + 1, np.int64)
    long_enough = flat.end - flat.start >= length
    np.add.at(valid, flat.start[long_enough], 1)
    np.add.at(valid, flat.end[long_enough] - length + 1, -1)
    at = np.flatnonzero(np.cumsum(valid[:-1]))
    if not len(at):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    place = np.arange(len(flat.data) - gram + 1)
    grams = flat.hashes(place, place + gram)
    least = (grams >> _POSITION_BITS << _POSITION_BITS) | place.astype(np.uint64)
    span, width = 1, length - gram + 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
    anchor = (least[at] & _POSITION).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1)]))
    first, anchor = at[new], anchor[new]
    count = np.diff(np.append(new, len(at)))
    context = flat.hashes(first, first + count - 1 + length) ^ mix((anchor - first + 1).astype(np.uint64))
    return np.searchsorted(flat.start, first, "right") - 1, first, count, grams[anchor], context


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _counted(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Equal contexts as one row with their number, so that a text with very many copies is not sent for each of them."""
    gram, context = (np.concatenate(x) for x in zip(*parts))
    order = np.lexsort((context, gram))
    gram, context = gram[order], context[order]
    new = np.flatnonzero(np.concatenate([[True], (gram[1:] != gram[:-1]) | (context[1:] != context[:-1])]))
    return pa.RecordBatch.from_arrays([_signed(gram[new]), _signed(context[new]), pa.array(np.diff(np.append(new, len(gram))))], ["gram", "context", "n"])


class SuffixIndex:
    """A family of sparse suffix arrays: tables of ``gram, context, n``, bucketed and sorted by ``gram``.

    Tables with equal buckets are joined without moving their rows.  ``close`` drops the tables that this index made.
    """

    def __init__(self, spark: SparkSession, length: int = 200, gram: int = 64):
        self.spark, self.length, self.gram = spark, length, gram
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[tuple[int, str]] = []
        self.matches: list[DataFrame] = []

    def _array(self, rows: DataFrame) -> str:
        """Writes a sorted array of the distinct contexts; ``n`` says how often each stands."""
        name = f"suffixes_{uuid.uuid4().hex[:12]}"
        dealt = rows.repartition(self.buckets, "gram").groupBy("gram", "context").agg(F.sum("n").alias("n"))
        dealt.write.bucketBy(self.buckets, "gram").sortBy("gram").saveAsTable(name)
        return name

    def add(self, docs: DataFrame) -> None:
        """Takes in a batch of texts and notes the grams that stand twice because of it."""
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, a), (_, b) = self.levels.pop(), self.levels.pop()
            self.levels.append((2 * size, self._array(self.spark.table(a).union(self.spark.table(b)))))
            self._drop(a, b)
        length, gram = self.length, self.gram

        def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, rows = [], 0
            for _, texts in chunks(batches):
                held.append(anchors(Texts(texts), length, gram)[3:])
                rows += len(held[-1][0])
                if rows > COMBINED_ANCHORS:
                    yield _counted(held)
                    held, rows = [], 0
            if rows:
                yield _counted(held)

        new = self._array(docs.select("text").mapInArrow(sampled, "gram long, context long, n long"))
        suffixes = self.spark.table(new)
        found = suffixes.groupBy("gram").agg(F.sum("n").alias("n")).where("n > 1").select("gram")
        for _, level in self.levels:
            found = found.union(suffixes.join(self.spark.table(level), "gram", "left_semi").select("gram"))
        self.matches.append(staged(found.distinct(), "matches"))
        self.levels.append((1, new))

    def shared(self) -> DataFrame:
        """``gram, context, n, contexts`` of all grams that stand twice; ``contexts`` counts those with the same gram."""
        grams = self.matches[0]
        for more in self.matches[1:]:
            grams = grams.union(more)
        grams = grams.distinct()
        rows = [self.spark.table(level).join(grams, "gram", "left_semi") for _, level in self.levels]
        every = rows[0]
        for more in rows[1:]:
            every = every.union(more)
        every = staged(every.groupBy("gram", "context").agg(F.sum("n").alias("n")), "contexts")
        return every.join(every.groupBy("gram").agg(F.count(F.lit(1)).alias("contexts")), "gram")

    def _drop(self, *names: str) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")

    def close(self) -> None:
        self._drop(*(name for _, name in self.levels))
        self.levels = []


def _repeated_strings(groups: DataFrame, length: int) -> DataFrame:
    """``gram, context, from, to``: the strings of each context, counted from its first, that another context has too.

    ``groups`` holds contexts with their bytes.  Those with one gram meet in one task, in bounded numbers; the strings of a
    larger group are counted by their hashes instead.
    """

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["gram", "context", "from", "to", "string"]

        def strings(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            flat = Texts(rows.column("bytes").to_pylist())
            count = flat.end - flat.start - length + 1
            row = np.repeat(np.arange(flat.n), count)
            at = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            begin = flat.start[row] + at
            return row, at, flat.hashes(begin, begin + length)

        def result(rows: pa.Table, row, from_, to, string=None) -> pa.RecordBatch:
            key = [rows.column(c).combine_chunks().take(pa.array(row)) for c in ("gram", "context")]
            last = pa.nulls(len(row), pa.int64()) if string is None else _signed(string)
            return pa.RecordBatch.from_arrays([*key, pa.array(from_.astype(np.int32)), pa.array(to.astype(np.int32)), last], names)

        def whole(rows: pa.Table) -> Iterator[pa.RecordBatch]:
            """Compares complete groups; equal strings have equal grams, so several groups go together."""
            row, at, string = strings(rows)
            again = repeated(string)
            row, at = row[again], at[again]
            new = np.concatenate([[True], (row[1:] != row[:-1]) | (at[1:] != at[:-1] + 1)]) if len(row) else np.zeros(0, bool)
            start = np.flatnonzero(new)
            yield result(rows, row[start], at[start], at[np.append(start[1:], len(row))[: len(start)] - 1])

        held: pa.Table | None = None
        large = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = rows if held is None else pa.concat_tables([held, rows])
            gram = held.column("gram").to_numpy()
            cut = int(np.searchsorted(gram, gram[-1], "left"))
            if large is not None:
                n = int(np.searchsorted(gram, large, "right"))
                for at in range(0, n, 2000):
                    part = held.slice(at, min(2000, n - at))
                    row, place, string = strings(part)
                    yield result(part, row, place, place, string)
                held = held.slice(n)
                large, cut = (large, 0) if n == len(gram) else (None, max(0, cut - n))
            if cut > 5000:
                yield from whole(held.slice(0, cut))
                held, cut = held.slice(cut), 0
            if held.num_rows - cut > GROUP_CONTEXTS:
                if cut:
                    yield from whole(held.slice(0, cut))
                large, held = gram[-1], held.slice(cut)
        if held is not None and held.num_rows:
            if large is not None:
                for at in range(0, held.num_rows, 2000):
                    part = held.slice(at, 2000)
                    row, place, string = strings(part)
                    yield result(part, row, place, place, string)
            else:
                yield from whole(held)

    sorted_groups = groups.repartition("gram").sortWithinPartitions("gram")
    found = staged(sorted_groups.mapInArrow(compared, "gram long, context long, from int, to int, string long"), "strings")
    counted = found.where("string IS NOT NULL")
    twice = counted.groupBy("string").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("string")
    return found.where("string IS NULL").drop("string").union(counted.join(twice, "string", "left_semi").drop("string"))


def repeated_ranges(docs: DataFrame, length: int = 200, gram: int = 64, batches: int = 4) -> DataFrame:
    """``row, ranges``: the byte ranges, as ``from, to`` with ``to`` exclusive, of each text that stand elsewhere too.

    ``docs`` has ``row`` and ``text``.  Ranges may overlap.
    """
    index = SuffixIndex(docs.sparkSession, length, gram)
    for k in range(batches):
        index.add(docs.where(F.pmod(F.xxhash64("row"), F.lit(batches)) == k))
    shared = staged(index.shared(), "shared")
    index.close()

    # Contexts that share their gram with others, once each; a text is sampled anew rather than its anchors stored.
    edge = bit_filter(shared.where("contexts > 1").select("context"), FILTER_BITS)
    every = bit_filter(shared.select("context"), FILTER_BITS)

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = np.zeros(0, np.uint64)
        for _, texts in chunks(batches):
            flat = Texts(texts)
            _, first, count, grams, context = anchors(flat, length, gram)
            at = np.flatnonzero(passes(edge, context))
            at = at[np.unique(context[at], return_index=True)[1]]
            at = at[~np.isin(context[at], sent)]
            # What a task sent lately is not sent again; repeats do no harm.
            sent = np.concatenate([context[at], sent])[:200_000]
            data = flat.data.tobytes()
            found = [data[a : a + n - 1 + length] for a, n in zip(first[at].tolist(), count[at].tolist())]
            yield pa.RecordBatch.from_arrays([_signed(grams[at]), _signed(context[at]), pa.array(found, pa.binary())], ["gram", "context", "bytes"])

    partly = _repeated_strings(docs.select("text").mapInArrow(contexts, "gram long, context long, bytes binary"), length)
    # Strings 0 to the last of a context that stands twice are all repeated; -1 stands for the last.
    whole = shared.where("n > 1").select("gram", "context", F.lit(0).alias("from"), F.lit(-1).alias("to"))
    once = shared.where("n = 1").select("gram", "context")
    marks = staged(whole.union(partly.join(once, ["gram", "context"], "left_semi")), "marks")

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in chunks(batches):
            flat = Texts(texts)
            text, first, count, grams, context = anchors(flat, length, gram)
            at = np.flatnonzero(passes(every, context))
            columns = [part.column("row").take(pa.array(text[at])), _signed(grams[at]), _signed(context[at]), pa.array(first[at] - flat.start[text[at]]), pa.array(count[at].astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "gram", "context", "first", "count"])

    met = docs.select("row", "text").mapInArrow(places, "row long, gram long, context long, first long, count int").join(marks, ["gram", "context"])
    last = F.when(F.col("to") < 0, F.col("count") - 1).otherwise(F.col("to"))
    span = F.struct((F.col("first") + F.col("from")).alias("from"), (F.col("first") + last + length).alias("to"))
    return met.groupBy("row").agg(F.collect_set(span).alias("ranges"))


def remove_repeated_strings(docs: DataFrame, length: int = 200, gram: int = 64, batches: int = 4) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_bytes, n_removed, n_spans, kept``; ``kept`` holds the bytes that are left.

    A byte goes if it lies in a string of ``length`` bytes that also begins anywhere else, be it in the same text.  All
    copies go, and what is repeated is judged on the input.  Texts count as UTF-8; what is left may begin or end inside a
    character, so it is binary.  NULL texts are empty.  Rows that repeat id and text are copies of each other.
    """
    docs = with_text(docs).select("doc_id", "text", row_key("doc_id", "text").alias("row"))
    ranges = repeated_ranges(docs.select("row", "text"), length, gram, batches)

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in chunks(batches):
            rows = []
            for text, found in zip(texts, part.column("ranges").to_pylist()):
                kept, done, removed, spans = [], 0, 0, 0
                for r in sorted(found or (), key=lambda r: r["from"]):
                    if r["from"] > done or not spans:
                        kept.append(text[done : r["from"]])
                        spans += 1
                        done = r["from"]
                    removed += max(0, r["to"] - done)
                    done = max(done, r["to"])
                rows.append((len(text), removed, spans, b"".join([*kept, text[done:]])))
            n_bytes, n_removed, n_spans, kept = zip(*rows)
            columns = [part.column("doc_id"), *(pa.array(c, pa.int64()) for c in (n_bytes, n_removed, n_spans)), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = docs.join(ranges, "row", "left").select("doc_id", "text", "ranges")
    return joined.mapInArrow(cleaned, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary")
