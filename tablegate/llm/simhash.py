"""Near-duplicate documents by 64-bit SimHash fingerprints, found through anchor points.

A fingerprint is cut into segments.  Two fingerprints at most ``t`` bits apart agree in one segment up to that
segment's own threshold, by the pigeonhole principle.  Each segment has anchors: the words of a covering code, such
that every value lies within ``R`` bits of an anchor.  A fingerprint is copied to every anchor within ``R`` plus the
segment's threshold; the anchor nearest to one of two close values then holds both, and they are compared there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegate.llm.components import smallest_reachable
from tablegate.llm.texts import chunks, row_key, with_text
from tablegate.session import work_root

SEED = 42
# Shingles whose bits are counted at once.
_BLOCK = 1 << 16


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """The SimHash of a text: bit ``i`` is set if over half of its shingles' XXH64 values have bit ``i`` set.

    A-Z count as a-z.  A text with fewer words than ``shingle`` is one shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    end = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    start = np.concatenate([[0], end[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    start, end = start[:n].tolist(), end[min(shingle, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _BLOCK):
        values = [digest(joined[a:b], SEED) for a, b in zip(start[at : at + _BLOCK], end[at : at + _BLOCK])]
        bits = np.unpackbits(np.array(values, ">u8").view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n).view(">u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and the ``fingerprint`` as a signed long, one row per row of ``docs``."""
    docs = with_text(docs)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in chunks(batches):
            found = np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found)], ["doc_id", "fingerprint"])

    return docs.mapInArrow(hashed, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long")


@dataclass(frozen=True)
class Segment:
    """``width`` bits from bit ``shift`` on, in which close fingerprints differ in at most ``threshold`` bits.

    With a threshold, the anchors are the words of a linear code with ``check_bits`` parity bits, whose column for bit
    ``j`` is ``j % (2**check_bits - 1) + 1``.  Every nonzero syndrome is a column, so the covering radius is 1.
    """

    shift: int
    width: int
    threshold: int

    @property
    def check_bits(self) -> int:
        return (self.width + 1).bit_length() - 1

    def patterns(self) -> list[list[int]]:
        """For each syndrome, the bit patterns of weight ``threshold`` + 1 at most that lead to an anchor, lightest first."""
        columns = [j % ((1 << self.check_bits) - 1) + 1 for j in range(self.width)]
        found: list[list[int]] = [[] for _ in range(1 << self.check_bits)]
        layer = [(0, 0, 0)]
        for _ in range(self.threshold + 2):
            for mask, syndrome, _next in layer:
                found[syndrome].append(mask)
            layer = [(m | 1 << j, s ^ columns[j], j + 1) for m, s, k in layer for j in range(k, self.width)]
        return found

    def parity_masks(self) -> list[int]:
        """The bits whose parity gives each bit of the syndrome."""
        columns = [j % ((1 << self.check_bits) - 1) + 1 for j in range(self.width)]
        return [sum(1 << j for j, c in enumerate(columns) if c >> k & 1) for k in range(self.check_bits)]


# For 4 differing bits: two segments differ in more than one bit each only if the third agrees.
SEGMENTS = (Segment(0, 24, 1), Segment(24, 24, 1), Segment(48, 16, 0))


def _long(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _anchors(value: Column, masks: Column) -> Column:
    return F.transform(masks, lambda mask, i: F.struct(value.bitwiseXOR(mask).alias("anchor"), (i == 0).alias("home")))


def at_anchors(fingerprints: DataFrame, segments: tuple[Segment, ...]) -> DataFrame:
    """Copies each fingerprint to its anchors: ``anchor`` (tagged with its segment), ``fingerprint`` and ``home``.

    ``home`` marks the nearest anchor, where the fingerprint is compared with all others that came.
    """
    copies = []
    for tag, s in enumerate(segments):
        value = F.shiftrightunsigned("fingerprint", s.shift).bitwiseAND(F.lit(_long((1 << s.width) - 1)))
        if s.threshold:
            syndrome = sum((F.bit_count(value.bitwiseAND(F.lit(m))) % 2) * (1 << k) for k, m in enumerate(s.parity_masks()))
            patterns = F.array(*(F.array(*(F.lit(m).cast("long") for m in row)) for row in s.patterns()))
            masks = F.get(patterns, syndrome.cast("int"))
        else:
            masks = F.array(F.lit(0).cast("long"))
        copies.append(_anchors(value.bitwiseOR(F.lit(tag << 58)), masks))
    each = fingerprints.select("fingerprint", F.explode(F.array(*copies)).alias("copies"))
    return each.select("fingerprint", F.explode("copies").alias("c")).select("c.anchor", "fingerprint", "c.home")


def _labels_of_many(values: np.ndarray, bits: int) -> np.ndarray:
    """The first reachable position for each value of one large bucket.

    Every value is compared once with those not yet reached, so a tight group shrinks at the first comparison.
    """
    label = np.full(len(values), -1)
    left = np.arange(len(values))
    while len(left):
        root, left = left[0], left[1:]
        label[root] = root
        front = [root]
        while front and len(left):
            near = np.bitwise_count(values[left] ^ values[front.pop()]) <= bits
            if near.any():
                reached, left = left[near], left[~near]
                label[reached] = root
                front.extend(reached.tolist())
    return label


def _links(anchor: np.ndarray, value: np.ndarray, home: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the fingerprints of whole buckets which are at most ``bits`` apart; at most one per row."""
    first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    size = np.diff(np.append(first, len(anchor)))
    links = []
    for at in np.flatnonzero(size > 256):
        part = value[first[at] : first[at] + size[at]]
        links.append((part, part[_labels_of_many(part, bits)]))
    label = np.arange(len(anchor))
    rows = np.flatnonzero(home & (np.repeat(size, size) <= 256) & (np.repeat(size, size) > 1))
    of = np.repeat(np.arange(len(size)), size)[rows]
    for at in range(0, len(rows), 1 << 12):
        x, b = rows[at : at + (1 << 12)], of[at : at + (1 << 12)]
        n = size[b]
        x = np.repeat(x, n)
        y = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[b], n)
        near = (np.bitwise_count(value[x] ^ value[y]) <= bits) & (x != y)
        x, y = x[near], y[near]
        while (apart := label[x] != label[y]).any():
            low = np.minimum(label[x], label[y])[apart]
            np.minimum.at(label, x[apart], low)
            np.minimum.at(label, y[apart], low)
        linked = np.unique(np.concatenate([x, y]))
        links.append((value[linked], value[label[linked]]))
        label[linked] = linked
    if not links:
        return value[:0], value[:0]
    a, b = (np.concatenate(side) for side in zip(*links))
    return a[a != b], b[a != b]


def compare_at_anchors(copies: DataFrame, bits: int, most: int | None) -> DataFrame:
    """Compares the fingerprints of each anchor: rows ``a, b`` are links.

    An anchor with more than ``most`` rows is passed on instead: rows with ``anchor`` set hold its fingerprints.
    """

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(a, b, anchor=None):
            n = len(a)
            of = pa.nulls(n, pa.int64()) if anchor is None else pa.array(np.full(n, anchor))
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), of], ["a", "b", "anchor"])

        held: list[tuple[np.ndarray, ...]] = []
        large = None
        for batch in batches:
            anchor, value, home = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("anchor", "fingerprint", "home"))
            value = value.view(np.uint64)
            if large is not None:
                n = int(np.searchsorted(anchor, large, "right"))
                if n:
                    yield result(value[:n], value[:n], large)
                anchor, value, home = anchor[n:], value[n:], home[n:]
                if not len(anchor):
                    continue
                large = None
            held.append((anchor, value, home))
            anchor, value, home = (np.concatenate(x) for x in zip(*held))
            cut = int(np.searchsorted(anchor, anchor[-1], "left"))
            if cut > 1 << 16:
                yield result(*_links(anchor[:cut], value[:cut], home[:cut], bits))
                anchor, value, home = anchor[cut:], value[cut:], home[cut:]
                cut = 0
            if most is not None and len(anchor) - cut > most:
                if cut:
                    yield result(*_links(anchor[:cut], value[:cut], home[:cut], bits))
                large = anchor[-1]
                yield result(value[cut:], value[cut:], large)
                held = []
            else:
                held = [(anchor, value, home)]
        if held:
            yield result(*_links(*(np.concatenate(x) for x in zip(*held)), bits))

    return copies.mapInArrow(compared, "a long, b long, anchor long")


def linked_fingerprints(prints: DataFrame, bits: int = 4, segments: tuple[Segment, ...] = SEGMENTS, most: int = 20_000) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints at most ``bits`` apart.

    Within a bucket only enough links are kept to connect it, so their number follows the fingerprints, not the pairs.
    A bucket with over ``most`` rows is dealt out as pairs of blocks, each compared in a task of its own.
    """
    if sum(s.threshold + 1 for s in segments) <= bits or sum(s.width for s in segments) != 64:
        raise ValueError("the segments must cover 64 bits and their thresholds the number of differing bits")
    copies = at_anchors(prints.select("fingerprint").distinct(), segments)
    found = compare_at_anchors(copies.repartition("anchor").sortWithinPartitions("anchor"), bits, most).checkpoint()
    links = found.where("anchor IS NULL").select("a", "b")
    large = found.where("anchor IS NOT NULL").select("anchor", F.col("a").alias("fingerprint"))
    if not large.isEmpty():
        blocks = large.groupBy("anchor").agg(F.ceil(F.count(F.lit(1)) * 2 / F.lit(most)).cast("long").alias("blocks"))
        own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
        pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda j: F.least(own, j) * F.col("blocks") + F.greatest(own, j))
        dealt = large.join(blocks, "anchor").select(F.explode(F.array_distinct(pairs)).alias("pair"), "anchor", "fingerprint")
        dealt = dealt.select(F.xxhash64("anchor", "pair").alias("anchor"), "fingerprint", F.lit(True).alias("home"))
        links = links.union(compare_at_anchors(dealt.repartition("anchor").sortWithinPartitions("anchor"), bits, None).select("a", "b"))
    return links


def near_duplicates(docs: DataFrame, shingle: int = 4, bits: int = 4, segments: tuple[Segment, ...] = SEGMENTS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    Documents whose fingerprints differ in at most ``bits`` bits are linked; ``component_id`` is the smallest
    ``doc_id`` that can be reached over links.  Exact copies meet in one fingerprint before anything is compared.
    Texts without words share fingerprint 0.  A NULL ``doc_id`` is listed but never names a component.
    """
    work_root(docs.sparkSession)
    prints = fingerprints(docs, shingle).checkpoint()
    roots = smallest_reachable(linked_fingerprints(prints, bits, segments))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    grouped = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    names = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(names, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def first_of_each_group(docs: DataFrame, shingle: int = 4, bits: int = 4) -> DataFrame:
    """The rows of ``docs``, all columns as they were, without near copies.

    Of each group one row stays, that with the smallest ``doc_id``; NULL ids come last.  Rows are told apart by id and text,
    so that a NULL or repeated id takes no other row with it.  Of rows equal in both, one stays.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row_key("doc_id", "text").alias("row"))
    groups = near_duplicates(docs.select(key.alias("doc_id"), "text"), shingle, bits)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id.row").alias("kept_row")).distinct()
    single = docs.withColumn("kept_row", row_key("doc_id", "text")).join(kept, "kept_row", "left_semi")
    return single.dropDuplicates(["kept_row", "doc_id"]).select(*(F.col(f"`{c}`") for c in docs.columns))
