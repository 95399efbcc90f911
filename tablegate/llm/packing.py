"""Packs documents' tokens into training sequences of a fixed length, with little unused room.

Documents are cut only if they are longer than a sequence.  Pieces are dealt out evenly to groups; each group is packed
by best fit, largest first, and then improved by local search: exchanges and moves between underfull sequences that make
full ones fuller, until some are empty.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.llm.texts import slices, with_text
from tablegate.llm.tokens import ENCODED_BYTES, encoder
from tablegate.session import work_root

# Pieces packed together in one task.  A group wastes about one sequence, one in many thousand.
GROUP_PIECES = 60_000


def pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """The pieces of every document: ``doc_id, piece, start, length, ids_crc32``; ``end_id`` closes each document."""
    docs = with_text(docs)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, size_bytes=ENCODED_BYTES):
            ids, first = encoder(tokenizer).encode(part.column("text"))
            ids = np.insert(ids, first[1:], np.uint32(end_id))
            begin = first[:-1] + np.arange(part.num_rows)
            stop = first[1:] + np.arange(1, part.num_rows + 1)
            n = -(-(stop - begin) // capacity)
            row = np.repeat(np.arange(part.num_rows), n)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            start = piece * capacity
            length = np.minimum(capacity, (stop - begin)[row] - start)
            data, at = memoryview(ids.astype("<u4", copy=False)).cast("B"), 4 * (begin[row] + start)
            crc = [zlib.crc32(data[a:b]) for a, b in zip(at.tolist(), (at + 4 * length).tolist())]
            columns = [part.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.mapInArrow(cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item; items come largest first and go where they leave the least room."""
    where = np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin has room r
    n = 0
    for i, size in enumerate(lengths.tolist()):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            b, room, n = n, capacity, n + 1
        where[i] = b
        if room > size:
            if not by_room[room - size]:
                rooms |= 1 << room - size
            by_room[room - size].append(b)
    return where


def local_search(lengths: np.ndarray, where: np.ndarray, capacity: int) -> np.ndarray:
    """Empties bins by moving documents, exchanging one for one and two for one between underfull bins.

    Every step makes the fuller of two bins fuller, so the sum of squared fills grows.  The search ends when the total
    needs every bin, or when no such step is left.
    """
    where = where.copy()
    fill = np.bincount(where, lengths).astype(np.int64)
    fewest = -(-int(lengths.sum()) // capacity)
    while np.count_nonzero(fill) > fewest and _improve(lengths, where, fill, capacity):
        pass
    return np.unique(where, return_inverse=True)[1]


def _improve(lengths: np.ndarray, where: np.ndarray, fill: np.ndarray, capacity: int) -> bool:
    """Goes through the underfull bins, fullest first; each may give documents to one before it.  False if none could.

    ``reach[n]`` is the most that some bin can take for a document of ``n`` tokens that it gives back, ``reach[0]`` the
    most that it can take for nothing.  Later bins have more room, so the last one with such a document counts.
    """
    bins = np.flatnonzero((fill > 0) & (fill < capacity))
    bins = bins[np.argsort(-fill[bins], kind="stable")]
    items = np.flatnonzero(fill[where] < capacity)
    items = items[np.lexsort((-lengths[items], where[items]))]
    first, last = (np.searchsorted(where[items], bins, side) for side in ("left", "right"))
    reach = np.zeros(capacity + 1, np.int64)
    holder, given = np.full(capacity + 1, -1), np.full(capacity + 1, -1)
    improved = False
    for low, a, b in zip(bins.tolist(), first.tolist(), last.tolist()):
        own = items[a:b]
        size = lengths[own]
        if b - a > 2:  # no step needs a third document of one length, which leaves few in any bin
            needed = np.append([True, True], size[2:] != size[:-2])
            own, size = own[needed], size[needed]
        i, j = np.triu_indices(len(own), 1)
        out = np.concatenate([size, size[i] + size[j]])
        back = np.searchsorted(np.maximum.accumulate(reach), out)
        best = int(np.argmax(out - back))
        gain = int(out[best] - back[best])
        if gain <= 0:
            room = capacity - fill[low]
            reach[size], holder[size], given[size] = size + room, low, own
            reach[0], holder[0] = room, low
            continue
        to, returned = int(holder[back[best]]), int(given[back[best]])
        where[own[[best]] if best < len(own) else own[[i[best - len(own)], j[best - len(own)]]]] = to
        if returned >= 0:
            where[returned] = low
        fill[to] += gain
        fill[low] -= gain
        reach[holder == to] = 0  # both bins have changed and wait for the next round
        improved = True
    return improved


def pack(cut: DataFrame, capacity: int = 4096) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to the pieces; each sequence is filled from 0 without gaps.

    The pieces of a group are ordered by length and content before they are packed, so a task that runs again gives the
    same sequences.
    """
    work_root(cut.sparkSession)
    cut = cut.withColumn("tie", F.xxhash64(*cut.columns)).checkpoint()
    groups = max(1, -(-cut.count() // GROUP_PIECES))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        rows = pa.Table.from_batches(held).combine_chunks()
        length, tie = (rows.column(c).to_numpy() for c in ("length", "tie"))
        order = np.lexsort((tie, -length))
        rows, length = rows.take(pa.array(order)), length[order]
        where = local_search(length, best_fit(length, capacity), capacity)
        by_bin = np.argsort(where, kind="stable")
        before = np.cumsum(length[by_bin]) - length[by_bin]
        first = np.flatnonzero(np.diff(where[by_bin], prepend=-1))
        offset = np.empty(len(length), np.int64)
        offset[by_bin] = before - np.repeat(before[first], np.diff(np.append(first, len(length))))
        ids = where + (TaskContext.get().partitionId() << 40)
        rows = rows.drop_columns(["tie"]).append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offset))
        yield from rows.to_batches(max_chunksize=50_000)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cut.drop("tie").schema)
    return cut.repartition(groups, "tie").mapInArrow(packed, f"{schema}, sequence_id long, offset long")


def packed_sequences(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Every document's pieces with their place in a training sequence of at most ``capacity`` tokens.

    Empty and NULL texts take one place, that of ``end_id``.  Repeated rows are packed once each.  Columns besides
    ``doc_id`` and ``text`` are ignored.
    """
    return pack(pieces(docs, tokenizer, capacity, end_id), capacity)
