"""Removes repeated passages: runs of consecutive sentences that another text, or the same one, had before.

A sentence goes if it lies in a run of whole sentences, of a minimum number of words, that is not the first of its kind.
The shortest such runs that begin or end with each sentence are hashed and joined over the whole corpus.  Any longer run
is covered by them, so one long sentence is found as well as many short lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.llm.texts import RangeHashes, Texts, chunks, row_key, staged, with_text

ENDS = np.zeros(256, bool)
ENDS[list(b".!?")] = True


def _sentences(flat: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First word and word after the last of each sentence, its byte position, and each text's first sentence."""
    start, end, first = flat.words()
    feeds = np.concatenate([[0], np.cumsum(flat.data == 10)])
    following = np.append(start[1:], len(flat.data) - 1)
    last = ENDS[flat.data[end - 1]] | (feeds[following] > feeds[end])
    stop = np.flatnonzero(last) + 1
    begin = np.concatenate([[0], stop[:-1]]).astype(np.int64) if len(stop) else stop
    return begin, stop, start[begin] if len(begin) else begin, np.searchsorted(begin, first)


def sentence_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """``doc_id, row, at, size, run``: the hashes of the shortest runs with ``min_words`` words from and up to each sentence.

    ``at`` is a run's first sentence and ``size`` its number of sentences.  A text with fewer words is a run as a whole.
    Letter case of A-Z and the kind of white space make no difference.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in chunks(batches):
            flat = Texts([t.lower() for t in texts])
            begin, stop, _, first = _sentences(flat)
            n = len(begin)
            of = np.repeat(np.arange(flat.n), np.diff(first))
            to = np.searchsorted(stop, begin + min_words)
            from_ = np.searchsorted(begin, stop - min_words, "right") - 1
            onward, back = np.flatnonzero(to < first[1:][of]), np.flatnonzero(from_ >= first[of])
            full = np.flatnonzero(np.diff(first))
            short = full[stop[first[1:][full] - 1] - begin[first[full]] < min_words]
            runs = np.concatenate([onward * n + to[onward], from_[back] * n + back, first[short] * n + first[1:][short] - 1])
            at, last = np.divmod(np.unique(runs), max(1, n))
            run = RangeHashes(flat.hashes(*flat.words()[:2]))(begin[at], stop[last])
            row = pa.array(of[at])
            places = [pa.array(x.astype(np.int32)) for x in (at - first[of[at]], last - at + 1)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id").take(row), part.column("row").take(row), *places, pa.array(run.view(np.int64))], ["doc_id", "row", "at", "size", "run"])

    return docs.mapInArrow(hashed, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, row long, at int, size int, run long")


def remove_repeated_passages(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, text, n_sentences, n_removed, n_spans``; ``text`` is what is left.

    The first of equal runs, by ``doc_id`` and place, stays.  A text of under ``min_words`` words goes if all of it repeats
    another text.  Rows that repeat both id and text count as one document and
    are treated alike.  NULL texts count as empty.  White space after a removed sentence goes with it.
    """
    docs = with_text(docs).select("doc_id", "text", row_key("doc_id", "text").alias("row"))
    runs = staged(sentence_runs(docs, min_words), "sentence-runs")
    place = F.struct("doc_id", "row", "at")
    repeated = runs.groupBy("run").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first")).where("n > 1").drop("n")
    later = runs.join(repeated, "run").where(~place.eqNullSafe(F.col("first"))).groupBy("row").agg(F.collect_set(F.struct("at", "size")).alias("runs"))

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in chunks(batches):
            _, _, at, first = _sentences(Texts(texts))
            offset, rows = 1, []
            for k, (text, runs) in enumerate(zip(texts, part.column("runs").to_pylist())):
                n = int(first[k + 1] - first[k])
                removed = np.zeros(n + 1, bool)
                for run in runs or ():
                    removed[run["at"] : run["at"] + run["size"]] = True
                spans = np.flatnonzero(removed[1:] != removed[:-1]) + 1
                spans = [0, *spans] if removed[0] else spans
                if len(spans):
                    edge = [*(at[first[k] : first[k + 1]] - offset), len(text)]
                    kept, done = [], 0
                    for a, b in zip(spans[0::2], spans[1::2]):
                        kept.append(text[done : edge[a]])
                        done = edge[b]
                    text_left = b"".join([*kept, text[done:]])
                else:
                    text_left = text
                rows.append((text_left, n, int(removed.sum()), len(spans) // 2))
                offset += len(text) + 1
            text, *counts = zip(*rows)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(text, pa.binary()).cast(pa.string()), *(pa.array(c, pa.int64()) for c in counts)], ["doc_id", "text", "n_sentences", "n_removed", "n_spans"])

    joined = docs.join(later, "row", "left").select("doc_id", "text", "runs")
    return joined.mapInArrow(cleaned, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, n_sentences long, n_removed long, n_spans long")
