"""Alignment of two tokenizers: which of their tokens cover the same bytes, and how often each pair does so.

Both id lists are cut into groups wherever tokens of both end at the same byte.  The texts of a slice are aligned
together: their tokens form one long list on each side, which both end where a text ends.
"""

from __future__ import annotations

import base64
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.llm.texts import slices, staged, with_text

# Texts whose links are counted together before the shuffle, in bytes; a longer text is a block of its own.
BLOCK_BYTES = 4 << 20
# Texts aligned together, in bytes.
SLICE_BYTES = 1 << 18
# How the byte-level vocabulary splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_SPACE = re.compile(r"\s{5000}")
_SPACE = "▁"
# Changed by every usual way to normalise a text.
_PROBE = "  Ａ ﬁ e\u0301 É\t x\u3000\n  "
# What follows an id in a list of groups.
_NEXT_TOKEN, _NEXT_SIDE, _NEXT_GROUP = range(3)


def common_cuts(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each side stand before each offset at which tokens of both end."""
    a_at, b_at = (dict(zip(ends.tolist(), range(1, len(ends) + 1))) for ends in (a_ends, b_ends))
    common = list(filter(b_at.__contains__, a_at))  # in order, as both dictionaries are
    return tuple(np.fromiter(map(at.__getitem__, common), np.int64, len(common)) for at in (a_at, b_at))


class Aligner:
    """Aligns texts under a byte-level vocabulary (as ranks) and a SentencePiece model."""

    def __init__(self, byte_ranks: str, piece_model: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        with open(byte_ranks, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.a = Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_file=piece_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(_SPACE, " ").encode() for i, p in enumerate(pieces)]
        if b"".join(self.b_bytes[i] for i in self.b.encode(_PROBE)) != (" " + _PROBE).encode():
            raise ValueError(f"{piece_model} changes texts before it encodes them")
        self.a_size, self.b_size = (np.fromiter(map(len, tokens), np.int64) for tokens in (sorted(ranks, key=ranks.get), self.b_bytes))
        self.n_ids = max(len(ranks), len(pieces))
        self.written = [f"{i}{mark}" for mark in ",|;" for i in range(self.n_ids)]

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[list[int]]]:
        """Both ids of every text, without those of texts that the second tokenizer does not read as the same bytes.

        These are the texts with the character that it writes for a space.
        """
        texts = ["" if _SPACE in t else t for t in texts]
        return [self._byte_level(" " + t if t else "") for t in texts], self.b.encode(texts, num_threads=1)

    def _byte_level(self, text: str) -> np.ndarray:
        if _LONG_SPACE.search(text):  # the encoder's own pattern matcher runs out of stack there
            parts = regex.findall(SPLIT_PATTERN, text)
            return np.fromiter(chain.from_iterable(self.a._encode_single_piece(p) for p in parts), np.uint32)
        return self.a.encode_to_numpy(text, disallowed_special=())

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray]:
        """For every text, its numbers of tokens, groups and links, and the groups as text; all links, each as one number."""
        lists = self.encode(texts)
        n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(texts)) for ids in lists)
        a, b = np.concatenate(lists[0]).astype(np.int64), np.fromiter(chain.from_iterable(lists[1]), np.int64, n_b.sum())
        a_ends, b_ends = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        a_cut, b_cut = common_cuts(a_ends, b_ends)

        # Two tokens overlap in one stretch without an end inside, so each end on either side closes one link.
        ends = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
        ends = ends[np.diff(ends, prepend=0) > 0]
        links = a[np.searchsorted(a_ends, ends)] << 32 | b[np.searchsorted(b_ends, ends)]
        text_a = np.cumsum(n_a)
        stop = np.append(0, a_ends)[text_a]
        link_stop, group_stop = np.searchsorted(ends, stop, "right"), np.searchsorted(a_cut, text_a, "right")

        # In writing, a group's first side stands after the second sides of earlier groups.
        a_size, b_size = np.diff(a_cut, prepend=0), np.diff(b_cut, prepend=0)
        order = np.empty(len(a) + len(b), np.int64)
        a_mark, b_mark = np.full(len(a), _NEXT_TOKEN), np.full(len(b), _NEXT_TOKEN)
        a_mark[a_cut - 1], b_mark[b_cut - 1] = _NEXT_SIDE, _NEXT_GROUP
        order[np.arange(len(a)) + np.repeat(b_cut - b_size, a_size)] = a + self.n_ids * a_mark
        order[np.arange(len(b)) + np.repeat(a_cut, b_size)] = b + self.n_ids * b_mark
        written = list(map(self.written.__getitem__, order.tolist()))
        token_stop = np.cumsum(n_a + n_b).tolist()
        groups = ["".join(written[i:j])[:-1] for i, j in zip([0, *token_stop], token_stop)]
        counts = np.stack([n_a, n_b, np.diff(group_stop, prepend=0), np.diff(link_stop, prepend=0)])
        return counts, groups, links


@lru_cache(maxsize=1)
def aligner(byte_ranks: str, piece_model: str) -> Aligner:
    """One aligner for each worker process."""
    return Aligner(byte_ranks, piece_model)


_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def aligned_texts(docs: DataFrame, byte_ranks: str, piece_model: str) -> DataFrame:
    """Every text's token groups under two tokenizers, and its links between their ids.

    Columns: ``doc_id``; ``n_a, n_b, n_groups, n_links``; ``groups`` (``a1,a2|b1;a3|b2``); ``block``, which is shared by
    texts counted together; ``links``, an index into the block's pairs for every link (little-endian unsigned 32-bit
    numbers); ``pairs``, the block's distinct pairs with their numbers of links, on its first row only.

    The texts get a space in front, which the second tokenizer adds by itself.  NULL and empty texts, and those that the
    two tokenizers do not read as the same bytes, have no tokens.  One row per row of ``docs``, repeated rows and NULL ids
    included; other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(byte_ranks, piece_model).align
        for part in slices(batches, size_bytes=BLOCK_BYTES):
            found = [align(small.column("text").to_pylist()) for small in slices(iter([part]), size_bytes=SLICE_BYTES)]
            counts = np.concatenate([c for c, _, _ in found], axis=1)
            groups = pa.array(chain.from_iterable(g for _, g, _ in found), pa.string())
            encoded = pa.array(np.concatenate([x for _, _, x in found])).dictionary_encode()
            del found
            pairs, at = encoded.dictionary.to_numpy(), encoded.indices.to_numpy()
            links = [x.tobytes() for x in np.split(at.astype("<u4"), np.cumsum(counts[3])[:-1])]
            listed = pa.StructArray.from_arrays([pa.array(pairs >> 32), pa.array(pairs & 0xFFFFFFFF), pa.array(np.bincount(at, minlength=len(pairs)))], ["a", "b", "n"])
            first = pa.ListArray.from_arrays(pa.array([0] + [len(pairs)] * part.num_rows, pa.int32()), listed)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *map(pa.array, counts), groups, pa.array([uuid.uuid4().hex] * part.num_rows), pa.array(links, pa.binary()), first],
                ["doc_id", *_COUNTS, "groups", "block", "links", "pairs"],
            )

    table = with_text(docs)
    counts = ", ".join(f"{c} bigint" for c in _COUNTS)
    schema = f"doc_id {table.schema['doc_id'].dataType.simpleString()}, {counts}, groups string, block string, links binary, pairs array<struct<a: bigint, b: bigint, n: bigint>>"
    return table.mapInArrow(run, schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Columns ``a, b, n, best``: links between two ids over all texts, and whether no id shares more links with ``b``."""
    counts = aligned.select(F.inline("pairs")).groupBy("a", "b").agg(F.sum("n").alias("n"))
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    return counts.join(most, "b").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best"))


def rated_texts(aligned: DataFrame) -> DataFrame:
    """Adds ``n_best``, a text's links to the id that shares most links with theirs, and ``count_sum``, the links that
    its links' pairs have in all texts together.

    ``aligned`` comes from ``aligned_texts`` and must have been written before, since blocks are named at random.  Counts
    return to the texts by block: only a block's distinct pairs are joined, however often it holds them.
    """
    texts = aligned.drop("pairs")
    pairs = aligned.select(F.col("block").alias("in_block"), F.posexplode("pairs").alias("at", "pair")).select("in_block", "at", "pair.a", "pair.b")
    rated = pairs.join(staged(pair_counts(aligned), "pair-counts"), ["a", "b"]).select("in_block", "at", "n", "best")

    def rate(block: pa.Table, counts: pa.Table) -> pa.Table:
        n, best = np.zeros(counts.num_rows, np.int64), np.zeros(counts.num_rows, np.int64)
        at = counts.column("at").to_numpy()
        n[at], best[at] = counts.column("n").to_numpy(), counts.column("best").to_numpy()
        links = [np.frombuffer(x, "<u4") for x in block.column("links").to_pylist()]
        found = [pa.array([int(values[x].sum()) for x in links], pa.int64()) for values in (best, n)]
        return block.drop_columns(["block", "links"]).append_column("n_best", found[0]).append_column("count_sum", found[1])

    schema = texts.drop("block", "links").schema.add("n_best", "long").add("count_sum", "long")
    return texts.groupBy("block").cogroup(rated.groupBy("in_block")).applyInArrow(rate, schema)
