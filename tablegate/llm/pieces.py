"""Encoding with a SentencePiece model of merges, through a table of every prefix's last piece.

Merging always joins the best neighbours first, so a text is encoded as ``[..., p, q]`` exactly if every two
neighbours stay apart when they are encoded alone.  The last piece of every prefix is thus unique: of the pieces that end
there, the one that is compatible with the last piece of what stands before it.  An automaton finds the pieces, the table
fills from left to right, and the ids are read off from the end.  The time is linear in the text, however long it is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablegate.llm.texts import slices, with_text

SPACE = "▁"
# Words remembered by each worker process, in two generations; about 100 MB.
REMEMBERED = 500_000
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_NEVER = float("-inf")


class PieceEncoder:
    """Ids of texts under a model of merges with a piece for every byte, as its own library gives them."""

    def __init__(self, path: str):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        ids = range(self.model.get_piece_size())
        self.piece = [self.model.id_to_piece(i) for i in ids]
        special = [self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i) for i in ids]
        self.byte_ids = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.score = {p: self.model.get_score(i) for i, p in enumerate(self.piece) if not special[i]}
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.score) or not all(map(self.model.is_byte, self.byte_ids)):
            raise ValueError(f"{path} has pieces across words or none for single bytes")
        self.merges: dict[int, list[tuple[float, str, str]]] = {}
        self.apart: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for i, p in enumerate(self.piece):
            if not special[i] and self._merge(i):
                self.automaton.add_word(p, (i, len(p)))
        self.automaton.make_automaton()
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def _merge(self, i: int) -> bool:
        """Records how piece ``i`` grows: each merge's score, and the first and last part after it.

        False if its characters end as other pieces, so that no text is ever encoded with it.
        """
        parts = list(self.piece[i])
        steps = [(_NEVER, parts[0], parts[-1])]
        while len(parts) > 1:
            best, at = max((self.score.get(a + b, _NEVER), -k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if best == _NEVER:
                return False
            parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
            steps.append((best, parts[0], parts[-1]))
        self.merges[i] = steps
        return True

    def compatible(self, left: int, right: int) -> bool:
        """Whether two pieces side by side stay as they are: no part of one is ever merged with a part of the other."""
        known = self.apart.get((left, right))
        if known is None:
            if len(self.apart) > 4 * REMEMBERED:
                self.apart.clear()
            known = self.apart[left, right] = self._stay_apart(self.merges[left], self.merges[right])
        return known

    def _stay_apart(self, left: list, right: list) -> bool:
        i = j = 1
        while True:
            across = self.score.get(left[i - 1][2] + right[j - 1][1], _NEVER)
            a = left[i][0] if i < len(left) else _NEVER
            b = right[j][0] if j < len(right) else _NEVER
            if across > a and across >= b:  # of equal scores, the leftmost merge comes first
                return False
            if a == b == _NEVER:
                return True
            if a >= b:
                i += 1
            else:
                j += 1

    def word_ids(self, word: str) -> list[int]:
        """The ids of a word whose spaces are written as in the vocabulary; nothing is put before it."""
        last = [-1] * (len(word) + 1)
        size = [1] * (len(word) + 1)
        for end, (piece, n) in self.automaton.iter(word):
            if last[end + 1] < 0:
                before = last[end + 1 - n]
                if before < 0 or self.compatible(before, piece):
                    last[end + 1], size[end + 1] = piece, n
        ids, at = [], len(word)
        while at:
            if last[at] < 0:  # a character without a piece
                ids += [self.byte_ids[b] for b in reversed(word[at - 1].encode())]
            else:
                ids.append(last[at])
            at -= size[at]
        return ids[::-1]

    def _learn(self, word: str) -> bytes:
        if len(self.known) > REMEMBERED // 2:
            self.known, self.before = {}, self.known
        found = self.before.get(word)
        if found is None:
            found = np.array(self.word_ids(word), "<u4").tobytes()
        self.known[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit numbers, without begin and end."""
        if not text:
            return b""
        words = _WORD.findall(SPACE + text.replace(" ", SPACE))
        return b"".join([self.known.get(w) or self._learn(w) for w in words])


@lru_cache(maxsize=1)
def encoder(path: str) -> PieceEncoder:
    """One encoder for each worker process."""
    return PieceEncoder(path)


def encoded_pieces(docs: DataFrame, model: str) -> DataFrame:
    """Every text's ids, with begin and end, and the text that the model decodes from them.

    Columns ``doc_id, ids, decoded``; ``ids`` holds little-endian unsigned 32-bit numbers.  One row per row of ``docs``,
    repeated rows and NULL ids included; NULL texts count as empty and have the begin and end ids only.  Other columns of
    ``docs`` are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(model)
        begin, end = (np.array([i], "<u4").tobytes() for i in (pieces.model.bos_id(), pieces.model.eos_id()))
        for part in slices(batches):
            ids = [begin + pieces.encode(t) + end for t in part.column("text").to_pylist()]
            decoded = [pieces.model.decode(np.frombuffer(i, "<u4").tolist()) for i in ids]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    table = with_text(docs)
    return table.mapInArrow(run, f"doc_id {table.schema['doc_id'].dataType.simpleString()}, ids binary, decoded string")
