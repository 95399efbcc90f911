"""Token ids of whole texts, from a vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import os
from functools import lru_cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words remembered by each worker process, about 100 MB.
REMEMBERED = 500_000
# Texts encoded together, in bytes; the more there are, the fewer words are looked up twice.
ENCODED_BYTES = 4 << 20
# Unknown words given to the tokenizer at once, which bounds what it holds for them.
LEARNT_TOGETHER = 4_000


class WordEncoder:
    """Encodes texts word by word and remembers words.

    This holds for vocabularies that drop white space, so that a text's ids are those of its words in order.  Texts are
    split at ASCII white space only; a word may hold other white space, which the tokenizer then handles itself.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        if self._ids(["a b", "\n\ta  b "]) != [self._ids(["a"])[0] + self._ids(["b"])[0]] * 2:
            raise ValueError(f"{path} keeps white space; texts cannot be encoded word by word")
        # Words of late, and those of the time before; a word met again moves from the second to the first.
        self.known: dict[str, bytes] = {"": b""}
        self.before: dict[str, bytes] = {}
        # Ids that end a word, if the vocabulary marks them; they cut the ids of many words encoded as one text.
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

        # The same vocabulary for words known to be single pieces, which then needs no pattern to find pieces.
        from tokenizers import normalizers, pre_tokenizers

        whole = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        simple = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()]), pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.whole, self.simple = whole, simple
        probe = ["Plain WORDS été Straße , and marks ."]
        if self._pieces(probe[0]) != self._ids(probe)[0]:
            self.simple = whole

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _pieces(self, text: str) -> list[int]:
        """The ids of single pieces with spaces between them."""
        self.tokenizer.normalizer, self.tokenizer.pre_tokenizer = self.simple
        try:
            return self._ids([text])[0]
        finally:
            self.tokenizer.normalizer, self.tokenizer.pre_tokenizer = self.whole

    def _each(self, words: list[str]) -> None:
        for w, ids in zip(words, self._ids(words) if words else ()):
            self.known[w] = np.array(ids, "<u4").tobytes()

    def _together(self, words: list[str], text: str, pieces: int) -> None:
        """Encodes words as one ``text`` with spaces between their pieces, which is far faster."""
        letters = text.replace(" ", "").replace(".", "").replace(",", "")
        if not text or not (letters.isascii() or normalize("NFC", letters).lower().isalpha()):
            return self._each(words)  # letters that turn into several characters may be cut there
        ids = np.array(self._pieces(text), "<u4")
        end = np.flatnonzero(self.last[ids]) + 1
        if len(end) != pieces * len(words):  # a vocabulary that does not mark the ends of words
            return self._each(words)
        data, at, known = ids.tobytes(), 0, self.known
        for w, b in zip(words, (4 * end[pieces - 1 :: pieces]).tolist()):
            known[w] = data[at:b]
            at = b

    def _learn(self, new: list[str]) -> None:
        """Letters are one piece, and a point or comma after them another; other words are encoded one by one."""
        others = [w for w in new if not w.isalpha()]
        marked = [w for w in others if w[-1] in ".," and w[:-1].isalpha()]
        words = [w for w in new if w.isalpha()]
        self._together(words, " ".join(words), 1)
        self._together(marked, " ".join(marked).replace(".", " .").replace(",", " ,"), 2)
        self._each([w for w in others if not (w[-1] in ".," and w[:-1].isalpha())])

    def _look_up(self, words: list[str]) -> list[bytes]:
        """The ids of distinct words; unknown ones are learnt."""
        if len(self.known) > REMEMBERED // 2:
            self.known, self.before = {"": b""}, self.known
        found = list(map(self.known.get, words))
        missing = [i for i, ids in enumerate(found) if ids is None]
        new = []
        for i in missing:
            w = words[i]
            ids = self.before.get(w)
            if ids is None:
                new.append(w)
            else:
                self.known[w] = ids
        for i in range(0, len(new), LEARNT_TOGETHER):
            self._learn(new[i : i + LEARNT_TOGETHER])
        for i in missing:
            found[i] = self.known[words[i]]
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and where each text's begin, with the total at the end."""
        found = self._encode(texts)
        pa.default_memory_pool().release_unused()  # several workers share the memory of an executor
        return found

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
        encoded = words.flatten().dictionary_encode()
        found = self._look_up(encoded.dictionary.to_numpy(zero_copy_only=False).tolist())
        size = np.fromiter(map(len, found), np.int64, len(found)) // 4
        offset = np.concatenate([[0], np.cumsum(size)])
        lists = pa.LargeListArray.from_arrays(pa.array(offset), pa.array(np.frombuffer(b"".join(found), "<u4")))
        at = encoded.indices.to_numpy()
        before = np.concatenate([[0], np.cumsum(size[at])])
        first = words.offsets.to_numpy() - words.offsets[0].as_py()
        return lists.take(encoded.indices).flatten().to_numpy(), before[first]


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """One encoder for each worker process."""
    return WordEncoder(path)
