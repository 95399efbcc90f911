"""Encoding, packing and the token store against the tokenizer itself."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tablegate.llm import packing, token_store
from tablegate.llm.tokens import WordEncoder
from tablegate.session import scratch_path

TEXTS = [None, "", "  ", "Héllo World it's 42nd!!", "á ́b  x\x1cy", "<|endoftext|> ## #$ a<|endoftext|>b", "ΑΣ ΑΣ. İstanbul", "w " * 9000, "don't  we'll\r\n\x0bx"]


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


@pytest.fixture(scope="module")
def plain(vocabulary):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_word_by_word_equals_whole_text(vocabulary, plain):
    encoder = WordEncoder(vocabulary)
    texts = [*TEXTS, "Some, words. word.. .word a.b c,d; a., ., क़ ABC. İ.", "some İ words"]
    for _ in range(2):
        ids, first = encoder.encode(pa.array([" x", *texts])[1:])
        assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == [plain(t) for t in texts]


def test_many_new_words_reach_the_tokenizer_in_parts(vocabulary, plain, monkeypatch):
    encoder, sizes, learn = WordEncoder(vocabulary), [], WordEncoder._learn
    monkeypatch.setattr(WordEncoder, "_learn", lambda self, new: (sizes.append(len(new)), learn(self, new)))
    text = " ".join(f"{a}{b}{c}{d}" for a in "abcdefghij" for b in "klmnopqrst" for c in "uvwxyzabcd" for d in "efghijklmn")
    ids, _ = encoder.encode(pa.array([text]))
    assert ids.tolist() == plain(text)
    assert sum(sizes) == 10_000 and max(sizes) <= 4_000


def test_vocabulary_that_keeps_spaces_is_refused():
    folder = os.environ.get("TOKENIZER_DIR")
    if folder:
        with pytest.raises(ValueError):
            WordEncoder(os.path.join(folder, "byte_bpe_50k.json"))


def test_packed_sequences_hold_every_piece_once(spark, vocabulary, plain):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)] + [(None, "no id", 0), (1, "", 0)], "doc_id long, text string, length int")
    rows = packing.packed_sequences(docs, vocabulary).collect()
    expected = []
    for i, t in [*enumerate(TEXTS), (None, "no id"), (1, "")]:
        ids = [*plain(t), 1]
        expected += [(i, k // 4096, k, len(ids[k : k + 4096]), crc(ids[k : k + 4096])) for k in range(0, len(ids), 4096)]
    key = lambda r: tuple(-1 if v is None else v for v in r)
    assert sorted((tuple(r)[:5] for r in rows), key=key) == sorted(expected, key=key)
    for s in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == s), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 4096


def test_search_empties_bins():
    # Best fit leaves three bins for these; an exchange of one for one gives two full ones.
    lengths = np.array([6, 5, 4, 3, 1, 1])
    start = np.array([0, 1, 1, 0, 2, 2])
    assert len(set(packing.local_search(lengths, start, 10).tolist())) == 2
    rng = random.Random(3)
    for _ in range(30):
        lengths = np.sort(np.array([rng.randrange(1, 60) for _ in range(80)]))[::-1]
        first = packing.best_fit(lengths, 100)
        for start in (first, np.arange(80)):
            found = packing.local_search(lengths, start, 100)
            assert np.bincount(found, lengths).max() <= 100
            assert found.max() <= start.max()
            assert found.max() + 1 == -(-lengths.sum() // 100) or not better_steps(lengths, found, 100)


def better_steps(lengths, where, capacity):
    """Every move or exchange (one or two documents for none or one) that makes the fuller of two bins fuller."""
    fill = np.bincount(where, lengths)
    steps = []
    for low in range(len(fill)):
        own = np.flatnonzero(where == low).tolist()
        for out in [*([i] for i in own), *([i, j] for i in own for j in own if i < j)]:
            for to in range(len(fill)):
                if to != low and fill[to] >= fill[low]:
                    for back in [0, *lengths[where == to]]:
                        if 0 < lengths[out].sum() - back <= capacity - fill[to]:
                            steps.append((low, out, to, back))
    return steps


def test_search_of_many_short_documents():
    # 50 documents a bin: the exchange of two for one is needed here as well.
    lengths = np.array([3] * 33 + [2] * 50 + [1] * 17)
    where = np.arange(100) % 4
    found = packing.local_search(lengths, where, 54)
    assert np.bincount(found, lengths).max() <= 54 and not better_steps(lengths, found, 54) or found.max() + 1 == -(-lengths.sum() // 54)


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 62, 5000)).astype(np.uint64)
    assert sorted(token_store.hashed(token_store.perfect_hash(keys), keys)) == list(range(len(keys)))


def test_store_round_trip(spark, vocabulary, plain):
    rows = [(i * 7 - 20, t) for i, t in enumerate(TEXTS)] + [(None, "no id"), (1, "twice"), (1, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    folder = scratch_path(spark, "store")
    token_store.write_shards(docs, f"{folder}/shards", vocabulary, end_id=2, shard_text_bytes=4000)
    token_store.write_index(token_store.read_records(spark, f"{folder}/shards"), f"{folder}/index")
    found = token_store.stored_documents(spark, docs.select("doc_id"), f"{folder}/shards", f"{folder}/index").collect()
    key = lambda r: (r[0] is not None, r[0] or 0, r[1])
    start = 0
    for r in sorted(found, key=key):
        assert r.start == start
        start += r.n_tokens
    made = [(i, len(plain(t)) + 1, crc([*plain(t), 2])) for i, t in rows]
    assert sorted(((r.doc_id, r.n_tokens, r.ids_crc32) for r in found), key=key) == sorted(made, key=key)
    absent = spark.createDataFrame([(999,), (-19,)], "k long")
    assert token_store.lookup(absent, f"{folder}/index").count() == 0
    assert token_store.fetch_ids(spark, absent, f"{folder}/shards", f"{folder}/index").count() == 0
    wanted = spark.createDataFrame([(1,), (None,), (999,), (1,)], "k long")
    fetched = token_store.fetch_ids(spark, wanted, f"{folder}/shards", f"{folder}/index").collect()
    expected = [(i, [*plain(t), 2]) for i, t in rows if i in (1, None)]
    assert sorted(((r.doc_id, r.ids) for r in fetched), key=str) == sorted(expected, key=str)


def test_fetch_opens_only_the_shard_of_the_key(spark, vocabulary, plain, tmp_path):
    docs = spark.createDataFrame([(i, f"document {i} " * 50) for i in range(40)], "doc_id long, text string")
    folder = str(tmp_path)
    token_store.write_shards(docs, f"{folder}/shards", vocabulary, end_id=2, shard_text_bytes=4000)
    token_store.write_index(token_store.read_records(spark, f"{folder}/shards"), f"{folder}/index")
    one = spark.createDataFrame([(17,)], "k long")
    shard = token_store.lookup(one, f"{folder}/index").first().shard
    others = [p for p in (tmp_path / "shards").glob("part-*") if not p.name.startswith(f"part-{shard:05d}")]
    assert len(others) > 3
    for path in others:  # spoilt for the test: the first header promises far more ids than the file holds
        path.write_bytes(b"\xff" * 20)
        (path.parent / f".{path.name}.crc").unlink(missing_ok=True)
    assert [tuple(r) for r in token_store.fetch_ids(spark, one, f"{folder}/shards", f"{folder}/index").collect()] == [(17, [*plain("document 17 " * 50), 2])]


def test_empty_tables(spark, vocabulary):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.packed_sequences(docs, vocabulary).count() == 0
    folder = scratch_path(spark, "store")
    token_store.write_shards(docs, f"{folder}/shards", vocabulary, end_id=2)
    token_store.write_index(token_store.read_records(spark, f"{folder}/shards"), f"{folder}/index")
    assert token_store.stored_documents(spark, docs.select("doc_id"), f"{folder}/shards", f"{folder}/index").count() == 0
