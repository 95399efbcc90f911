"""Token groups and links of two tokenizers, compared with a plain count over all overlapping tokens."""

from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tablegate.llm import alignment
from tablegate.llm.jobs import vocabulary
from tablegate.llm.texts import staged

# Made-up texts: odd white space, special names, a character that one tokenizer reads as a space, and repeated texts.
TEXTS = ["The unaligned tokenisation, of words.", "", None, " two  spaces\n\n and\r\n\tlines \n", "<|endoftext|> <s>", "not▁here", "漢字 naïve 😀\x00\x1f x", "a\x1cb \x1c c", "word " * 3000, "z" * 5000, "a" + " " * 300_000 + "b\n", "it's I'll 12,345.67 ", "The unaligned tokenisation, of words."]


@pytest.fixture(scope="module")
def files():
    return vocabulary("byte_bpe_50k.tiktoken"), vocabulary("piece_bpe_32k.model")


def _brute_force(texts, files):
    """Per text: numbers of tokens, the groups as text, and all pairs of overlapping tokens."""
    first, second = Tokenizer.from_file(vocabulary("byte_bpe_50k.json")), SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    out = []
    for text in texts:
        if not text or "▁" in text:
            out.append((0, 0, "", []))
            continue
        whole = (" " + text).encode()
        # Each character of a byte-level token is one byte.
        a = [(i, len(first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, 1 if second.is_byte(i) else len(second.id_to_piece(i).replace("▁", " ").encode())) for i in second.encode(text)]
        owner_a, owner_b = ([k for k, (_, n) in enumerate(x) for _ in range(n)] for x in (a, b))
        assert len(owner_a) == len(owner_b) == len(whole)
        links = sorted(set(zip(owner_a, owner_b)))
        cuts = [p for p in range(1, len(whole) + 1) if p == len(whole) or owner_a[p - 1] != owner_a[p] and owner_b[p - 1] != owner_b[p]]
        groups = []
        for start, end in zip([0, *cuts], cuts):
            groups.append("|".join(",".join(str(x[k][0]) for k in sorted(set(o[start:end]))) for x, o in ((a, owner_a), (b, owner_b))))
        out.append((len(a), len(b), ";".join(groups), [(a[i][0], b[j][0]) for i, j in links]))
    return out


def test_groups_and_counts_equal_brute_force(spark, files, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 4000)  # several blocks
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "and words", "y")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, links string").repartition(3)
    found = alignment.rated_texts(staged(alignment.aligned_texts(docs, *files), "aligned"))
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    plain = _brute_force([r[1] for r in rows], files)
    count = Counter(pair for _, _, _, links in plain for pair in links)
    most = {}
    for (_, b), n in count.items():
        most[b] = max(n, most.get(b, 0))
    want = {
        i: (i, n_a, n_b, len(groups.split(";")) if groups else 0, len(links), groups, sum(count[p] == most[p[1]] for p in links), sum(count[p] for p in links))
        for (i, _, _), (n_a, n_b, groups, links) in zip(rows, plain)
    }
    assert {r.doc_id: tuple(r) for r in found.collect()} == want


def test_cuts_where_both_end():
    a_cut, b_cut = alignment.common_cuts(np.array([2, 5, 6]), np.array([3, 5, 6]))
    assert a_cut.tolist() == [2, 3] and b_cut.tolist() == [2, 3]


def test_no_texts(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.rated_texts(staged(alignment.aligned_texts(docs, *files), "aligned")).count() == 0
