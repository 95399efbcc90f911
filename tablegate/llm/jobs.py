"""Ready-made jobs over a folder with the tables ``documents``, ``labels``, ``benchmark`` and ``conversations``.

Each takes ``(spark, folder)`` and returns one row per document, or per piece or finding, with the digests by which
results are compared between runs.  Tokenising jobs find their vocabulary in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.llm import (
    alignment,
    contamination,
    line_spread,
    packing,
    pieces,
    prefix_trie,
    quality_model,
    quality_rules,
    secrets,
    sentence_spans,
    simhash,
    substrings,
    token_store,
)
from tablegate.llm.texts import staged
from tablegate.session import scratch_path
from tablegate.sources.tables import read_table


def vocabulary(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def default_vocabulary() -> str:
    """The vocabulary that packing and the token store use."""
    return vocabulary("word_bpe_49k.json")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 4-word shingles, at most 4 differing bits."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=4, bits=4)


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is left without strings of 200 bytes that the corpus repeats."""
    found = substrings.remove_repeated_strings(read_table(spark, folder, "documents"), length=200)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts of the base kinds, a digest of their spans, and all spans."""
    found = secrets.find_secrets(read_table(spark, folder, "documents"))
    kinds = [r.kind for r in secrets.BASE_RULES]
    counts = [F.size(F.filter("secrets", _of_kind(k))).cast("long").alias(f"n_{k}") for k in kinds]
    base = F.filter("secrets", lambda s: s["kind"].isin(kinds))
    return found.select("doc_id", *counts, F.sha2(secrets.span_list(base), 256).alias("base_sha256"), secrets.span_list(F.col("secrets")).alias("spans"))


def _of_kind(kind: str):
    return lambda s: s["kind"] == kind


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark questions that stand in documents, also with other names, numbers and units."""
    return contamination.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return sentence_spans.remove_repeated_passages(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 4096 tokens."""
    return packing.packed_sequences(read_table(spark, folder, "documents"), default_vocabulary(), capacity=4096, end_id=1)


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every document's token ids to binary shards with a key index, and reads them back through it."""
    docs = read_table(spark, folder, "documents")
    store = scratch_path(spark, "token-store")
    token_store.write_shards(docs, f"{store}/shards", default_vocabulary(), end_id=2)
    token_store.write_index(token_store.read_records(spark, f"{store}/shards"), f"{store}/index")
    return token_store.stored_documents(spark, docs.select("doc_id"), f"{store}/shards", f"{store}/index")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, from a model fitted to the labels of four fifths of the ids."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    found = quality_model.scored(docs, quality_model.fit_on(docs, labels))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that stand on eight or more sites."""
    return line_spread.remove_boilerplate(read_table(spark, folder, "documents")).select("doc_id", "text", "n_removed_lines")


def repetition_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures of every document and whether it passes the quality rules."""
    return quality_rules.repetition_report(read_table(spark, folder, "documents"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's SentencePiece ids, and a digest of the text they decode to."""
    found = pieces.encoded_pieces(read_table(spark, folder, "documents"), vocabulary("piece_bpe_32k.model"))
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary line up in every document."""
    docs = read_table(spark, folder, "documents")
    aligned = alignment.aligned_texts(docs, vocabulary("byte_bpe_50k.tiktoken"), vocabulary("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    found = alignment.rated_texts(staged(aligned.withColumn("groups", digest), "aligned-texts"))
    return found.withColumnRenamed("groups", "groups_sha256")


def conversation_trie(spark: SparkSession, folder: str) -> DataFrame:
    """The tree of all conversation beginnings, after each conversation has taken over up to 8 turns from a near one."""
    turns = prefix_trie.numbered_turns(read_table(spark, folder, "conversations"))
    shared = F.crc32(F.col("conv_id").cast("string")) % 9
    branched = prefix_trie.branched(turns, F.col("conv_id") - F.col("conv_id") % 5, shared)
    return prefix_trie.prefix_nodes(branched)
