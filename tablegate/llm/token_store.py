"""Token ids in raw binary shards, with a minimal perfect hash index from document keys to shard offsets.

A shard is a run of records in ascending ``doc_id`` order.  A record is a header (``doc_id`` as int64, number of ids as
uint32, uint32 flags: 1 if ``doc_id`` is NULL) and the ids as little-endian integers, two bytes each if the vocabulary
allows it, the end id last.  Spark's own writers and readers handle the files, so they may lie in any store Spark knows.

The index has one row for each bucket of keys: the bit arrays of a minimal perfect hash function, and slots in its
order with a fingerprint of the key, the shard and the offset.  A key is found with a few bit tests and one slot.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablegate.llm.texts import mix, slices, staged, with_text
from tablegate.llm.tokens import ENCODED_BYTES, encoder

HEADER = "<qII"
HEADER_BYTES = struct.calcsize(HEADER)
# The key under which documents with a NULL id are found.
KEY_OF_NULL = -(1 << 63)
BUCKET_KEYS = 50_000


def write_shards(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_bytes: int = 2, shard_text_bytes: int = 8 << 20) -> None:
    """Encodes every document and writes the shards; each holds the ids of about ``shard_text_bytes`` of text.

    A reading task holds several copies of a whole shard, so larger shards need larger executors.
    """
    docs = with_text(docs)
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, -(-total // shard_text_bytes))
    kind = f"<u{id_bytes}"

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, size_bytes=ENCODED_BYTES):
            ids, first = encoder(tokenizer).encode(part.column("text"))
            if len(ids) and ids.max() >> 8 * id_bytes:
                raise ValueError(f"an id needs more than {id_bytes} bytes")
            data = ids.astype(kind).tobytes()
            keys, first = part.column("doc_id").to_pylist(), first.tolist()
            out = [struct.pack(HEADER, key or 0, b - a + 1, key is None) + data[a * id_bytes : b * id_bytes] for key, a, b in zip(keys, first, first[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])

    # The line separator of the text writer is the end id, which closes each record.
    end = end_id.to_bytes(id_bytes, "little").decode("latin-1")
    ordered = docs.repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id", "text")
    encoded = ordered.mapInArrow(records, "record binary").select(F.col("record").cast("string"))
    encoded.write.option("lineSep", end).option("encoding", "ISO-8859-1").option("compression", "none").text(folder)


def _shard_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(paths)
    return files.withColumn("shard", F.regexp_extract("path", r"part-(\d+)", 1).cast("int"))


def read_records(spark: SparkSession, folder: str, id_bytes: int = 2) -> DataFrame:
    """Every record of the shards: ``shard, doc_id, offset, first_offset, before, n_tokens, ids_crc32``.

    ``offset`` is the record's place in the file, ``first_offset`` that of the first record with the same id, ``before``
    the number of ids in the shard before it.  ``ids_crc32`` covers the ids as 32-bit integers.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, content in zip(batch.column("shard").to_pylist(), batch.column("content")):
                data = memoryview(content.as_buffer())
                rows, at, before, last, first = [], 0, 0, None, 0
                while at < len(data):
                    key, n, null = struct.unpack_from(HEADER, data, at)
                    ids = np.frombuffer(data, f"<u{id_bytes}", n, at + HEADER_BYTES)
                    if (key, null) != last:
                        last, first = (key, null), at
                    rows.append((None if null else key, at, first, before, n, zlib.crc32(ids.astype("<u4"))))
                    at += HEADER_BYTES + n * id_bytes
                    before += n
                columns = list(zip(*rows)) or [()] * 6
                arrays = [pa.array([number] * len(rows), pa.int32()), *(pa.array(c, pa.int64()) for c in columns)]
                yield pa.RecordBatch.from_arrays(arrays, ["shard", "doc_id", "offset", "first_offset", "before", "n_tokens", "ids_crc32"])

    return _shard_files(spark, folder).select("shard", "content").mapInArrow(walk, "shard int, doc_id long, offset long, first_offset long, before long, n_tokens long, ids_crc32 long")


def perfect_hash(keys: np.ndarray) -> list[np.ndarray]:
    """Bit arrays of a minimal perfect hash function over distinct keys.

    Each level has two places for each key that is left; keys alone on their place set its bit, the others go on.
    """
    levels = []
    while len(keys):
        place = mix(keys + np.uint64(len(levels) + 1)) % np.uint64(2 * len(keys) + 1)
        alone = np.bincount(place.astype(np.int64), minlength=2 * len(keys) + 1) == 1
        levels.append(alone)
        keys = keys[~alone[place.astype(np.int64)]]
    return levels


def hashed(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The number of each key, from 0 on without gaps; keys outside the set get any number or -1."""
    number, before = np.full(len(keys), -1), 0
    open_ = np.arange(len(keys))
    for k, bits in enumerate(levels):
        place = (mix(keys[open_] + np.uint64(k + 1)) % np.uint64(len(bits))).astype(np.int64)
        found = bits[place]
        number[open_[found]] = before + np.cumsum(bits)[place[found]] - 1
        before += np.count_nonzero(bits)
        open_ = open_[~found]
    return number


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mix(keys ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(33)).astype(np.int32)


def _bucket(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def write_index(records: DataFrame, folder: str) -> None:
    """Builds the index over the shards' records, each bucket of keys in a task of its own."""
    keys = records.where("offset = first_offset").select(F.coalesce("doc_id", F.lit(KEY_OF_NULL)).alias("key"), "shard", "offset")
    keys = staged(keys, "record-keys")
    buckets = max(1, -(-keys.count() // BUCKET_KEYS))

    def build(rows: pa.Table) -> pa.Table:
        key = rows.column("key").to_numpy().view(np.uint64)
        levels = perfect_hash(key)
        order = np.argsort(hashed(levels, key))
        bits = [np.packbits(x).tobytes() for x in levels]
        columns = {"bucket": [rows.column("bucket")[0].as_py()], "buckets": [buckets], "sizes": [[len(x) for x in levels]], "bits": [bits]}
        columns |= {"fingerprint": [_fingerprint(key)[order]]} | {c: [rows.column(c).to_numpy()[order]] for c in ("shard", "offset")}
        return pa.table(columns, INDEX)

    made = keys.withColumn("bucket", _bucket(F.col("key"), buckets)).groupBy("bucket").applyInArrow(build, INDEX_DDL)
    made.write.parquet(folder)


INDEX_DDL = "bucket int, buckets int, sizes array<int>, bits array<binary>, fingerprint array<int>, shard array<int>, offset array<long>"
INDEX = pa.schema([
    ("bucket", pa.int32()), ("buckets", pa.int32()), ("sizes", pa.list_(pa.int32())), ("bits", pa.list_(pa.binary())),
    ("fingerprint", pa.list_(pa.int32())), ("shard", pa.list_(pa.int32())), ("offset", pa.list_(pa.int64())),
])


def lookup(keys: DataFrame, index: str) -> DataFrame:
    """``key, shard, offset`` of each distinct key of the one-column frame ``keys`` that the index holds.

    Unknown keys are dropped by their fingerprint; one in two thousand million passes and then fails at the record.
    """
    stored = keys.sparkSession.read.parquet(index)
    first = stored.select("buckets").first()
    key = F.coalesce(F.col(keys.columns[0]), F.lit(KEY_OF_NULL)).alias("key")
    wanted = keys.select(key).distinct().withColumn("bucket", _bucket(F.col("key"), first[0] if first else 1))

    def find(wanted: pa.Table, stored: pa.Table) -> pa.Table:
        out = pa.schema([("key", pa.int64()), ("shard", pa.int32()), ("offset", pa.int64())])
        if not wanted.num_rows or not stored.num_rows:
            return out.empty_table()
        row = {c: stored.column(c)[0] for c in stored.column_names}
        levels = [np.unpackbits(np.frombuffer(b.as_buffer(), np.uint8), count=n.as_py()).astype(bool) for b, n in zip(row["bits"], row["sizes"])]
        slots = {c: row[c].values.to_numpy() for c in ("fingerprint", "shard", "offset")}
        key = wanted.column("key").to_numpy()
        number = hashed(levels, key.view(np.uint64))
        known = (number >= 0) & (slots["fingerprint"][number] == _fingerprint(key.view(np.uint64)))
        return pa.table([key[known], slots["shard"][number[known]], slots["offset"][number[known]]], out)

    return wanted.groupBy("bucket").cogroup(stored.groupBy("bucket")).applyInArrow(find, "key long, shard int, offset long")


def fetch_ids(spark: SparkSession, keys: DataFrame, shards: str, index: str, id_bytes: int = 2) -> DataFrame:
    """The token ids of the documents with the given keys: ``doc_id, ids``, a row for each record of a repeated id.

    Only the shards to which the index points are opened, and in them only the records at the stored offsets.  Unknown keys
    give no row.  This is for a selection of documents; ``stored_documents`` goes through a whole store.
    """
    found = staged(lookup(keys, index), "found-keys")
    names = _shard_files(spark, shards).select("path", "shard").join(found.select("shard").distinct(), "shard", "left_semi")
    paths = [r.path for r in names.select("path").collect()]
    places = found.groupBy("shard").agg(F.sort_array(F.collect_list(F.struct("offset", "key"))).alias("places"))
    out = "doc_id long, ids array<int>"
    if not paths:
        return spark.createDataFrame([], out)

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, wanted in zip(batch.column("content"), batch.column("places").to_pylist()):
                data, keys, ids = memoryview(content.as_buffer()), [], []
                for place in wanted:
                    at, key = place["offset"], None if place["key"] == KEY_OF_NULL else place["key"]
                    while at < len(data):
                        stored, n, null = struct.unpack_from(HEADER, data, at)
                        if (None if null else stored) != key:
                            break
                        keys.append(key)
                        ids.append(np.frombuffer(data, f"<u{id_bytes}", n, at + HEADER_BYTES).astype(np.int32))
                        at += HEADER_BYTES + n * id_bytes
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return _shard_files(spark, paths).join(places, "shard").select("content", "places").mapInArrow(take, out)


def _shard_starts(records: DataFrame) -> DataFrame:
    """``shard, base``: the number of ids in all shards before each, summed over blocks of shards and then within them."""
    sizes = records.groupBy("shard").agg(F.sum("n_tokens").alias("size")).withColumn("block", F.floor(F.col("shard") / 1000))
    blocks = sizes.groupBy("block").agg(F.sum("size").alias("held"))
    blocks = blocks.select("block", (F.sum("held").over(Window.orderBy("block")) - F.col("held")).alias("start"))
    within = F.sum("size").over(Window.partitionBy("block").orderBy("shard")) - F.col("size")
    return sizes.withColumn("within", within).join(blocks, "block").select("shard", (F.col("start") + F.col("within")).alias("base"))


def stored_documents(spark: SparkSession, keys: DataFrame, shards: str, index: str, id_bytes: int = 2) -> DataFrame:
    """What the files hold for the given keys: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it, for which every shard is read once.  A repeated id gives a row for
    each of its records.
    """
    records = staged(read_records(spark, shards, id_bytes), "stored-records")
    found = lookup(keys, index).select("key", F.col("shard").alias("in_shard"), F.col("offset").alias("at"))
    same = (records["shard"] == found["in_shard"]) & (records["first_offset"] == found["at"]) & (F.coalesce("doc_id", F.lit(KEY_OF_NULL)) == found["key"])
    read = records.join(found, same).join(_shard_starts(records), "shard")
    return read.select("doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
