"""The tree of conversation beginnings: which first turns conversations share, and what sharing them saves.

A turn is known by two hashes and its length.  Turns are laid out in blocks of columns, and one ``ROLLUP`` over a block's
columns groups the conversations by each of its beginnings at once.  A block's groups are also keyed by the beginning
before the block, so that conversations of any length take a single pass.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablegate.llm.texts import staged

# Turns in one block of columns.
WIDTH = 8
_KEY = ["depth", "key_a", "key_b"]


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """Columns ``conv_id, position, turn``: every conversation's turns from position 1, in the order of ``turn``.

    NULL turn numbers come first, and turns of the same number are ordered by a hash of their content.  Repeated rows are
    turns of their own.  A NULL role or text counts as empty.  Rows without a conversation id are left out, as are other
    columns.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.struct(F.xxhash64(role, text).alias("a"), F.xxhash64(text, role).alias("b"), F.octet_length(text).cast("long").alias("bytes"))
    turns = conversations.where("conv_id is not null").select("conv_id", F.col("turn").alias("number"), turn.alias("turn"))
    order = Window.partitionBy("conv_id").orderBy(F.col("number").asc_nulls_first(), "turn")
    return turns.select("conv_id", F.row_number().over(order).cast("long").alias("position"), "turn")


def branched(turns: DataFrame, origin: Column, shared: Column) -> DataFrame:
    """Replaces the first ``shared`` turns of every conversation by those of the conversation ``origin``.

    Both are expressions of ``conv_id``.  If the origin is shorter, all its turns are taken, and none if it is absent.
    Every conversation also gets a position 0 without a turn, since nothing else may be left of it.
    """
    ids = turns.select("conv_id").distinct().select("conv_id", origin.alias("origin"), shared.cast("long").alias("shared"))
    first = turns.select(F.col("conv_id").alias("origin"), "position", "turn")
    taken = ids.join(first, "origin").where("position <= shared").select("conv_id", "position", "turn")
    kept = ids.join(taken.groupBy("conv_id").agg(F.count(F.lit(1)).alias("taken")), "conv_id", "left").select("conv_id", "shared", F.coalesce("taken", F.lit(0)).alias("taken"))
    own = turns.join(kept, "conv_id").where("position > shared").select("conv_id", (F.col("position") - F.col("shared") + F.col("taken")).alias("position"), "turn")
    start = ids.select("conv_id", F.lit(0).cast("long").alias("position"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"))
    return taken.union(own).union(start)


def _hashes(position: Column, turn: Column) -> tuple[Column, Column]:
    """Two hashes of a turn at its place; those of all turns of a beginning, joined by exclusive or, are its key."""
    none = F.lit(0).cast("long")
    return tuple(F.when(turn.isNull(), none).otherwise(F.xxhash64(*order)) for order in ((position, turn), (turn, position)))


def _blocks(turns: DataFrame) -> DataFrame:
    """One row for each conversation and block: the key of what stands before the block, and its turns ``t1`` to ``t8``."""
    before = Window.partitionBy("conv_id").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    a, b = _hashes(F.col("position"), F.col("turn"))
    keyed = turns.select("*", a.alias("a"), b.alias("b")).select(
        "conv_id", "position", "turn",
        F.expr(f"greatest(position - 1, 0) div {WIDTH}").alias("block"),
        *(F.coalesce(F.bit_xor(h).over(before), F.lit(0)).alias(f"prior_{h}") for h in "ab"),
    )
    first = F.col("position") == F.col("block") * WIDTH + 1
    return keyed.groupBy("conv_id", "block").agg(
        *(F.coalesce(F.max(F.when(first, F.col(c))), F.lit(0)).alias(c) for c in ("prior_a", "prior_b")),
        *(F.max(F.when(F.col("position") == F.col("block") * WIDTH + k, F.col("turn"))).alias(f"t{k}") for k in range(1, WIDTH + 1)),
    )


BEGINNINGS_SQL = """
SELECT block, prior_a, prior_b, {turns}, {aggregates}
FROM {{blocks}}
GROUP BY block, prior_a, prior_b, ROLLUP ({turns})
HAVING {filled} = {width} - bit_count(grouping_id()) AND (block = 0 OR t1 IS NOT NULL)
"""


def _beginnings(blocks: DataFrame, aggregates: str) -> DataFrame:
    """The aggregates over the conversations of each beginning, with its depth and key, its last turn and parent's key.

    A group counts if it has a turn in every column that it is grouped by; the empty beginning counts in the first block.
    """
    names = [f"t{k}" for k in range(1, WIDTH + 1)]
    filled = " + ".join(f"int({t} IS NOT NULL)" for t in names)
    sql = BEGINNINGS_SQL.format(turns=", ".join(names), aggregates=aggregates, filled=filled, width=WIDTH)
    groups = blocks.sparkSession.sql(sql, blocks=blocks)
    at = F.col("block") * WIDTH
    turns = [_hashes(at + k, F.col(t)) for k, t in enumerate(names, 1)]
    last = F.coalesce(*reversed([F.when(F.col(t).isNotNull(), F.struct(*h)) for t, h in zip(names, turns)]), F.struct(F.lit(0).cast("long"), F.lit(0).cast("long")))
    keys = [reduce(lambda x, h: x.bitwiseXOR(h[i]), turns, F.col(p)) for i, p in enumerate(("prior_a", "prior_b"))]
    found = groups.select(
        (at + F.expr(filled)).alias("depth"), keys[0].alias("key_a"), keys[1].alias("key_b"), last.alias("last"),
        F.coalesce(*(F.col(f"{t}.bytes") for t in reversed(names)), F.lit(0)).alias("bytes"),
        *groups.columns[3 + WIDTH :],
    )
    parent = [F.col(f"key_{h}").bitwiseXOR(F.col("last")[f"col{i}"]).alias(f"parent_{h}") for i, h in enumerate("ab", 1)]
    return found.select("*", *parent).drop("last")


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids that end at each node.

    Ids are joined in pieces of up to 65,536 by many tasks; a node's pieces are then hashed one after another, so that
    not even the ids of very common conversations are held together.
    """
    joined = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    parts = ends.groupBy(*_KEY, F.shiftright("conv_id", 16).alias("part")).agg(joined.alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch.column(c).to_pylist() for c in (*_KEY, "ids"))):
                if key == node:
                    digest.update(b"," + ids.encode())
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = key, hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [*_KEY, "ends_sha256"])
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, digest.hexdigest())], [*_KEY, "ends_sha256"])

    ordered = parts.repartition(*_KEY).sortWithinPartitions(*_KEY, "part").select(*_KEY, "ids")
    return ordered.mapInArrow(run, "depth bigint, key_a bigint, key_b bigint, ends_sha256 string")


def prefix_nodes(turns: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the conversations, the empty one included.

    ``turns`` has columns ``conv_id, position, turn`` as from ``numbered_turns`` or ``branched``.  Columns: ``conv_id``,
    the smallest id with this beginning, which names the node together with ``depth``; ``parent_conv_id``; ``n_convs``;
    ``n_children``; ``n_leaves`` of the subtree; ``saved_tokens``, the bytes of text that the subtree's nodes spare
    because they are kept once; ``ends_sha256`` of the ids of the conversations that end here.  Without conversations
    there are no nodes.

    Subtree sums need no walk through the tree.  Each node belongs to its smallest conversation, which then also owns the
    nodes below it on its way.  A node's subtree is what all its conversations own, less what its own smallest one owns
    further up.
    """
    blocks = staged(_blocks(turns), "turn-blocks")
    nodes = staged(_beginnings(blocks, "count(*) AS n_convs, min(conv_id) AS conv_id"), "beginnings")
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("key_a"), F.col("parent_b").alias("key_b")).agg(F.count(F.lit(1)).alias("n_children"))
    saved = (F.col("n_convs") - 1) * F.col("bytes")
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    tree = nodes.join(children, _KEY, "left").fillna(0, ["n_children"]).select("*", saved.alias("saved"))
    tree = staged(tree.select("*", F.coalesce(F.sum("saved").over(above), F.lit(0)).alias("saved_above")), "owned-nodes")

    owners = tree.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    below = _beginnings(blocks.join(owners, "conv_id"), "sum(saved) AS all_saved, sum(leaves) AS n_leaves").select(*_KEY, "all_saved", "n_leaves")
    ends = turns.groupBy("conv_id").agg(F.max("position").alias("depth"), *(F.bit_xor(h).alias(f"key_{n}") for n, h in zip("ab", _hashes(F.col("position"), F.col("turn")))))
    whole = tree.join(below, _KEY).join(_digests(ends), _KEY, "left")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key_a").alias("parent_a"), F.col("key_b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    return whole.join(parents, ["depth", "parent_a", "parent_b"], "left").select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        (F.col("all_saved") - F.col("saved_above")).alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
