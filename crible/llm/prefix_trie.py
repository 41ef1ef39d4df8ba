"""Prefix trie of conversations: which openings they share, and what sharing saves.

Each turn is a 128-bit key of its role and text, so only keys are moved and
sorted.  Conversations are dealt to shards by ranges of their key sequences.  A
shard puts its sequences into a padded matrix and sorts the rows; wherever a row
differs from the one above in any column up to depth d, a node of depth d
starts, and sums between starts describe the nodes.  Only nodes on a shard's
edges can go on in the next shard.  How far they do is known from the sequences
at the edges, so every shard counts its own share and the shares add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crible.operators.broadcast import broadcast_if_small
from crible.session import materialize

#: Turns that one shard holds, about.
SHARD_TURNS = 500_000
#: Turns per matrix; longer conversations go on in the next one, so padding stays small.
BAND = 32
#: Fills the matrix where a conversation has ended; sorts before every key.
PAD = np.iinfo(np.int64).min

NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")
_PARTS = (f"{NODE}, shard int, open_key string, open_parent string, ends array<long>")
_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NO_ENDS = hashlib.sha256().hexdigest()


def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, keys, chars``: two key halves and the text length of every turn, in order of turns."""
    role, text = (F.coalesce(turns[c].cast("string"), F.lit("")) for c in ("role", "text"))
    keys = [F.greatest(F.xxhash64(*columns), F.lit(int(PAD) + 1)) for columns in ((role, text), (text, role, F.lit(1)))]
    rows = (turns.select(turns["conv_id"].cast("long").alias("conv_id"), F.struct(
        turns["turn"], *(k.alias(name) for k, name in zip(keys, "ab")), F.length(text).alias("chars")).alias("t"))
        .where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")))
    sequences = rows.select("conv_id", F.flatten(F.transform("t", lambda t: F.array(t["a"], t["b"]))).alias("keys"),
                            F.col("t.chars").alias("chars"))
    if conversations is None:
        return sequences
    every = conversations.select(conversations["conv_id"].cast("long").alias("conv_id")).where("conv_id is not null").distinct()
    return every.join(sequences, "conv_id", "left").select(
        "conv_id", F.coalesce("keys", F.array().cast("array<long>")).alias("keys"),
        F.coalesce("chars", F.array().cast("array<int>")).alias("chars"))


def _shared_turns(a: Column, b: Column) -> Column:
    """Number of turns with which both key sequences start; -1 if there is no such sequence."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), F.lit(False))
    alike = F.floor(F.when(differs > 0, differs - 1).otherwise(F.size(a)) / 2)
    return F.when(a.isNull() | b.isNull(), F.lit(-1)).otherwise(alike).cast("int")


def in_shards(sequences: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """Deal sequences to ranges; adds ``shard`` and the turns shared over its edges, ``before`` and ``after``.

    Equal sequences are parted by conversation id, so no range is too popular to be cut.
    """
    sequences = materialize(sequences)
    total = sequences.agg(F.sum(F.size("chars") + 1)).first()[0] or 0
    count = max(sequences.sparkSession.sparkContext.defaultParallelism, -(-total // shard_turns))
    dealt = materialize(sequences.repartitionByRange(count, "keys", "conv_id").withColumn("shard", F.spark_partition_id()))
    # One row per shard, so putting them in one order is cheap.
    edges = dealt.groupBy("shard").agg(F.min(F.struct("keys", "conv_id"))["keys"].alias("first"),
                                       F.max(F.struct("keys", "conv_id"))["keys"].alias("last"))
    order = Window.orderBy("shard")
    shared = edges.select("shard", _shared_turns(F.lag("last").over(order), F.col("first")).alias("before"),
                          _shared_turns(F.col("last"), F.lead("first").over(order)).alias("after"))
    return dealt.join(broadcast_if_small(shared), "shard")


def _matrix(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int, fill: int) -> np.ndarray:
    """Rows ``values[start:start + size]``, cut or padded to ``width``."""
    at = np.arange(width)
    there = at < sizes[:, None]
    out = np.full((len(starts), width), fill, np.int64)
    out[there] = values[(starts[:, None] + at)[there]]
    return out


def _edge_keys(keys: np.ndarray, depth: int) -> list[str]:
    """Names of the nodes from the root down to ``depth`` on the path of one sequence."""
    running, names = hashlib.md5(), []
    for d in range(depth + 1):
        names.append(f"{d}:{running.hexdigest()}")
        running.update(keys[2 * d:2 * d + 2].tobytes())
    return names


def shard_nodes(shard: pa.Table) -> pa.Table:
    """All nodes of one shard's sequences; those that cross its edges hold only the shard's share."""
    conv = shard.column("conv_id").to_numpy()
    number, before, after = (shard.column(c)[0].as_py() for c in ("shard", "before", "after"))
    keys, chars = (shard.column(c).combine_chunks() for c in ("keys", "chars"))
    lengths = chars.value_lengths().to_numpy().astype(np.int64)
    at = np.cumsum(lengths) - lengths
    keys, chars = keys.flatten().to_numpy(), chars.flatten().to_numpy()

    # Every level lists its nodes in sorted order; the root is the only one of depth 0.
    levels = [{"parent": np.zeros(1, np.int64), "n": np.array([len(conv)]), "conv": np.array([conv.min()]),
               "chars": np.zeros(1, np.int64), "ends": [np.sort(conv[lengths == 0])]}]
    rows, node = np.flatnonzero(lengths > 0), None
    while len(rows):
        depth = len(levels) - 1
        if node is None:
            node = np.zeros(len(rows), np.int64)
        band = _matrix(keys, 2 * (at[rows] + depth), 2 * np.minimum(lengths[rows] - depth, BAND), 2 * BAND, PAD)
        order = np.lexsort((conv[rows], *band.T[::-1], node))
        rows, band, node = rows[order], band[order], node[order]
        changed = np.ones((len(rows), 2 * BAND), bool)
        np.not_equal(band[1:], band[:-1], out=changed[1:])
        changed[1:, 0] |= node[1:] != node[:-1]
        np.logical_or.accumulate(changed, axis=1, out=changed)
        for column in range(BAND):
            alive = lengths[rows] > depth + column
            rows, node, changed = rows[alive], node[alive], changed[alive]
            if not len(rows):
                break
            fresh = changed[:, 2 * column + 1]
            starts = np.flatnonzero(fresh)
            ending = np.flatnonzero(lengths[rows] == depth + column + 1)
            ends = np.searchsorted(ending, np.append(starts, len(rows)))
            levels.append({
                "edges": (rows[0], rows[-1]), "parent": node[starts], "n": np.diff(np.append(starts, len(rows))),
                "conv": np.minimum.reduceat(conv[rows], starts), "chars": chars[at[rows[starts]] + depth + column],
                "ends": [np.sort(conv[rows[ending[a:b]]]) if b > a else None for a, b in zip(ends, ends[1:])]})
            node = np.cumsum(fresh) - 1
        alive = lengths[rows] > depth + BAND
        rows, node = rows[alive], node[alive]

    def path(depth: int, end: int) -> list[str]:
        return _edge_keys(keys[2 * at[levels[depth]["edges"][end]]:] if depth > 0 else keys[:0], depth)

    return _partial_nodes(levels, number, path(before, 0), path(after, 1))


def _partial_nodes(levels: list[dict], number: int, first: list[str], last: list[str]) -> pa.Table:
    """Add up subtrees from the leaves to the root, and name the nodes that cross an edge.

    A node over an edge counts as a child, and its text once, where it begins, and
    as a leaf where it ends: conversations that go on from it come last.  ``first``
    and ``last`` name the nodes on the shard's edges that it shares with its neighbours.
    """
    below = None
    for depth in reversed(range(len(levels))):
        level = levels[depth]
        size = len(level["n"])
        begins, finishes = np.ones(size, bool), np.ones(size, bool)
        begins[0], finishes[-1] = depth >= len(first), depth >= len(last)
        children, leaves, saved, own = np.zeros((4, size), np.int64)
        if below is not None:
            for total, part in ((own, np.ones(len(below["parent"]), np.int64)), (children, below["begins"]),
                                (leaves, below["leaves"]), (saved, below["saved"])):
                np.add.at(total, below["parent"], part)
        level.update(begins=begins.astype(np.int64), children=children, leaves=leaves + (finishes & (own == 0)),
                     saved=saved + (level["n"] - begins) * level["chars"])
        keys = [None] * size
        if depth < len(first):
            keys[0] = first[depth]
        if depth < len(last):
            keys[-1] = last[depth]
        level["open"] = keys
        below = level

    def column(name: str) -> np.ndarray:
        return np.concatenate([level[name] for level in levels])

    opened = [key for level in levels for key in level["open"]]
    ends = [e for level in levels for e in level["ends"]]
    above = [None, *(upper["open"][p] for upper, level in zip(levels, levels[1:]) for p in level["parent"])]
    parents = np.concatenate([[0], *(upper["conv"][level["parent"]] for upper, level in zip(levels, levels[1:]))])
    depths = np.repeat(np.arange(len(levels)), [len(level["n"]) for level in levels])
    hidden = (depths == 0) | np.array([key is not None for key in above])
    columns = [column("conv"), depths, pa.array(parents.astype(np.int64), mask=hidden), column("n"), column("children"),
               column("leaves"), column("saved"),
               pa.array([None if key else _NO_ENDS if e is None else _digest(e) for key, e in zip(opened, ends)], pa.string()),
               np.full(len(ends), number, np.int32), pa.array(opened, pa.string()), pa.array(above, pa.string()),
               pa.array([e if key else None for key, e in zip(opened, ends)], pa.list_(pa.int64()))]
    names = ["conv_id", "depth", "parent_conv_id", *_SUMS, "ends_sha256", "shard", "open_key", "open_parent", "ends"]
    return pa.table(dict(zip(names, columns)))


def _listed(ids: np.ndarray | list[int]) -> bytes:
    return ",".join(map(str, ids)).encode("ascii")


def _digest(ids: np.ndarray) -> str:
    return hashlib.sha256(_listed(ids.tolist())).hexdigest()


def _join_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the shares of each open node, which come one after the other in order of shards."""
    node, digest, any_ends = None, None, False

    def done() -> dict:
        return {**node, "ends_sha256": digest.hexdigest()}

    for batch in batches:
        found = []
        for share in batch.to_pylist():
            ends = _listed(share.pop("ends") or [])
            if node is None or node["open_key"] != share["open_key"]:
                if node is not None:
                    found.append(done())
                node, digest, any_ends = share, hashlib.sha256(), False
            else:
                node["conv_id"] = min(node["conv_id"], share["conv_id"])
                for name in _SUMS:
                    node[name] += share[name]
            if ends:
                digest.update(b"," + ends if any_ends else ends)
                any_ends = True
        yield pa.RecordBatch.from_pylist(found, batch.schema.remove(batch.schema.get_field_index("ends")))
    if node is not None:
        yield pa.RecordBatch.from_pylist([done()], batch.schema.remove(batch.schema.get_field_index("ends")))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None,
                shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct opening: every sequence of first turns that some conversation starts with.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` may list the ids of
    all conversations (``conv_id``), so that those without any turn count as well.
    Returns ``conv_id`` (the smallest one that starts so), ``depth`` (turns of the
    opening, 0 for the root), ``parent_conv_id`` (``conv_id`` of the opening without
    its last turn), ``n_convs``, ``n_children``, ``n_leaves`` (openings below, or the
    node itself, that nothing continues), ``saved_tokens`` (characters of the turns in
    the subtree that need not be repeated if each is kept once) and ``ends_sha256``
    (digest of the ids of the conversations that end here, in order).

    A NULL role or text counts as empty and a NULL turn comes first; turns with one
    number are ordered by their content, and repeated rows are repeated turns.  Turns
    without a conversation take no part.  Without conversations there is no node.
    Texts may have any length; the keys of one conversation, 20 bytes a turn, must fit
    into a task.
    """
    parts = materialize(in_shards(turn_sequences(turns, conversations), shard_turns)
                        .groupBy("shard").applyInArrow(shard_nodes, _PARTS))
    names = [c for c in parts.columns if c != "ends"]
    shares = parts.where("open_key is not null").repartition("open_key").sortWithinPartitions("open_key", "shard")
    joined = materialize(shares.mapInArrow(_join_shares, parts.select(names).schema))
    nodes = parts.where("open_key is null").select(names).unionByName(joined)
    above = joined.select(F.col("open_key").alias("open_parent"), F.col("conv_id").alias("above"))
    return (nodes.join(broadcast_if_small(above), "open_parent", "left")
            .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
            .select(*(field.split()[0] for field in NODE.split(", "))))
