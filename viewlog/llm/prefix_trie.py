"""Prefix tree of conversations: which openings are shared, by how many, and what sharing them saves.

Conversations are sorted by their turns, so those that share an opening lie side
by side.  A task takes a run of them and peels it from the deepest turn up: at
every depth, the conversations that end there join the nodes left over from
below, equal prefixes merge into one node, and its last turn is stripped.  Each
node is complete when it is found, with the figures of its whole subtree.

Only prefixes of the first and the last conversation of a run may go on in
another one.  These few open nodes are merged in the same order afterwards, so
an opening that a large share of all conversations has in common is split over
many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlog.sources.state import materialize

WORD = r"[^\x20\x09-\x0D]+"
FIGURES = ("n_convs", "n_children", "n_leaves", "saved_tokens")
COLUMNS = ("conv_id", "depth", "parent_conv_id", *FIGURES, "ends_sha256")
#: A node; those that are open, or whose parent is, also have keys by which they are put together.
NODE = (
    f"conv_id long, depth long, parent_conv_id long, {', '.join(f'{name} long' for name in FIGURES)}, ends_sha256 string, "
    "key binary, parent_key binary, words long, ended string, first_ended long"
)
_NOBODY = sha256(b"").hexdigest()
_LAST = np.iinfo(np.int64).max


def _prefix_keys(codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 128-bit key of every prefix: the sum of its turns' codes, each mixed with its place."""
    starts = np.cumsum(lengths) - lengths
    place = np.arange(1, len(codes) + 1, dtype=np.uint64) - np.repeat(starts, lengths).astype(np.uint64)
    mixed = codes + (place * np.uint64(0x9E3779B97F4A7C15))[:, None]
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    sums = np.concatenate([np.zeros((1, 2), np.uint64), np.cumsum(mixed ^ (mixed >> np.uint64(31)), axis=0, dtype=np.uint64)])
    return sums[1:] - np.repeat(sums[starts], lengths, axis=0)


def peel(convs: np.ndarray, lengths: np.ndarray, codes: np.ndarray, words: np.ndarray) -> Iterator[dict[str, np.ndarray]]:
    """Nodes of some conversations, which are sorted by turns and id, level by level from the deepest.

    ``codes`` (two numbers a turn) and ``words`` hold the turns of all
    conversations one after the other.  Nodes on the path of the first or last
    conversation are ``open``: their figures leave out open children and what
    only the whole node tells.
    """
    keys, starts = _prefix_keys(codes, lengths), np.cumsum(lengths) - lengths
    by_length = np.argsort(lengths, kind="stable")
    marks = np.searchsorted(lengths[by_length], np.arange(lengths.max() + 2))

    def keys_at(rows: np.ndarray, depth: int) -> np.ndarray:
        return keys[starts[rows] + depth - 1] if depth else np.zeros((len(rows), 2), np.uint64)

    edges = np.array([0, len(convs) - 1])
    left, below = {name: np.zeros(0, np.int64) for name in ("row", "conv_id", *FIGURES)}, None
    for depth in range(int(lengths.max()), -1, -1):
        # Conversations that end here join the nodes that are left from the level below.
        ended = by_length[marks[depth] : marks[depth + 1]]
        new = dict.fromkeys(FIGURES, np.zeros(len(ended), np.int64)) | {"row": ended, "conv_id": convs[ended], "n_convs": np.ones(len(ended), np.int64)}
        order = np.argsort(np.concatenate([left["row"], ended]), kind="stable")
        level = {name: np.concatenate([left[name], new[name]])[order] for name in left}
        # Equal prefixes lie side by side and become one node.
        own = keys_at(level["row"], depth)
        first = np.flatnonzero(np.append(True, (own[1:] != own[:-1]).any(axis=1)))
        node = {name: np.add.reduceat(level[name], first) for name in FIGURES}
        node |= {"row": level["row"][first], "conv_id": np.minimum.reduceat(level["conv_id"], first), "depth": np.full(len(first), depth), "key": own[first]}
        node["ended"] = np.add.reduceat((order >= len(left["row"])).astype(np.int64), first)
        node["words"] = words[starts[node["row"]] + depth - 1] if depth else np.zeros(len(first), np.int64)
        reached = keys_at(edges[lengths[edges] >= depth], depth)
        node["open"] = (node["key"][:, None] == reached).all(axis=2).any(axis=1)
        closed = ~node["open"]
        node["n_leaves"] += closed & (node["n_children"] == 0)
        node["saved_tokens"] += np.where(closed, (node["n_convs"] - 1) * node["words"], 0)
        if below is not None:
            group = np.empty(len(order), np.int64)
            group[order] = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(order))))
            parent = group[: len(below["row"])]
            yield below | {"parent_key": node["key"][parent], "parent_conv_id": node["conv_id"][parent], "parent_open": node["open"][parent]}
        # Stripped of their last turn, the nodes go up to the next level.
        below = node
        left = {name: np.where(closed, node[name], 0) for name in FIGURES}
        left |= {"row": node["row"], "conv_id": np.where(closed, node["conv_id"], _LAST), "n_children": closed.astype(np.int64)}
    yield below | {"parent_key": below["key"], "parent_conv_id": below["conv_id"], "parent_open": np.ones(1, bool)}


def _joined(convs: np.ndarray) -> str:
    return ",".join(map(str, convs.tolist()))


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes of each batch of sorted conversations."""
    for batch in batches:
        if not batch.num_rows:
            continue
        convs = batch.column("conv").to_numpy()
        lengths = pc.list_value_length(batch.column("codes")).to_numpy().astype(np.int64)
        codes = np.frombuffer(b"".join(batch.column("codes").flatten().to_pylist()), np.uint64).reshape(-1, 2)
        for level in peel(convs, lengths, codes, batch.column("words").flatten().to_numpy().astype(np.int64)):
            is_open, keyed = level["open"], level["open"] | level["parent_open"]
            ended = [convs[row : row + count] for row, count in zip(level["row"].tolist(), level["ended"].tolist())]
            columns = {name: pa.array(level[name]) for name in ("conv_id", "depth", *FIGURES, "words")}
            columns["parent_conv_id"] = pa.array(level["parent_conv_id"], mask=level["parent_open"])
            columns["ends_sha256"] = pa.array(
                [None if o else sha256(_joined(e).encode()).hexdigest() if len(e) else _NOBODY for o, e in zip(is_open, ended)], pa.string()
            )
            columns["key"] = pa.array([k.tobytes() if o else None for o, k in zip(is_open, level["key"])], pa.binary())
            columns["parent_key"] = pa.array([k.tobytes() if o else None for o, k in zip(keyed, level["parent_key"])], pa.binary())
            columns["ended"] = pa.array([_joined(e) if o and len(e) else None for o, e in zip(is_open, ended)], pa.string())
            columns["first_ended"] = pa.array([int(e[0]) if o and len(e) else None for o, e in zip(is_open, ended)], pa.int64())
            yield pa.RecordBatch.from_pydict({name: columns[name] for name in _FIELDS})


def _merge_open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole nodes from the pieces of open ones, which come sorted from the deepest level up, by key and first id."""
    above: dict[bytes, list[int]] = {}  # what the children of nodes that are still to come add up to
    node, ends, done = None, None, []

    def finish() -> None:
        below = above.pop(node["key"], [_LAST, 0, 0, 0, 0])
        first = min(node["conv_id"], below[0])
        convs, children, leaves, saved = (node[name] + more for name, more in zip(FIGURES, below[1:]))
        leaves, saved = leaves or 1, saved + (convs - 1) * node["words"]
        if node["depth"]:
            parent = above.setdefault(node["parent_key"], [_LAST, 0, 0, 0, 0])
            parent[:] = [min(parent[0], first), parent[1] + convs, parent[2] + 1, parent[3] + leaves, parent[4] + saved]
        done.append((first, node["depth"], convs, children, leaves, saved, ends.hexdigest(), node["key"], node["parent_key"] if node["depth"] else None))

    def finished() -> pa.RecordBatch:
        rows = list(zip(*done)) or [()] * len(_MERGED)
        done.clear()
        return pa.RecordBatch.from_arrays([pa.array(r, t) for r, t in zip(rows, _MERGED.values())], list(_MERGED))

    for batch in batches:
        for piece in batch.to_pylist():
            if node is None or piece["key"] != node["key"]:
                if node is not None:
                    finish()
                node, ends, some = piece, sha256(), False
            else:
                node["conv_id"] = min(node["conv_id"], piece["conv_id"])
                for name in FIGURES:
                    node[name] += piece[name]
            if piece["ended"]:
                ends.update((("," if some else "") + piece["ended"]).encode())
                some = True
        yield finished()
    if node is not None:
        finish()
        yield finished()


_FIELDS = [field.split()[0] for field in NODE.split(", ")]
_MERGED = {name: pa.int64() for name in ("conv_id", "depth", *FIGURES)} | {"ends_sha256": pa.string(), "key": pa.binary(), "parent_key": pa.binary()}


def trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are ordered by ``turn``, null first, then by role and text code.  Null
    roles and texts count as empty; rows without ``conv_id`` are left out.
    ``conversations`` may name further ones, without turns, by ``conv_id``.
    Other columns are not looked at.  Columns of a node: ``conv_id``, the smallest
    member; ``depth`` in turns; ``parent_conv_id``; ``n_convs``, the conversations that
    start with it; ``n_children``; ``n_leaves`` and ``saved_tokens`` of its subtree (words
    that need not be stored or computed again); ``ends_sha256`` of the ids that end there.

    A task holds a batch of conversations at a time, 24 bytes a turn.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    code = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    coded = turns.select("conv_id", F.struct("turn", role.alias("role"), code.alias("code"), F.regexp_count(text, F.lit(WORD)).alias("words")).alias("turn"))
    if conversations is not None:
        coded = coded.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    whole = coded.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv")).agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    whole = materialize(whole.select("conv", F.col("turns.code").alias("codes"), F.col("turns.words").alias("words")), "coded-conversations")
    nodes = materialize(whole.repartitionByRange("codes", "conv").sortWithinPartitions("codes", "conv").mapInArrow(_nodes, NODE), "trie-nodes")
    pieces = nodes.where("key is not null").repartition(1).sortWithinPartitions(F.desc("depth"), "key", F.asc_nulls_first("first_ended"))
    fields = ", ".join(f"{name} {'long' if kind == pa.int64() else kind}" for name, kind in _MERGED.items())
    merged = materialize(pieces.mapInArrow(_merge_open, fields), "open-nodes")
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    below_open = nodes.where("key is null and parent_key is not null").drop("parent_conv_id", "key").unionByName(merged.drop("key"), allowMissingColumns=True)
    complete = nodes.where("parent_key is null").select(*COLUMNS)
    return complete.unionByName(below_open.join(parents, "parent_key", "left").select(*COLUMNS))
