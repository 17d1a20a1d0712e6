"""Removal of passages that an earlier document already has, found in suffix order.

A byte goes if it lies in a passage of ``SPAN`` bytes or more that also occurs in
a document with a smaller id.  Suffixes in order have their longest earlier match
beside them: at the previous or the next one that belongs to an earlier document.
To sort only what can match, and in parts:

1. The anchor of a window of ``SPAN`` bytes is the lowest hash of the ``GRAM``-byte
   strings in it.  It depends on the window alone, so equal windows have equal
   anchors.  Anchors that only one document has are left out from here on.
2. Neighbouring windows with the same anchor travel as one passage to the task
   that has this anchor.  Passages that are equal as a whole are settled at once.
   The others are put in suffix order, equal windows by document.
3. What was found goes back to the texts, which are cut.

Documents are handled in blocks.  A block sends an anchor, or a passage, only
once, however many of its documents have it.  Texts are compressed whenever they
are stored or sent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlog.sources.state import materialize
from viewlog.sources.tables import read_table

SPAN, GRAM = 50, 20
#: Bytes of text in a block (more if a single document is longer), and behind each of the parts that anchors are dealt to.
BLOCK, PART = 2 << 20, 8 << 20
#: Windows that are sorted at a time, unless more share an anchor.
WINDOWS = 400_000
#: Passages that are copied at a time.
COPIED = 10_000

_BASE = 0x9E3779B97F4A7C15
_NO_ID = np.iinfo(np.int64).max

#: What is passed on between the steps.
_BLOCKS = pa.schema([("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("bytes", pa.binary())])
_ANCHORS = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("anchors", pa.binary())])
_PASSAGES = pa.schema([("part", pa.int32()), ("block", pa.int64()), *[(n, pa.binary()) for n in ("ids", "starts", "counts", "anchors", "text", "gone")]])
_LEFT = pa.schema([*[(name, pa.int64()) for name in ("id", "n_bytes", "n_removed", "n_spans")], ("kept", pa.binary())])


def _firsts(*columns: np.ndarray) -> np.ndarray:
    """Where a run of rows that are equal in all columns begins."""
    changes = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return np.flatnonzero(np.append(True, changes)) if len(columns[0]) else np.zeros(0, np.int64)


def _compress(text: bytes | np.ndarray) -> bytes:
    return pa.compress(text, "zstd", asbytes=True)


def _decompress(text: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(text, size, "zstd"), np.uint8)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of all batches, of which only one at a time is copied."""
    for batch in batches:
        for number in range(batch.num_rows):
            yield batch.slice(number, 1).to_pylist()[0]


def _pack(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Documents side by side in blocks of ``most`` bytes at most, or one document."""
    for batch in batches:
        sizes = pc.binary_length(batch.column("body")).to_numpy().astype(np.int64)
        ends, first = np.cumsum(sizes), 0
        while first < len(sizes):
            last = max(int(np.searchsorted(ends, ends[first] - sizes[first] + most, "right")), first + 1)
            part = batch.slice(first, last - first)
            text = b"".join(part.column("body").cast(pa.binary()).to_pylist())
            block = {"block": part.column("row")[0].as_py(), "ids": part.column("id").to_pylist(), "lengths": sizes[first:last].tolist(), "bytes": _compress(text)}
            yield pa.RecordBatch.from_pylist([block], _BLOCKS)
            first = last


def passages(text: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same anchor: anchor, document number, start of the first window, and number of windows."""
    if len(text) < SPAN:
        return np.zeros(0, np.uint64), *np.zeros((3, 0), np.int64)
    grams, size = text.astype(np.uint64) + np.uint64(1), 1
    single = {1: grams}
    while 2 * size <= GRAM:
        grams = grams[:-size] * np.uint64(pow(_BASE, size, 2**64)) + grams[size:]
        size *= 2
        single[size] = grams
    for more in sorted(single, reverse=True):
        while size + more <= GRAM:
            tail = single[more][size:]
            grams = grams[: len(tail)] * np.uint64(pow(_BASE, more, 2**64)) + tail
            size += more
    grams = (grams ^ (grams >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    lowest, width, wanted = grams ^ (grams >> np.uint64(32)), 1, SPAN - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    document = np.repeat(np.arange(len(lengths)), lengths)[: len(lowest)]
    inside = np.arange(len(lowest)) + SPAN <= np.cumsum(lengths)[document]
    first = _firsts(lowest, document, inside)
    count = np.diff(np.append(first, len(lowest)))
    first, count = first[inside[first]], count[inside[first]]
    return lowest[first], document[first], first, count


def _anchors_by_part(anchors: np.ndarray, documents: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct anchors of a block in the order of their parts, whether two of its documents have each, and where parts start."""
    order = np.lexsort((documents, anchors, anchors % np.uint64(parts)))
    own, document = anchors[order], documents[order]
    first = _firsts(own)
    last = np.append(first[1:], len(own))[: len(first)] - 1
    return own[first], document[first] != document[last], np.searchsorted(own[first] % np.uint64(parts), np.arange(parts + 1, dtype=np.uint64))


def _open_block(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids = np.array([_NO_ID if key is None else key for key in row["ids"]], np.int64)
    return ids, np.array(row["lengths"], np.int64), _decompress(row["bytes"], sum(row["lengths"]))


def _send_anchors(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """The anchors of each block, 4 bytes each; those that two of its documents have are sent twice."""
    for row in _rows(batches):
        _, lengths, text = _open_block(row)
        anchors, documents, _, _ = passages(text, lengths)
        own, twice, starts = _anchors_by_part(anchors, documents, parts)
        sent = [
            (part, row["block"], np.repeat((own[a:b] // np.uint64(parts)).astype(np.uint32), 1 + twice[a:b]).tobytes())
            for part, (a, b) in enumerate(zip(starts[:-1], starts[1:]))
            if a < b
        ]
        yield pa.RecordBatch.from_pylist([dict(zip(("part", "block", "anchors"), values)) for values in sent], _ANCHORS)


def _mark_shared(sent: pd.DataFrame) -> pd.DataFrame:
    """For each anchor that was sent to a part, one bit: whether it was sent more than once."""
    sizes = sent["anchors"].map(len).to_numpy() // 4
    _, which, times = np.unique(np.frombuffer(b"".join(sent["anchors"]), np.uint32), return_inverse=True, return_counts=True)
    marks = np.split(times[which] > 1, np.cumsum(sizes)[:-1])
    return pd.DataFrame({"block": sent["block"], "part": sent["part"], "shared": [np.packbits(m).tobytes() for m in marks]})


def _slices(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of several slices, one after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _side_by_side(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Several slices of ``text``, one after the other."""
    some = [slice(first, first + COPIED) for first in range(0, len(starts), COPIED)]
    return np.concatenate([text[:0], *(text[_slices(starts[s], sizes[s])] for s in some)])


def _equal_texts(text: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A number for each of the strings that lie side by side in ``text``; equal strings have equal numbers."""
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int64)
    strings = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(text)])
    return strings.dictionary_encode().indices.to_numpy().astype(np.int64)


def _earliest(groups: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id of each row's group."""
    least = np.full(int(groups.max()) + 1 if len(groups) else 0, _NO_ID)
    np.minimum.at(least, groups, ids)
    return least[groups]


def _send_passages(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """The passages of each block whose anchor another document has too, by part.

    Of passages that are equal as a whole, only those of the block's earliest
    document are sent.  The windows of the others are ``gone`` already.
    """
    for row in _rows(batches):
        ids, lengths, text = _open_block(row)
        anchors, documents, starts, counts = passages(text, lengths)
        own, twice, edges = _anchors_by_part(anchors, documents, parts)
        shared = []
        for mark in row["marks"] or []:
            a, b = edges[mark["part"]], edges[mark["part"] + 1]
            place = np.cumsum(1 + twice[a:b]) - 1
            shared.append(own[a:b][np.unpackbits(np.frombuffer(mark["shared"], np.uint8))[place] > 0])
        kept = np.isin(anchors, np.concatenate(shared)) if shared else np.zeros(len(anchors), bool)
        anchors, owners, starts, counts = anchors[kept], ids[documents[kept]], starts[kept], counts[kept]
        first = _earliest(_equal_texts(_side_by_side(text, starts, counts + SPAN - 1), counts + SPAN - 1), owners) == owners
        gone = np.stack([starts[~first], counts[~first]]).astype(np.uint32).tobytes()
        order = np.flatnonzero(first)[np.argsort(anchors[first] % np.uint64(parts), kind="stable")]
        anchors, owners, starts, counts = anchors[order], owners[order], starts[order], counts[order]
        edges = np.searchsorted(anchors % np.uint64(parts), np.arange(parts + 1, dtype=np.uint64))
        rows = []
        for part in np.flatnonzero(np.diff(edges)).tolist():
            at = slice(edges[part], edges[part + 1])
            short = [values[at].astype(np.uint32).tobytes() for values in (starts, counts, anchors // np.uint64(parts))]
            sent = _compress(_side_by_side(text, starts[at], counts[at] + SPAN - 1))
            rows.append((part, row["block"], owners[at].tobytes(), *short, sent, b""))
        if gone:
            rows.append((row["block"] % parts, row["block"], b"", b"", b"", b"", b"", gone))
        yield pa.RecordBatch.from_pylist([dict(zip(_PASSAGES.names, values)) for values in rows], _PASSAGES)


def has_earlier_match(text: np.ndarray, windows: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether the ``SPAN`` bytes from each position in ``windows`` also start a window with a smaller id.

    Suffixes are sorted by their first ``SPAN`` bytes and then by id.  The
    longest match with an earlier document reaches ``SPAN`` exactly if the
    previous position with a smaller id has no difference in between; the next
    one with a smaller id always has.
    """
    found = np.zeros(len(windows), bool)
    if not len(windows):
        return found
    heads = np.zeros((len(windows), -(-SPAN // 8) * 8), np.uint8)
    heads[:, :SPAN] = np.lib.stride_tricks.sliding_window_view(text, SPAN)[windows]
    heads = heads.view(">u8").astype(np.uint64)
    order = np.lexsort((ids, *heads.T[::-1]))
    heads, sorted_ids = heads[order], ids[order]
    first = np.append(True, (heads[1:] != heads[:-1]).any(axis=1))
    found[order] = sorted_ids > sorted_ids[np.flatnonzero(first)][np.cumsum(first) - 1]
    return found


def _find_repeats(sent: pd.DataFrame, most: int) -> pd.DataFrame:
    """Windows that an earlier document has, as runs ``(starts, counts)`` per block, among the passages sent to a part.

    About ``most`` windows are sorted at a time.
    """

    def all_of(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(sent[name]), kind)

    ids, anchors = all_of("ids", np.int64), all_of("anchors", np.uint32)
    starts, counts = all_of("starts", np.uint32).astype(np.int64), all_of("counts", np.uint32).astype(np.int64)
    passages_sent = sent["ids"].map(len).to_numpy() // 8
    blocks = np.repeat(sent["block"].to_numpy(), passages_sent)
    sizes = np.diff(np.append(0, np.cumsum(counts + SPAN - 1))[np.append(0, np.cumsum(passages_sent))])
    text = np.concatenate([np.zeros(0, np.uint8), *(_decompress(t, size) for t, size in zip(sent["text"], sizes.tolist()) if size)])
    places = np.cumsum(counts + SPAN - 1) - counts - SPAN + 1
    equal = _equal_texts(text, counts + SPAN - 1)
    first = _earliest(equal, ids) == ids
    runs = [(blocks[~first], starts[~first], counts[~first])]
    # Left are the first copies.  Those that differ but share an anchor may still have some windows in common.
    left = np.flatnonzero(first)
    left = left[np.argsort(anchors[left], kind="stable")]
    groups = _firsts(anchors[left])
    differ = np.maximum.reduceat(equal[left], groups) != np.minimum.reduceat(equal[left], groups)
    left = left[np.repeat(differ, np.diff(np.append(groups, len(left)))[: len(groups)])]
    while len(left):
        some = int(np.searchsorted(np.cumsum(counts[left]), most)) + 1
        some = int(np.searchsorted(anchors[left], anchors[left[min(some, len(left)) - 1]], "right"))
        now, left = left[:some], left[some:]
        repeated = has_earlier_match(text, _slices(places[now], counts[now]), np.repeat(ids[now], counts[now]))
        runs.append((np.repeat(blocks[now], counts[now])[repeated], _slices(starts[now], counts[now])[repeated], np.ones(int(repeated.sum()), np.int64)))
    block, start, count = (np.concatenate(values) for values in zip(*runs))
    order = np.lexsort((start, block))
    block, start, count = block[order], start[order], count[order]
    # Runs that follow each other without a gap become one.
    joins = _firsts(block, np.cumsum(count) - start - count)
    block, start, count = block[joins], start[joins], np.add.reduceat(count, joins)
    own = _firsts(block)
    gone = [np.stack([start[a:b], count[a:b]]).astype(np.uint32).tobytes() for a, b in zip(own, np.append(own[1:], len(block)))]
    found = pd.DataFrame({"block": block[own], "gone": gone})
    return pd.concat([found, sent.loc[sent["gone"].map(len) > 0, ["block", "gone"]]], ignore_index=True)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of every document in its block."""
    for row in _rows(batches):
        _, lengths, text = _open_block(row)
        change = np.zeros(len(text) + 1, np.int64)
        for piece in row["gone"] or []:
            start, count = np.frombuffer(piece, np.uint32).reshape(2, -1).astype(np.int64)
            np.add.at(change, start, 1)
            np.add.at(change, start + count + SPAN - 1, -1)
        removed = np.cumsum(change)[:-1] > 0
        ends = np.cumsum(lengths)
        rows = []
        for number, (a, b) in enumerate(zip((ends - lengths).tolist(), ends.tolist())):
            own = removed[a:b]
            spans = int(own[:1].sum() + (own[1:] & ~own[:-1]).sum())
            rows.append((row["ids"][number], b - a, int(own.sum()), spans, text[a:b][~own].tobytes() if spans else text[a:b].tobytes()))
        yield pa.RecordBatch.from_pylist([dict(zip(_LEFT.names, values)) for values in rows], _LEFT)


def remove_repeats(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_bytes, n_removed, n_spans, kept)`` for every row of ``df``: its text without what an earlier row has.

    Texts are compared as UTF-8, so ``kept`` is binary: a cut may fall inside a
    character.  A byte is removed if a string of ``SPAN`` bytes covers it that
    also starts in a row with a smaller key.  Rows are judged on the whole input,
    not on what is left of it.  Keys are whole numbers; rows with the same key do
    not take anything from each other, and those without one come last.  Null
    texts are empty.  Other columns are not looked at.
    """
    row, body = F.monotonically_increasing_id().alias("row"), F.encode(F.coalesce(text, F.lit("")), "UTF-8").alias("body")
    packed = df.select(row, F.col(key).cast("long").alias("id"), body).mapInArrow(lambda batches: _pack(batches, BLOCK), "block long, ids array<long>, lengths array<long>, bytes binary")
    blocks = materialize(packed, "text-blocks")
    size = blocks.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    parts = max(size // PART, 15) + 1

    anchors = blocks.mapInArrow(lambda batches: _send_anchors(batches, parts), "part int, block long, anchors binary")
    marks = anchors.groupBy("part").applyInPandas(_mark_shared, "block long, part int, shared binary")
    marks = materialize(marks.groupBy("block").agg(F.collect_list(F.struct("part", "shared")).alias("marks")), "shared-anchors")

    fields = "part int, block long, ids binary, starts binary, counts binary, anchors binary, text binary, gone binary"
    sent = blocks.join(marks, "block", "left").mapInArrow(lambda batches: _send_passages(batches, parts), fields)
    gone = sent.groupBy("part").applyInPandas(lambda part: _find_repeats(part, WINDOWS), "block long, gone binary")
    gone = materialize(gone.groupBy("block").agg(F.collect_list("gone").alias("gone")), "repeated-passages")

    left = blocks.join(gone, "block", "left").mapInArrow(_cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return left.withColumnRenamed("id", key)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document an earlier one has, and a digest of what is left."""
    left = remove_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
