"""Byte-level BPE encoding and decoding by replaying merges over the words of many texts at once.

Texts are cut into chunks at spaces and line ends.  Chunks not seen before are
split by the tokenizer's pattern into words, and all new words are encoded
together: an inverted index maps each mergeable token pair to the places where
it stands, the merges run once in rank order, and every merge updates only the
pairs next to it.  A chunk's token ids are then reused wherever it recurs, so
the cost follows the vocabulary rather than the text length.  A Python worker
keeps at most ``MAX_CHUNKS`` chunks and starts over beyond that.

The work is map-only: no shuffle, and a lost executor repeats its own splits.
"""

from __future__ import annotations

import base64
import gc
import heapq
import os
from array import array
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewlog.llm.common import free_name
from viewlog.sources.state import materialize
from viewlog.sources.tables import read_table

#: Split pattern of the public 50k byte-level vocabulary: contractions, letters, digits, symbols, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
MAX_CHUNKS = 150_000
#: Text encoded at a time; new words of a slice share one pass over the merges.
SLICE_BYTES = 4 << 20
#: Neighbouring tokens looked up at a time before the first merge.
PAIRS_AT_ONCE = 1 << 16


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def default_ranks() -> dict[bytes, int]:
    """Ranks of the 50k vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


class MergeReplay:
    """Encodes many distinct words by one pass over the merge ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.base = max(ranks.values()) + 2  # so that the edge mark -1 never completes a pair
        pairs = {
            ranks[token[:cut]] * self.base + ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merges = np.array([pairs[p] for p in self.pairs.tolist()], np.int32)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair merges into, or -1."""
        pair = left.astype(np.int64) * self.base + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.merges[at], np.int32(-1))

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, counts)``: the token ids of all words end to end, and how many each word has."""
        lengths = np.fromiter(map(len, words), np.int32, len(words))
        size = int(lengths.sum()) + len(words) + 2
        token = np.full(size, -1, np.int32)  # all words end to end, -1 around each
        inside = np.ones(size, bool)
        inside[[0, -1]] = False
        inside[np.cumsum(lengths + 1)] = False
        token[inside] = self.single[np.frombuffer(b"".join(words), np.uint8)]
        after, before = np.arange(1, size + 1, dtype=np.int32), np.arange(-1, size - 1, dtype=np.int32)
        pair = np.full(size, -1, np.int32)  # rank of the pair that starts here
        for first in range(0, size - 1, PAIRS_AT_ONCE):
            last = min(first + PAIRS_AT_ONCE, size - 1)
            pair[first:last] = self.merged(token[first:last], token[first + 1 : last + 1])
        places: dict[int, list[np.ndarray]] = {}
        order: list[int] = []

        def note(at: np.ndarray) -> None:
            """Add the mergeable pairs that start at ``at`` to the inverted index."""
            at = at[pair[at] >= 0]
            at = at[np.argsort(pair[at], kind="stable")]
            ranks = pair[at]
            edges = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(at)]
            for a, b, rank in zip(edges, edges[1:], ranks[edges[:-1]].tolist() if len(at) else ()):
                if rank not in places:
                    places[rank] = []
                    heapq.heappush(order, rank)
                places[rank].append(at[a:b])

        note(np.flatnonzero(pair >= 0).astype(np.int32))
        while order:
            rank = heapq.heappop(order)
            found = places.pop(rank)
            at = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
            at = at[pair[at] == rank]
            if not len(at):
                continue
            gone = after[at]
            if (pair[gone] == rank).any():  # as in "aaa": the leftmost pair wins
                free, taken = [], -1
                for first, second in zip(at.tolist(), gone.tolist()):
                    if first != taken:
                        free.append(first)
                        taken = second
                at = np.array(free, np.int32)
                gone = after[at]
            token[at], token[gone], pair[gone] = rank, -2, -1
            after[at] = after[gone]
            before[after[at]] = at
            touched = np.concatenate([before[at], at])
            pair[touched] = self.merged(token[touched], token[after[touched]])
            note(touched)
        kept = token >= 0
        ends = np.cumsum(kept, dtype=np.int32)[np.cumsum(lengths + 1)]
        return token[kept], np.diff(ends, prepend=np.int32(0))


class TokenRows:
    """Rows of token ids, appended in groups and read by number."""

    def __init__(self):
        self.ids = np.zeros(0, np.int32)
        self.starts = np.zeros(1, np.int32)

    def append(self, ids: np.ndarray, counts: np.ndarray) -> None:
        self.ids = np.concatenate([self.ids, ids])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts, dtype=np.int32)])

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, offsets)``: the ids of the ``n``-th wanted row are ``ids[offsets[n]:offsets[n + 1]]``."""
        found = pa.ListArray.from_arrays(pa.array(self.starts), pa.array(self.ids)).take(pa.array(rows))
        return found.values.to_numpy(), found.offsets.to_numpy()


class Encoder:
    """Encodes batches of texts and remembers the ids of the chunks it has met.

    A chunk is what stands between single spaces.  After ``_cut`` no text holds
    a line end of its own, so one in front of a chunk can say that no space
    precedes it, and two stand for the line end itself.
    """

    def __init__(self, ranks: dict[bytes, int], max_chunks: int = MAX_CHUNKS):
        self.replay = MergeReplay(ranks)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.max_chunks = max_chunks
        self.clear()

    def clear(self) -> None:
        self.words: dict[str, int] = {}
        self.word_ids = TokenRows()
        self.index: dict[str, int] = {}
        self.chunk_ids = TokenRows()

    @staticmethod
    def _cut(texts: pa.Array) -> pa.ListArray:
        marked = pc.replace_substring(texts, pattern="\n", replacement=" \n\n \n")
        return pc.split_pattern(pc.binary_join_element_wise("\n", marked, ""), pattern=" ")

    def chunk_pieces(self, chunk: str) -> list[str] | None:
        """The chunk's words by the split pattern; None if white space at an edge ties it to its neighbours."""
        if chunk == "\n\n":
            return ["\n"]
        body = chunk.removeprefix("\n")
        if not body or body[0].isspace() or body[-1].isspace():
            return None
        return self.split(body if len(body) < len(chunk) else " " + body)

    def places(self, keys: list[str], pieces_of) -> np.ndarray:
        """Each key's place in the store, encoding new keys; -1 where ``pieces_of`` gives None."""
        known, row, lengths = len(self.words), array("i"), array("i")  # numbers, not lists of strings, for all new keys
        for key in keys:
            if key not in self.index and (pieces := pieces_of(key)) is not None:
                self.index[key] = len(self.index)
                row.extend([self.words.setdefault(piece, len(self.words)) for piece in pieces])
                lengths.append(len(pieces))
        self.word_ids.append(*self.replay.encode([word.encode() for word in islice(self.words, known, None)]))
        ids, offsets = self.word_ids.take(np.frombuffer(row, np.int32))
        edges = np.concatenate([[0], np.cumsum(np.frombuffer(lengths, np.int32))])
        self.chunk_ids.append(ids, np.diff(offsets[edges]))
        return np.fromiter((self.index.get(key, -1) for key in keys), np.int32, len(keys))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, offsets)``: the ids of text ``n`` are ``ids[offsets[n]:offsets[n + 1]]``."""
        if len(self.index) > self.max_chunks:
            self.clear()
        texts = pc.fill_null(texts, "")
        cut = self._cut(texts)
        edges = np.concatenate([[0], np.cumsum(pc.list_value_length(cut).to_numpy())])
        chunks = cut.flatten().dictionary_encode()
        keys, at = chunks.dictionary.to_pylist(), chunks.indices.to_numpy()
        del cut, chunks  # the chunks' text, which is not needed while words are encoded
        pa.default_memory_pool().release_unused()
        at = self.places(keys, self.chunk_pieces)[at]
        missing = np.concatenate([[0], np.cumsum(at < 0)])
        counts = np.diff(edges)
        whole = np.flatnonzero(np.diff(missing[edges])).tolist()  # split these texts whole
        spans = [["\n\n\n" + piece for piece in self.split(texts[n].as_py())] for n in whole]  # apart from all chunks
        unique = list({span for row in spans for span in row})
        place = dict(zip(unique, self.places(unique, lambda key: [key[3:]]).tolist()))
        parts, done = [], 0
        for n, row in zip(whole, spans):
            parts += [at[done : edges[n]], np.array([place[span] for span in row], np.int32)]
            counts[n], done = len(row), edges[n + 1]
        at = np.concatenate([*parts, at[done:]])
        ids, offsets = self.chunk_ids.take(at)
        return ids, offsets[np.concatenate([[0], np.cumsum(counts)])]


_ENCODERS: dict[int, Encoder] = {}


def _worker_encoder(broadcast) -> Encoder:
    """The Python worker's encoder, kept from task to task."""
    ranks = broadcast.value
    if id(ranks) not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[id(ranks)] = Encoder(ranks)
    return _ENCODERS[id(ranks)]


def _slices(batch: pa.RecordBatch, column: str, most: int) -> Iterator[pa.RecordBatch]:
    """Row slices whose ``column`` holds about ``most`` bytes, so that memory follows neither row count nor length."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0), np.int64)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // most)) + 1
    edges = [0, *cuts.tolist(), batch.num_rows]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def encode(df: DataFrame, ranks: dict[bytes, int], text: str = "text", tokens: str = "tokens") -> DataFrame:
    """``df`` with the token ids of column ``text`` in column ``tokens`` (array of int).

    A null or empty text has no tokens.  A column already named ``tokens`` is
    replaced; all other columns pass through.  Texts are encoded whole, without
    special tokens.
    """
    kept = [c for c in df.columns if c.lower() != tokens.lower()]
    schema = T.StructType([df.schema[c] for c in kept] + [T.StructField(tokens, T.ArrayType(T.IntegerType(), False))])
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _worker_encoder(shared)
        gc.disable()  # nothing here is cyclic, and scanning the large dictionaries would take a third of the time
        try:
            for whole in batches:
                for batch in _slices(whole, text, SLICE_BYTES):
                    ids, offsets = encoder.encode(batch[text])
                    column = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
                    yield pa.RecordBatch.from_arrays([*batch.columns, column], [*kept, tokens])
                    del ids, offsets, column
                    pa.default_memory_pool().release_unused()  # Arrow would keep what the last slice took
        finally:
            gc.enable()

    return df.select(*(F.col(f"`{c}`") for c in kept)).mapInArrow(run, schema)


#: Texts that a task decodes before it hands them on.
DECODED_ROWS = 500


def decode(df: DataFrame, ranks: dict[bytes, int], tokens: str = "tokens", decoded: str = "decoded") -> DataFrame:
    """``df`` with the bytes that column ``tokens`` stands for in column ``decoded`` (binary; no tokens: empty).

    An id outside the vocabulary raises an error.  A column already named
    ``decoded`` is replaced.
    """
    kept = [c for c in df.columns if c.lower() != decoded.lower()]
    schema = T.StructType([df.schema[c] for c in kept] + [T.StructField(decoded, T.BinaryType())])
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {rank: token for token, rank in shared.value.items()}
        for whole in batches:
            for first in range(0, whole.num_rows, DECODED_ROWS):
                batch = whole.slice(first, DECODED_ROWS)
                texts = [b"".join(map(token.__getitem__, row or ())) for row in _id_rows(batch[tokens])]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*kept, decoded])

    return df.select(*(F.col(f"`{c}`") for c in kept)).mapInArrow(run, schema)


def _id_rows(column: pa.ListArray) -> Iterator[list[int]]:
    offsets = column.offsets.to_numpy()
    ids = column.values
    for a, b in zip(offsets, offsets[1:]):
        yield ids[a:b].to_numpy().tolist()


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every text of ``documents`` after encoding and decoding it.

    ``ids_sha256`` digests the decimal ids joined by one space; ``decoded_sha256``
    digests the decoded bytes and so equals the digest of the text itself.
    """
    ranks = default_ranks()
    encoded = encode(read_table(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    return decode(encoded.drop("text"), ranks).select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encode_documents(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """``documents`` with the token ids of ``text`` in ``tokens``, and the digest of the text decoded from them in ``decoded_sha256``."""
    ranks = default_ranks()
    decoded = free_name(documents, "_decoded")
    # Stored in between, so that an executor does not hold the Python workers of both steps at the same time.
    encoded = materialize(encode(documents, ranks), "encoded-documents")
    return decode(encoded, ranks, decoded=decoded).withColumn("decoded_sha256", F.sha2(decoded, 256)).drop(decoded)
