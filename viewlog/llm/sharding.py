"""Shards of near-equal bytes by sampled splitters.

Records are ordered by a key made of their text's checksum and a hash of their
id, so equal texts stand together.  A sample in which every record appears with
a chance in proportion to its size gives quantiles of the bytes along that
order; they cut it into many short ranges.  Ranges that turn out overfull are
cut again.  The ranges then fill the shards by their exact bytes, the heaviest
first, each into the emptiest shard.  All ranges of a group of equal texts go to
the same shard, unless the group outweighs a shard, in which case it is spread
by id.

Only checksums, sizes and ids are stored and shuffled, never texts, and what
reaches the driver is one number per range.
"""

from __future__ import annotations

from bisect import bisect_right
from heapq import heapreplace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewlog.llm.common import free_name
from viewlog.sources.state import materialize
from viewlog.sources.tables import read_table

SHARDS = 16
#: Ranges per shard, at least; a shard's bytes differ from the mean by about one range.
RANGES_PER_SHARD = 64
#: Each range is sorted in one task, so there are more ranges if they would hold more rows than this.
ROWS_PER_RANGE = 2_000_000
SAMPLES_PER_RANGE = 24
#: A range is cut again above this multiple of the mean.
OVERFULL = 3
#: Bits of the key below the checksum.
SPREAD_BITS = 30


def _range_of(key: Column, splitters: list[int]) -> Column:
    """Number of ``splitters`` up to ``key``, found in two steps of about the square root of their number."""
    if not splitters:
        return F.lit(0)
    width = int(len(splitters) ** 0.5) + 1
    blocks = [splitters[i : i + width] for i in range(0, len(splitters), width)]
    firsts = F.array(*[F.lit(block[0]) for block in blocks])
    block = F.size(F.filter(firsts, lambda s: s <= key)) - 1
    table = F.array(*[F.array(*map(F.lit, block)) for block in blocks])
    return F.when(block >= 0, block * width + F.size(F.filter(F.get(table, block), lambda s: s <= key))).otherwise(0)


def _whole_groups(quantiles: list[int]) -> list[int]:
    """Splitters moved to the start of their group of equal texts; a group that spans several has ranges of its own."""
    groups = [q >> SPREAD_BITS for q in quantiles]
    heavy = {a for a, b in zip(groups, groups[1:]) if a == b}
    starts = {g << SPREAD_BITS for g in groups} | {(g + 1) << SPREAD_BITS for g in heavy}
    return sorted(starts | {q for q, g in zip(quantiles, groups) if g in heavy})


def _weigh(records: DataFrame, key: str, splitters: list[int]) -> dict[int, tuple[int, int]]:
    """Bytes and rows of each range; one row per range reaches the driver."""
    ranged = records.groupBy(_range_of(F.col(key), splitters).alias("r")).agg(F.sum("size"), F.count("*"))
    return {r: (size, rows) for r, size, rows in ranged.collect()}


def _fill(sizes: dict[int, int], edges: list[int], shards: int) -> dict[int, int]:
    """The shard of each range: heaviest first into the emptiest shard, ranges of one group together if a shard can hold them."""
    groups: dict[int, list[int]] = {}
    for r in sorted(sizes):
        groups.setdefault(edges[r] >> SPREAD_BITS, []).append(r)
    together = []
    for members in groups.values():
        size = sum(sizes[r] for r in members)
        together += [(size, members)] if size * shards <= sum(sizes.values()) else [(sizes[r], [r]) for r in members]
    filled, shard_of = [(0, shard) for shard in range(shards)], {}
    for size, members in sorted(together, key=lambda part: (-part[0], part[1])):
        used, shard = filled[0]
        heapreplace(filled, (used + size, shard))
        shard_of |= dict.fromkeys(members, shard)
    return shard_of


def assign_shards(records: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``records`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    Needs the columns ``doc_id``, ``size`` (bytes, 1 or more) and
    ``text_crc32``; others pass through, and ``shard`` and ``slot`` are
    replaced.  Records alike in all three columns get slots in any order.
    """
    own = {name: free_name(records, name) for name in ("_key", "_range", "_row")}
    key, place, row = own.values()
    spread = F.shiftleft(F.col("text_crc32"), SPREAD_BITS) + F.pmod(F.xxhash64("doc_id", "size"), F.lit(1 << SPREAD_BITS))
    keyed = materialize(records.drop("shard", "slot").withColumn(key, spread), "shard-records")
    total, count = keyed.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    ranges = max(shards * RANGES_PER_SHARD, count // ROWS_PER_RANGE)
    step = max(total / (ranges * SAMPLES_PER_RANGE), 1)
    # A record of ``size`` bytes stands for size / step samples, the fraction decided by its hash.
    chance = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 20)) / F.lit(float(1 << 20))
    sample = keyed.select(F.col(key).alias("key"), F.floor(F.col("size") / step + chance).alias("times")).where("times > 0").collect()
    drawn = sorted((r["key"], r["times"]) for r in sample)  # at most ranges * SAMPLES_PER_RANGE, by construction about so many
    weights = list(accumulate(times for _, times in drawn))
    quantiles = [drawn[bisect_right(weights, weights[-1] * q // ranges)][0] for q in range(1, ranges)] if drawn else []
    splitters = _whole_groups(quantiles)
    found = _weigh(keyed, key, splitters)
    edges = [0, *splitters, 1 << (32 + SPREAD_BITS)]
    cuts = []
    for r, (size, rows) in found.items():
        parts, width = int(size * ranges / max(total, 1)) + 1, edges[r + 1] - edges[r]
        if parts > OVERFULL and rows > 1:  # keys are hashes, so equal steps cut evenly
            steps = [edges[r] + width * n // parts for n in range(1, parts)]
            cuts += steps if width <= 1 << SPREAD_BITS else [cut >> SPREAD_BITS << SPREAD_BITS for cut in steps]
    if cuts:
        splitters = sorted({*splitters, *cuts})
        edges = [0, *splitters]
        found = _weigh(keyed, key, splitters)
    shard_of = _fill({r: size for r, (size, _) in found.items()}, edges, shards)
    first_slot, filled = {}, [0] * shards
    for r, shard in sorted(shard_of.items()):
        first_slot[r] = filled[shard]
        filled[shard] += found[r][1]
    order = Window.partitionBy(place).orderBy(key, "doc_id")
    tables = [F.array(*[F.lit(of.get(r, 0)) for r in range(len(splitters) + 1)]) for of in (shard_of, first_slot)]
    return (
        keyed.withColumn(place, _range_of(F.col(key), splitters))
        .withColumn(row, F.row_number().over(order) - 1)
        .withColumns({"shard": F.get(tables[0], F.col(place)), "slot": (F.get(tables[1], F.col(place)) + F.col(row)).cast("long")})
        .drop(key, place, row)
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard among sixteen of near-equal bytes, and its slot there."""
    text = F.coalesce("text", F.lit(""))
    records = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return assign_shards(records).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
