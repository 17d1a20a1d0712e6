"""Chat formatting: who speaks on each line of a transcript, and every turn in one canonical form.

Speakers are hidden states of a Markov model.  A line shows a speaker marker
(a role given beside it or, without one, ``User:`` at its start, under many
names), perhaps a hint (such a start of a text whose role is given, which may be
plain language: ``Answer: 42``) and plain features: its length, whether it asks,
whether it has several lines.
Probabilities are counted over all lines whose marker is known.  The Viterbi
path through a conversation then gives every line a role, also where markers are
missing or contradict the course of the talk.

A conversation may have any number of lines.  It is cut into blocks; each block
is first summed up as the best score from every role to every role, the blocks
of a conversation are linked by these small tables, and then each block is
traced on its own.  This gives the same path as one pass over the whole, and no
task holds more than a block of short codes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewlog.sources.state import materialize
from viewlog.sources.tables import read_table

ROLES = ("system", "user", "assistant")
#: Names under which transcripts mark each role.
MARKERS = {
    "system": ("system", "instruction", "instructions", "context"),
    "user": ("user", "human", "customer", "client", "question", "q", "me"),
    "assistant": ("assistant", "ai", "bot", "agent", "model", "answer", "a", "support"),
}
NAMES = "|".join(sorted((n for names in MARKERS.values() for n in names), key=len, reverse=True))
INLINE = r"(?i)^\s*[\[<*#]*\s*(" + NAMES + r")\s*[\]>*]*\s*:\s*"
#: What follows where a line starts with a marker.
AHEAD = r"(?=[^\S\n]*+[\[<*#]*+[^\S\n]*+(?:" + NAMES + r")[^\S\n]*+[\]>*]*+[^\S\n]*+:)"
#: Chance that a marker names the true speaker.
MARKER_TRUST = 0.98
#: Chance that a hint names the true speaker.
HINT_TRUST = 0.6
SHAPES = 16
BLOCK = 1_000


def _role_number(name: Column) -> Column:
    """0, 1, 2 for a known marker name, 3 for any other or none."""
    clean = F.lower(F.trim(F.coalesce(name, F.lit(""))))
    number = F.lit(3)
    for n, role in enumerate(ROLES):
        number = F.when(clean.isin(*MARKERS[role]), n).otherwise(number)
    return number


def _shape(body: Column) -> Column:
    """Length class, question and line features as a number below ``SHAPES``."""
    size = F.length(body)
    length = F.when(size < 40, 0).when(size < 200, 1).when(size < 800, 2).otherwise(3)
    return length * 4 + F.contains(body, F.lit("?")).cast("int") * 2 + F.contains(body, F.lit("\n")).cast("int")


class RoleModel:
    """Log-probabilities of starts, transitions and observations (code: ``(marker * 4 + hint) * SHAPES + shape``)."""

    def __init__(self, starts: np.ndarray, moves: np.ndarray, shapes: np.ndarray):
        share = lambda counts: np.log((counts + 1) / (counts + 1).sum(axis=-1, keepdims=True))
        self.start, self.move = share(starts), share(moves)
        marker, hint = self._named(MARKER_TRUST), self._named(HINT_TRUST)
        seen = marker[:, :, None, None] + hint[:, None, :, None] + share(shapes)[:, None, None, :]
        self.seen = seen.reshape(3, 16 * SHAPES)

    @staticmethod
    def _named(trust: float) -> np.ndarray:
        """Score of each role (rows) if role 0, 1, 2 or none (columns) is named with this much trust."""
        scores = np.full((3, 4), np.log((1 - trust) / 2))
        scores[np.arange(3), np.arange(3)], scores[:, 3] = np.log(trust), 0.0
        return scores

    def transfer(self, codes: np.ndarray) -> np.ndarray:
        """Best score from each role before the block to each role on its last line."""
        best = np.where(np.eye(3) > 0, 0.0, -np.inf)
        for code in codes:
            best = (best[:, :, None] + self.move).max(axis=1) + self.seen[:, code]
        return best

    def trace(self, codes: np.ndarray, before: int, last: int) -> list[int]:
        """The best roles of a block between the role before it (-1: it opens the conversation) and that of its last line."""
        score = (self.start if before < 0 else self.move[before]) + self.seen[:, codes[0]]
        back = []
        for code in codes[1:]:
            steps = score[:, None] + self.move
            back.append(steps.argmax(axis=0))
            score = steps.max(axis=0) + self.seen[:, code]
        path = [last if last >= 0 else int(score.argmax())]
        for step in reversed(back):
            path.append(int(step[path[-1]]))
        return path[::-1]

    def link(self, tables: list[np.ndarray], first: np.ndarray) -> list[int]:
        """The best role on the last line of each block; ``first`` scores the roles at the end of the first one."""
        score, back = first, []
        for table in tables[1:]:
            steps = score[:, None] + table
            back.append(steps.argmax(axis=0))
            score = steps.max(axis=0)
        path = [int(score.argmax())]
        for step in reversed(back):
            path.append(int(step[path[-1]]))
        return path[::-1]


def fit(lines: DataFrame) -> RoleModel:
    """Count starts, transitions and shapes over all lines with a known marker (columns as made in ``_numbered``)."""
    known = lines.where("marker < 3")
    counts = known.groupBy("marker", "previous", "shape").count().collect()  # at most 3 * 5 * SHAPES rows
    starts, moves, shapes = np.zeros(3), np.zeros((3, 3)), np.zeros((3, SHAPES))
    for row in counts:
        shapes[row["marker"], row["shape"]] += row["count"]
        if row["previous"] == -1:
            starts[row["marker"]] += row["count"]
        elif row["previous"] < 3:
            moves[row["previous"], row["marker"]] += row["count"]
    return RoleModel(starts, moves, shapes)


def _turns(df: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """``(conv_id, turn, parts, tie)``: one row per row of ``df``, its text as one or several lines of talk."""
    body, given = F.coalesce(F.col(text), F.lit("")), _role_number(F.col(role))

    def read(part: Column) -> Column:
        return F.struct(F.regexp_replace(part, INLINE, "").alias("text"), _role_number(F.regexp_extract(part, INLINE, 1)).alias("marker"), F.lit(3).alias("hint"))

    split = F.transform(F.split(F.regexp_replace(body, r"(?i)^\s++" + AHEAD, ""), r"(?i)\r?\n" + AHEAD), read)
    hint = _role_number(F.regexp_extract(body, INLINE, 1))
    transcript = (hint < 3) & (F.size(F.array_distinct(F.transform(split, lambda part: part["marker"]))) > 1)
    whole = F.when(given < 3, F.struct(body.alias("text"), given.alias("marker"), hint.alias("hint"))).otherwise(read(body))
    parts = F.when(transcript, split).otherwise(F.array(whole))
    turns = df.select(F.col(conversation).alias("conv_id"), F.col(turn).alias("turn"), parts.alias("parts"))
    return turns.withColumn("tie", F.xxhash64("parts"))


def _numbered(turns: DataFrame) -> DataFrame:
    """``(conv_id, turn, line, marker, previous, shape, hint, block, text)``: the lines of ``turns``, numbered in each conversation.

    Turns are stored in ranges of conversation and turn, so that a long
    conversation lies in several.  Rows are numbered inside a range and moved
    on by what the conversation has in earlier ones.
    """
    place = ["conv_id", "turn", "tie"]
    stored = materialize(turns.repartitionByRange(*place).withColumn("piece", F.spark_partition_id()), "chat-turns")
    last = F.element_at("parts", -1)["marker"]
    pieces = stored.groupBy("conv_id", "piece").agg(F.sum(F.size("parts")).alias("n"), F.max_by(last, F.struct("turn", "tie")).alias("last"))
    course = Window.partitionBy("conv_id").orderBy("piece")
    pieces = pieces.select(
        F.col("conv_id").alias("conv"),
        F.col("piece").alias("at_piece"),
        F.coalesce(F.sum("n").over(course.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"),
        F.lag("last", 1, -1).over(course).alias("entering"),
    )
    order = Window.partitionBy("conv_id", "piece").orderBy("turn", "tie")
    earlier = F.coalesce(F.sum(F.size("parts")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    lines = (
        stored.withColumns({"earlier": earlier, "before": F.lag(last).over(order)})
        .join(pieces, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("piece") == F.col("at_piece")))
        .select("conv_id", "turn", (F.col("earlier") + F.col("offset")).alias("first"), F.coalesce("before", "entering").alias("before"), "parts")
        .withColumn("parts", F.transform("parts", lambda part, i: part.withField("previous", F.get("parts", i - 1)["marker"])))
        .select("conv_id", "turn", "first", "before", F.posexplode("parts").alias("at", "part"))
        .select(
            "conv_id",
            "turn",
            (F.col("first") + F.col("at")).cast("int").alias("line"),
            F.col("part.marker").alias("marker"),
            F.coalesce("part.previous", "before").alias("previous"),
            _shape(F.col("part.text")).alias("shape"),
            F.col("part.hint").alias("hint"),
            F.col("part.text").alias("text"),
        )
    )
    return lines.withColumn("block", F.floor(F.col("line") / BLOCK))


def parse(df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``(conv_id, turn, line, role, text, rendered)``: every line of talk in ``df`` with its recovered role and canonical form.

    A text is one line of talk.  Only a transcript, which opens with a marker and
    has markers of two roles or more at the start of its lines, is cut there into
    several.  Markers are removed from transcripts and from texts whose ``role``
    is unknown; any other text stays as it is.  ``line`` counts from 0 in each
    conversation by ``turn``, nulls first; equal turns follow in an order that
    depends on their role and text only.  A null text is an empty turn.  Other
    columns of ``df`` are left out.
    """
    spark = df.sparkSession
    lines = materialize(_numbered(_turns(df, conversation, turn, role, text)), "chat-lines")
    model = spark.sparkContext.broadcast(fit(lines))

    def transfer(codes: pd.Series) -> pd.Series:
        return pd.Series([model.value.transfer(c).ravel() for c in codes], dtype=object)

    def ends(tables: pd.Series, codes: pd.Series) -> pd.Series:
        """Last role of each block of a conversation; ``codes`` are those of its first block."""
        found = []
        for rows, first in zip(tables, codes):
            known = model.value
            score = known.start + known.seen[:, first[0]]
            if len(first) > 1:
                score = (score[:, None] + known.transfer(first[1:])).max(axis=0)
            found.append(known.link([np.asarray(row, float).reshape(3, 3) for row in rows], score))
        return pd.Series(found, dtype=object)

    def trace(codes: pd.Series, before: pd.Series, last: pd.Series) -> pd.Series:
        return pd.Series([model.value.trace(c, int(b), int(e)) for c, b, e in zip(codes, before, last)], dtype=object)

    code = F.struct("line", ((F.col("marker") * 4 + F.col("hint")) * SHAPES + F.col("shape")).alias("code"))
    blocks = lines.groupBy("conv_id", "block").agg(F.sort_array(F.collect_list(code)).alias("found")).select("conv_id", "block", F.col("found.code").alias("codes"))
    blocks = materialize(blocks.withColumn("table", F.pandas_udf(transfer, "array<double>")("codes")), "chat-blocks")
    linked = (
        blocks.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("block", "table"))).alias("all"), F.min_by("codes", "block").alias("first"))
        .withColumn("ends", F.pandas_udf(ends, "array<int>")(F.col("all.table"), "first"))
        .select(F.col("conv_id").alias("conv"), "ends")
    )
    here = F.col("block").cast("int")
    roles = (
        blocks.join(linked, F.col("conv_id").eqNullSafe(F.col("conv")))
        .select("conv_id", "block", F.pandas_udf(trace, "array<int>")("codes", F.coalesce(F.get("ends", here - 1), F.lit(-1)), F.get("ends", here)).alias("roles"))
        .select(F.col("conv_id").alias("conv"), F.col("block").alias("part"), "roles")
    )
    named = F.array(*map(F.lit, ROLES))[F.get("roles", (F.col("line") % BLOCK).cast("int"))]
    return (
        lines.join(roles, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("block") == F.col("part")))
        .select("conv_id", "turn", "line", named.alias("role"), "text")
        .withColumn("rendered", F.concat(F.lit("<|"), "role", F.lit("|>\n"), F.trim("text"), F.lit("\n<|end|>\n")))
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of talk in ``conversations`` with its recovered role in canonical form."""
    return parse(read_table(spark, data_dir, "conversations"))
