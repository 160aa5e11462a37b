"""Recovering speakers of chat transcripts and rendering canonical turns.

A text whose speaker is unknown is cut where a line starts with a speaker marker such
as ``User:`` or ``<|assistant|>``; a turn with a role is one part as it stands. The parts of a conversation are the observations of a hidden
Markov model whose states are the roles. What a part shows is its marker, if any,
its length, whether it asks, and whether it opens the conversation. How roles follow
each other and look like is counted over all parts with a marker. The Viterbi path
then names the speaker of every part.

Long conversations are decoded in blocks: a first pass finds the best path through
each block between any two roles, a second chains the blocks, and a third decodes
each block between its fixed ends. The result is the path over the whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecare.llm.storage import saved

ROLES = ["system", "user", "assistant"]
#: Words by which transcripts name each role.
SPEAKERS = {"system": "system|instructions?|developer",
            "user": "user|human|question|q|customer|prompter|me",
            "assistant": "assistant|ai|bot|chatbot|answer|a|agent|model"}
_ANY = "|".join(SPEAKERS.values())
#: A marker stands at the start of a line: ``User:``, ``**Bot**:``, ``[user]``, ``<|user|>``, ``### User``.
MARKER = (rf"(?im)^[ \t]*(?:<\|?(?:im_start\|>)?(?:{_ANY})\|?>|\[(?:{_ANY})\]:?|#{{2,4}} ?(?:{_ANY}):?[ \t]*$"
          rf"|\*{{0,2}}(?:{_ANY})\*{{0,2}}[ \t]?:\*{{0,2}})[ \t]*")
#: Turns decoded together.
BLOCK_TURNS = 512
#: Log-probability that a marker names the wrong role.
WRONG_MARKER = -12.0


def _role_of(marker: Column) -> Column:
    name = F.lower(F.regexp_extract(marker, rf"(?i)(?<![a-z])({_ANY})(?![a-z])", 1))
    role = F.lit(None).cast("string")
    for r, names in SPEAKERS.items():
        role = F.when(name.rlike(f"^({names})$"), r).otherwise(role)
    return role


def transcript_parts(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                     role: str = "role", text: str = "text") -> DataFrame:
    """Rows of one speaker each, in ``(turn, entry, part)`` order within a conversation.

    A row that names its role is one part, also if its lines look like speaker markers.
    Blank parts are dropped, unless the text has no marker. ``copy`` keeps the parts of
    repeated rows apart, and ``other`` is a role that isn't one of ``ROLES``.
    """
    texts = F.coalesce(F.col(text), F.lit(""))
    said = F.nullif(F.lower(F.trim(F.col(role))), F.lit(""))
    marks = F.when(said.isNull(), F.concat(F.array(F.lit("")), F.regexp_extract_all(texts, F.lit(MARKER), F.lit(0)))
                   ).otherwise(F.array(F.lit("")))
    pieces = F.when(said.isNull(), F.split(texts, MARKER, -1)).otherwise(F.array(texts))
    cut = F.arrays_zip(pieces.alias("content"), marks.alias("marker"))
    row = turns.select(
        F.col(conversation).alias("conv_id"), F.col(turn).cast("long").alias("turn"),
        said.alias("said"), F.xxhash64(turn, role, text).alias("entry"), F.monotonically_increasing_id().alias("copy"),
        F.size(marks).alias("parts"), F.posexplode(cut).alias("part", "p"))
    content = F.trim(F.regexp_replace("p.content", r"^\s+|\s+$", ""))
    marker = F.coalesce(_role_of(F.col("p.marker")), F.when(F.col("part") == 0, _role_of(F.col("said"))))
    return (row.withColumn("content", content).where("content <> '' OR parts = 1")
            .select("conv_id", "turn", "entry", "copy", "part", marker.alias("marker"), "content",
                    F.when(marker.isNull(), F.col("said")).alias("other"))
            .withColumn("looks", F.least(F.floor(F.log2(F.length("content") + 1) / 2), F.lit(7)).cast("int") * 2
                        + F.col("content").rlike(r"[?？]\s*$").cast("int"))
            .withColumn("block", F.floor(F.coalesce("turn", F.lit(-1)) / BLOCK_TURNS)))


class RoleModel:
    """Log-probabilities of first roles, successions and looks, from counts."""

    def __init__(self, follows: list, looks: list):
        number = {r: i for i, r in enumerate(ROLES)}
        starts, moves, shown = np.ones(3), np.ones((3, 3)), np.ones((3, 16))
        for before, role, n in follows:
            if before is None:
                starts[number[role]] += n
            else:
                moves[number[before], number[role]] += n
        for role, look, n in looks:
            shown[number[role], look] += n
        self.starts = np.log(starts / starts.sum())
        self.moves = np.log(moves / moves.sum(axis=1, keepdims=True))
        self.shown = np.log(shown / shown.sum(axis=1, keepdims=True))

    def emissions(self, markers: list, looks: list) -> np.ndarray:
        out = self.shown[:, looks].T.copy()
        for i, marker in enumerate(markers):
            if marker is not None:
                out[i] += [0.0 if r == marker else WRONG_MARKER for r in ROLES]
        return out

    def best_through(self, emissions: np.ndarray, first: bool) -> np.ndarray:
        """Best score from each role before the rows to each role at their end."""
        score = np.tile(self.starts, (3, 1)) if first else self.moves.copy()
        score = score + emissions[0]
        for row in emissions[1:]:
            score = (score[:, :, None] + self.moves[None]).max(axis=1) + row
        return score

    def path(self, emissions: np.ndarray, before: int | None, end: int | None) -> list[int]:
        """The Viterbi path, given the role before the rows and the one at their end."""
        score = (self.starts if before is None else self.moves[before]) + emissions[0]
        came = []
        for row in emissions[1:]:
            steps = score[:, None] + self.moves
            came.append(steps.argmax(axis=0))
            score = steps.max(axis=0) + row
        states = [int(score.argmax()) if end is None else end]
        for back in reversed(came):
            states.append(int(back[states[-1]]))
        return states[::-1]


def fit_roles(parts: DataFrame) -> RoleModel:
    """Count successions and looks over every part with a marker; a few dozen sums."""
    order = Window.partitionBy("conv_id", "block").orderBy(F.col("turn").asc_nulls_last(), "entry", "copy", "part")
    known = parts.withColumn("before", F.lag("marker").over(order)).withColumn("place", F.row_number().over(order))
    known = known.where("marker IS NOT NULL")
    follows = (known.where("before IS NOT NULL OR (place = 1 AND block <= 0)")
               .groupBy("before", "marker").count().collect())
    looks = known.groupBy("marker", "looks").count().collect()
    return RoleModel(follows, looks)


_ORDER = [("turn", "ascending"), ("entry", "ascending"), ("copy", "ascending"), ("part", "ascending")]


def recover_roles(parts: DataFrame, model: RoleModel) -> DataFrame:
    """``parts`` with the column ``role`` of the most probable path of each conversation."""
    blocks = parts.groupBy("conv_id").agg(F.min("block").alias("first"), F.max("block").alias("last"))
    long = blocks.where("first < last")

    def through(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(_ORDER)
        score = model.best_through(model.emissions(rows["marker"].to_pylist(), rows["looks"].to_pylist()),
                                   rows["first"][0].as_py() == rows["block"][0].as_py())
        return rows.slice(0, 1).select(["conv_id", "block"]).append_column(
            "score", pa.array([score.ravel().tolist()], pa.list_(pa.float64())))

    def chain(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("block")
        scores = [np.array(s).reshape(3, 3) for s in rows["score"].to_pylist()]
        best, came = scores[0][0], []
        for s in scores[1:]:
            steps = best[:, None] + s
            came.append(steps.argmax(axis=0))
            best = steps.max(axis=0)
        ends = [int(best.argmax())]
        for back in reversed(came):
            ends.append(int(back[ends[-1]]))
        ends = ends[::-1]
        return (rows.select(["conv_id", "block"])
                .append_column("before", pa.array([None, *ends[:-1]], pa.int32()))
                .append_column("end", pa.array(ends, pa.int32())))

    columns, kind = parts.columns, parts.schema["conv_id"].dataType.simpleString()
    scores = (parts.join(long, "conv_id").groupBy("conv_id", "block")
              .applyInArrow(through, f"conv_id {kind}, block long, score array<double>"))
    ends = scores.groupBy("conv_id").applyInArrow(chain, f"conv_id {kind}, block long, before int, end int")
    fixed = parts.alias("p").join(ends.alias("e"), [F.col("p.conv_id") == F.col("e.conv_id"),
                                                    F.col("p.block") == F.col("e.block")], "left")

    def decode(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(_ORDER)
        states = model.path(model.emissions(rows["marker"].to_pylist(), rows["looks"].to_pylist()),
                            rows["before"][0].as_py(), rows["end"][0].as_py())
        return rows.select(columns).append_column("role", pa.array([ROLES[s] for s in states]))

    schema = parts.withColumn("role", F.lit("")).schema
    return fixed.select("p.*", "before", "end").groupBy("conv_id", "block").applyInArrow(decode, schema)


def format_chats(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                 role: str = "role", text: str = "text") -> DataFrame:
    """One row per spoken part: ``(conv_id, turn, part, role, recovered, rendered)``.

    ``recovered`` tells that neither the row nor a marker named the role. Other roles, such
    as ``tool``, stay as they are. ``rendered`` is the turn in
    the canonical form ``<|role|>``, line break, content, ``<|end|>``. Rows without a
    turn number come last, rows without a conversation form one of their own, and
    repeated rows stay. A NULL text is an empty turn. An empty table gives no rows.
    """
    parts = saved(transcript_parts(turns, conversation, turn, role, text))
    named = recover_roles(parts, fit_roles(parts))
    named = named.withColumn("role", F.coalesce("other", "role"))
    return named.select(
        "conv_id", "turn", "part", "role", F.coalesce("marker", "other").isNull().alias("recovered"),
        F.concat(F.lit("<|"), "role", F.lit("|>\n"), "content", F.lit("<|end|>")).alias("rendered"))
