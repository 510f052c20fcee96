"""Repair of damaged conversations.

A sound conversation is a user and an assistant in turn, ending with the assistant, after an
optional system turn. Each conversation is aligned to such sequences by edit distance, and
the cheapest edits are applied: keep a turn, give it another role, delete it, or insert an
empty one. Blank and repeated turns must go; a turn that breaks off costs extra if it stays.

The alignment needs one letter per turn, so texts never meet in one task: they are joined to
their edits turn by turn.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import cut_lineage

ROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
ROLES = {"s": "system", "u": "user", "a": "assistant"}
BLOCK = 4096
NEVER = 1 << 60
# Costs of a turn's row that may still lie on a cheapest path. Two paths that await the same
# role differ in length by an even number, and an inserted turn changes the awaited role, so
# a cell dearer than the cheapest of its row by more than two insertions is out of reach.
BAND = 2 * INSERT_COST

SPACE = "\\x20\\x09-\\x0D"


class _Row:
    """Least costs of aligning the remaining turns to the last ``length`` roles of a sound
    conversation, for each length within the band."""

    def __init__(self, first: int, costs: list[int]):
        # The band: everything outside costs more than the incumbent allows.
        limit = min(costs) + BAND
        inside = [i for i, c in enumerate(costs) if c <= limit]
        self.first = first + inside[0]
        self.costs = costs[inside[0]:inside[-1] + 1]

    def __getitem__(self, length: int) -> int:
        at = length - self.first
        return self.costs[at] if 0 <= at < len(self.costs) else NEVER

    @property
    def lengths(self) -> range:
        return range(self.first, self.first + len(self.costs))


def _stay_cost(turn: str, length: int) -> tuple[int, int]:
    """Costs of keeping a turn, and of giving it the other role, where ``length`` roles are
    still to come. The last one is the assistant's."""
    if turn == "-":
        return NEVER, NEVER
    broken = TRUNCATED_COST if turn.isupper() else 0
    fits = turn.lower() == ("a" if length % 2 else "u")
    return (broken if fits else NEVER), broken + ROLE_COST


def _fill(turns: str) -> list[_Row]:
    """The cost rows of all turns, last turn first, and one for the end."""
    rows = [_Row(0, [INSERT_COST * k for k in range(BAND // INSERT_COST + 1)])]
    for turn in reversed(turns):
        after = rows[-1]
        first, last = after.first, after.lengths[-1]
        stays = [min(_stay_cost(turn, length)) for length in (0, 1)]
        costs: list[int] = []
        while first + len(costs) <= last + 1 or costs[-1] + INSERT_COST <= min(costs) + BAND:
            length = first + len(costs)
            stay = stays[length % 2] + after[length - 1] if length else NEVER
            insert = costs[-1] + INSERT_COST if costs else NEVER
            costs.append(min(stay, insert, after[length] + DELETE_COST))
        rows.append(_Row(first, costs))
    return rows[::-1]


def align_turns(turns: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a conversation.

    ``turns`` has one letter per turn: the initial of its role (any other role is ``x``), as a
    capital if the text breaks off, or ``-`` for a turn that must go. The audit has one
    letter per edit: Keep, Rerole, Delete, Insert. The turns are aligned to every length of
    the sound sequence at once; where lengths or paths cost the same, their audits are
    compared letter by letter and the first in ASCII order wins. Time and memory grow with the
    turns times the width of the band, which is a tenth of the turns where many are damaged.
    """
    rows, n = _fill(turns), len(turns)

    def after_system(i: int) -> dict[int, int]:
        """Lengths that may follow when turn ``i`` is kept as the system turn."""
        if turns[i] not in "sS":
            return {}
        cost = TRUNCATED_COST if turns[i] == "S" else 0
        return {k: cost + rows[i + 1][k] for k in rows[i + 1].lengths if k and k % 2 == 0}

    # Least cost while the system turn is still to come.
    system = [NEVER] * (n + 1)
    for i in range(n - 1, -1, -1):
        system[i] = min([system[i + 1] + DELETE_COST, *after_system(i).values()])
    plain = {k: rows[0][k] for k in rows[0].lengths if k % 2 == 0}
    best = min([system[0], *plain.values()])
    lengths, awaiting = {k for k, cost in plain.items() if cost == best}, system[0] == best

    audit, i = [], 0
    while i < n or 0 not in lengths:
        row, rest = rows[i], rows[i + 1] if i < n else None
        if rest:
            deleted = {k for k in lengths if rest[k] + DELETE_COST == row[k]}
            awaits = awaiting and system[i + 1] + DELETE_COST == system[i]
            if deleted or awaits:
                audit.append("D")
                i, lengths, awaiting = i + 1, deleted, awaits
                continue
        inserted = {k - 1 for k in lengths if k and row[k - 1] + INSERT_COST == row[k]}
        if inserted:
            audit.append("I")
            lengths, awaiting = inserted, False
            continue
        kept = {k - 1 for k in lengths if k and _stay_cost(turns[i], k)[0] + rest[k - 1] == row[k]}
        if awaiting:
            kept |= {k for k, cost in after_system(i).items() if cost == system[i]}
        audit.append("K" if kept else "R")
        lengths = kept or {k - 1 for k in lengths if k and _stay_cost(turns[i], k)[1] + rest[k - 1] == row[k]}
        i, awaiting = i + 1, False
    return best, "".join(audit)


@lru_cache(maxsize=50_000)
def _align_short(turns: str) -> tuple[int, str]:
    return align_turns(turns)


@F.arrow_udf(T.StructType([T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType())]))
def _aligned(turns: pa.Array) -> pa.Array:
    found = [(_align_short if len(t) <= 64 else align_turns)(t) for t in turns.to_pylist()]
    return pa.StructArray.from_arrays(
        [pa.array([c for c, _ in found], pa.int64()), pa.array([a for _, a in found], pa.string())], ["cost", "audit"]
    )


def judge_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role`` and ``text`` with each turn's ``position`` from 1 and its
    ``fault``: blank, duplicate (role and text seen earlier), truncated (the last character
    that is no white space is none of ``.!?``) or null.

    Turns are ordered by ``turn``, nulls first, and equal ones by role and text. A null role or
    text counts as empty; other columns are dropped."""
    clean = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text", "copy")
    return clean.withColumn("copy", F.row_number().over(copies)).select(
        "conv_id", "turn", "role", "text", F.row_number().over(in_order).alias("position"),
        F.lag(F.substring("role", 1, 1)).over(in_order).alias("initial_before"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(in_order))).alias("new_turn"),
        F.when(~F.col("text").rlike(f"[^{SPACE}]"), "blank").when(F.col("copy") > 1, "duplicate")
        .when(~F.col("text").rlike(f"[.!?][{SPACE}]*+\\z"), "truncated").alias("fault"),
    )


def audit_conversations(judged: DataFrame) -> DataFrame:
    """One row per conversation of :func:`judge_turns`: ``gaps`` in its turn numbers, turns by
    fault, ``illegal`` neighbours, and the ``cost`` and ``audit`` of the cheapest repair.

    Neighbours are illegal unless their roles begin with su, ua or au. Letters are put
    together in blocks, so a long conversation takes one byte per turn."""
    initial = F.substring("role", 1, 1)
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "-").otherwise(
        F.when(F.col("fault") == "truncated", F.upper(F.when(initial.isin(*ROLES), initial).otherwise("x")))
        .otherwise(F.when(initial.isin(*ROLES), initial).otherwise("x"))
    )
    pair = F.concat("initial_before", initial)
    blocks = judged.groupBy("conv_id", F.floor(F.col("position") / BLOCK).alias("block")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", letter.alias("letter")))),
                                 lambda t: t["letter"]), "").alias("letters"),
        F.min("turn").alias("first"), F.max("turn").alias("last"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.count_if(~pair.isin("su", "ua", "au")).alias("illegal"),
        # Equal turn numbers are neighbours, so each is counted where it comes first.
        F.count_if("new_turn").alias("distinct_turns"),
    )
    whole = blocks.groupBy("conv_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "letters"))),
                                 lambda b: b["letters"]), "").alias("turns"),
        F.coalesce(F.max("last") - F.min("first") + 1 - F.sum("distinct_turns"), F.lit(0)).alias("gaps"),
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")],
    )
    return whole.withColumn("repair", _aligned("turns")).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "repair.cost", "repair.audit"
    )


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each audit as one row per turn of the repaired conversation, in small batches."""
    for batch in batches:
        for conv_id, audit in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            length = len(audit) - audit.count("D")
            position = turn = 0
            rows: list[tuple] = []
            for edit in audit:
                position += edit != "I"
                if edit == "D":
                    continue
                turn += 1
                role = None if edit == "K" else ROLES["a" if (length - turn) % 2 == 0 else "u"]
                rows.append((conv_id, None if edit == "I" else position, turn, edit, role))
                if len(rows) == BLOCK:
                    yield _edit_batch(rows)
                    rows = []
            if rows:
                yield _edit_batch(rows)


def _edit_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.string())
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
        ["conv_id", "position", "new_turn", "edit", "new_role"],
    )


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The audits of all conversations and their repaired turns.

    Audits are those of :func:`audit_conversations`, saved in the checkpoint folder. Repaired
    turns have ``conv_id``, ``turn`` (from 1, without gaps), ``role``, ``text`` and ``edit``;
    an inserted turn has an empty text, and a conversation of which nothing is left has no
    row. How nulls, ties and other columns are taken is told at :func:`judge_turns`. An empty
    table gives two empty ones.
    """
    judged = judge_turns(turns)
    audits = cut_lineage(audit_conversations(judged))
    edits = audits.select("conv_id", "audit").mapInArrow(
        _edits, "conv_id bigint, position int, new_turn int, edit string, new_role string"
    )
    # One turn is one key here, so the texts of a long conversation spread over all tasks.
    repaired = edits.join(judged.select("conv_id", "position", "role", "text"), on=["conv_id", "position"], how="left")
    return audits, repaired.select(
        "conv_id", F.col("new_turn").alias("turn"), F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), "edit",
    )
