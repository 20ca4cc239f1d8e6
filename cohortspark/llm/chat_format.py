"""Conversations brought into a legal order of turns and rendered for training.

A legal conversation may open with a system turn; user and assistant turns
alternate after that, the user first.  Where the stored roles break this order,
the cheapest repair is found by dynamic programming: a turn may be merged into
the one before, get another role, or follow an empty turn that is put in.

A conversation may be longer than one task can hold.  Turns are range
partitioned in order, so that a conversation lies in a run of partitions.  Costs
of a stretch of turns form a small matrix (role before, role after); the
matrices of stretches at partition borders are combined first, which fixes the
roles at each border, and every partition then repairs its own turns.
"""

from __future__ import annotations

from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortspark.llm.storage import shared_folder

# Role 0 stands for the start of a conversation.
ROLES = ("start", "system", "user", "assistant")
KNOWN = {"system": 1, "developer": 1, "user": 2, "human": 2, "prompter": 2, "assistant": 3, "gpt": 3, "bot": 3, "model": 3}
FOLLOWS = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
MERGE, INSERT, RELABEL, GUESS = 1, 2, 3, 1


def _turn_costs(role: int) -> np.ndarray:
    """Cost of a turn by the role before it and the role it gets; 0 in
    ``role`` is an unknown one."""
    costs = np.full((4, 4), np.inf)
    for before, after in FOLLOWS.items():
        for to in range(1, 4):
            label = 0 if to == role else RELABEL if role else GUESS
            if to in after:
                costs[before, to] = label
            elif to == before:
                costs[before, to] = label + MERGE
            elif any(to in FOLLOWS[middle] for middle in after):
                costs[before, to] = label + INSERT
    return costs


COSTS = np.array([_turn_costs(role) for role in range(4)])


def combined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Costs of two stretches, one after the other."""
    return (first[:, :, None] + second[None]).min(axis=1)


def repaired(roles: list[int], start: int = 0, end: int | None = None) -> list[int]:
    """The cheapest legal roles of a stretch of turns after a turn of role
    ``start``; the last one is ``end`` where it is given."""
    best, back = np.where(np.arange(4) == start, 0.0, np.inf), []
    for role in roles:
        through = best[:, None] + COSTS[role]
        back.append(through.argmin(axis=0))
        best = through.min(axis=0)
    out = [int(best.argmin()) if end is None else end]
    for step in reversed(back[1:]):
        out.append(int(step[out[-1]]))
    return out[::-1]


def _conversations(batch: pa.RecordBatch):
    """(conversation, roles) of each run of turns."""
    roles = [KNOWN.get((r or "").strip().lower(), 0) for r in batch.column("role").to_pylist()]
    for conv, turns in groupby(zip(batch.column("conv_id").to_pylist(), roles), key=lambda x: x[0]):
        yield conv, [role for _, role in turns]


def _border_costs(batches):
    """Cost matrices of a partition's first and last conversation."""
    found: list[list] = []
    for batch in batches:
        for conv, roles in _conversations(batch):
            if not found or found[-1][0] != conv:
                found = [*found[:1], [conv, None]]
            costs = found[-1][1]
            for role in roles:
                costs = COSTS[role] if costs is None else combined(costs, COSTS[role])
            found[-1][1] = costs
    yield pa.RecordBatch.from_arrays(
        [pa.array([TaskContext.get().partitionId()] * len(found), pa.int64()), pa.array([x[0] for x in found], pa.int64()),
         pa.array([x[1].ravel().tolist() for x in found], pa.list_(pa.float64()))], names=["part", "conv_id", "costs"])


def _border_roles(stretches: list) -> dict[tuple[int, int], tuple[int, int]]:
    """Roles before and at the end of each stretch of the conversations that
    lie in several partitions."""
    out = {}
    for conv, run in groupby(sorted(stretches, key=lambda r: (r.conv_id, r.part)), key=lambda r: r.conv_id):
        run = list(run)
        best, back = np.array([0.0, np.inf, np.inf, np.inf]), []
        for r in run if len(run) > 1 else ():
            through = best[:, None] + np.array(r.costs).reshape(4, 4)
            back.append(through.argmin(axis=0))
            best = through.min(axis=0)
        end = int(best.argmin())
        for r, step in zip(reversed(run), reversed(back)):
            out[r.part, conv] = int(step[end]), end
            end = int(step[end])
    return out


def _repair(batches, borders: dict[tuple[int, int], tuple[int, int]]):
    """Adds each turn's role, whether it joins the turn before, and the role of
    an empty turn before it."""
    part, held = TaskContext.get().partitionId(), []
    place = part << 33

    def fixed(table: pa.Table):
        nonlocal place
        for batch in table.combine_chunks().to_batches():
            roles, merged, added = [], [], []
            for conv, turns in _conversations(batch):
                before, end = borders.get((part, conv), (0, None))
                for role in repaired(turns, before, end):
                    roles.append(ROLES[role])
                    legal = role in FOLLOWS[before]
                    merged.append(not legal and role == before)
                    middle = next((m for m in FOLLOWS[before] if role in FOLLOWS[m]), 0)
                    added.append(None if legal or role == before else ROLES[middle])
                    before = role
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn"), pa.array(np.arange(place, place + len(roles))), batch.column("text"),
                 pa.array(roles, pa.string()), pa.array(merged, pa.bool_()), pa.array(added, pa.string())],
                names=["conv_id", "turn", "place", "text", "role", "merged", "added_before"])
            place += len(roles)

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            table = pa.Table.from_batches(held)
            last = pc.index(table["conv_id"], table["conv_id"][-1]).as_py()
            yield from fixed(table[:last])  # the last conversation may go on
            held = table[last:].to_batches()
    if held:
        yield from fixed(pa.Table.from_batches(held))


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """One row per turn of ``turns`` (conv_id, turn, role, text): conv_id, turn,
    place (ascending within a conversation), role (as repaired), merged,
    added_before and rendered.

    A conversation's ``rendered`` values, put together by ``place``, are its
    training text: each turn begins with its role's mark on a line.  Turns are ordered by number, null ones first, and ties by
    role and text.  Null roles and unknown ones get whatever is cheapest; null
    texts are empty.  Turns without conv_id are left out.
    """
    spark = turns.sparkSession
    spark.sparkContext.setCheckpointDir(shared_folder(spark))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.col("role").cast("string").alias("role"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    order = ["conv_id", "turn", "role", F.xxhash64("text")]
    # Both passes must see the same partitions, which checkpoint() keeps.
    rows = rows.where("conv_id is not null").repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    stretches = rows.select("conv_id", "role").mapInArrow(_border_costs, "part long, conv_id long, costs array<double>").collect()
    schema = StructType.fromDDL("conv_id long, turn long, place long, text string, role string, merged boolean, added_before string")
    fixed = rows.mapInArrow(partial(_repair, borders=_border_roles(stretches)), schema)
    text = F.replace(F.col("text"), F.lit("<|"), F.lit("< |"))  # no text may pose as a turn's mark
    mark = F.concat(F.lit("\n<|"), F.col("role"), F.lit("|>\n"))
    added = F.coalesce(F.concat(F.lit("\n<|"), F.col("added_before"), F.lit("|>\n")), F.lit(""))
    return fixed.select("conv_id", "turn", "place", "role", "merged", "added_before",
                        F.when(F.col("merged"), F.concat(F.lit("\n"), text)).otherwise(F.concat(added, mark, text)).alias("rendered"))


def conversation_turns(spark: SparkSession, folder: str) -> DataFrame:
    """All turns of the stored conversations, repaired and rendered."""
    return repaired_conversations(spark.read.parquet(f"{folder}/conversations.parquet"))
