"""Chat formatting with minimum-cost role repair.

A legal conversation has at most one system message, at its start, and then user and assistant
messages in turn, the user first. Each turn may keep its role, get another, be merged into the
message before it, or have an empty message inserted in front. Dynamic programming over the states
of that automaton picks the cheapest repair of the whole conversation, which is then rendered.

A long conversation is cut into parts of ``PART`` turn numbers; where more turns than that share these
numbers or have none, the part is cut again by their order, in ranges over all tasks. The cheapest ways through a part from
each state to each other are a small table, and such tables combine, so parts are repaired side by
side once it is known in which states they begin and end. Putting the parts' texts together in order
gives the conversation.

Defined cases: rows repeated whole count once; roles other than system, user and assistant, null too,
cost less to relabel; null texts are empty; turns without a number come last and those that share one
are ordered by role and text; rows without a conv_id make up one conversation; markers inside a text
are broken up; other columns are ignored, whatever their names.
"""

from __future__ import annotations

from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PART, BUCKET_ROWS = 1000, 20_000
ROLES = ("system", "user", "assistant")
START = 3  # the other states are the role of the last message
FOLLOWS = {START: (0, 1), 0: (1,), 1: (2,), 2: (1,)}
RELABEL, RELABEL_UNKNOWN, MERGE, INSERT = 3.0, 1.0, 1.0, 2.0
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


@cache
def moves(role: str | None) -> dict[tuple[int, int], tuple[float, tuple[int, ...], bool]]:
    """For each pair of states before and after a turn: the least cost, the empty messages put before it, and if it is merged."""
    best: dict[tuple[int, int], tuple[float, tuple[int, ...], bool]] = {}
    for before in range(4):
        ways = [((), after, False) for after in FOLLOWS[before]] + [((), before, True)] * (before != START)
        ways += [((x,), after, False) for x in FOLLOWS[before] for after in FOLLOWS[x]]
        for put, after, merged in ways:
            cost = INSERT * len(put) + MERGE * merged + (0 if role == ROLES[after] else RELABEL if role in ROLES else RELABEL_UNKNOWN)
            best[before, after] = min(best.get((before, after), (np.inf, (), False)), (cost, put, merged))
    return best


@cache
def costs(role: str | None) -> np.ndarray:
    table = np.full((4, 4), np.inf)
    for states, (cost, _, _) in moves(role).items():
        table[states] = cost
    return table


ENDING = np.array([INSERT, 0.0, 0.0, 0.0])  # a system message alone gets an empty user message


def through(roles: list[str | None]) -> np.ndarray:
    """Least cost of the turns from each state to each other."""
    total = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    for role in roles:
        total = (total[:, :, None] + costs(role)[None]).min(axis=1)
    return total


def path(tables: list[np.ndarray], begin: int, end: np.ndarray) -> list[int]:
    """The cheapest states before each table and after the last; ``end`` has the cost of each last state."""
    reached = [np.where(np.arange(4) == begin, 0.0, np.inf)]
    for table in tables:
        reached.append((reached[-1][:, None] + table).min(axis=0))
    states = [int((reached[-1] + end).argmin())]
    for before, table in zip(reached[-2::-1], tables[::-1], strict=True):
        states.append(int((before + table[:, states[-1]]).argmin()))
    return states[::-1]


def render(turns: list[tuple[str | None, str | None]], begin: int = START, end: int | None = None) -> tuple[str, float, int]:
    """Text, cost and number of new messages of one part; ``end`` is its last state if more parts follow."""
    tables = [costs(role) for role, _ in turns]
    states = path(tables, begin, ENDING if end is None else np.where(np.arange(4) == end, 0.0, np.inf))
    out, cost, messages, opened = [], 0.0, 0, begin != START

    def start(role: int) -> None:
        nonlocal messages, opened
        out.append(f"{CLOSE}\n" * opened + f"{OPEN}{ROLES[role]}\n")
        messages, opened = messages + 1, True

    for (role, text), before, after in zip(turns, states, states[1:], strict=False):
        price, put, merged = moves(role)[before, after]
        cost += price
        for empty in put:
            start(empty)
        if merged:
            out.append("\n")
        else:
            start(after)
        out.append((text or "").replace("<|im_", "<| im_"))
    if end is None:
        if states[-1] == 0:
            start(1)
            cost += INSERT
        out.append(f"{CLOSE}\n" * opened)
    return "".join(out), cost, messages


def _parts(table: pa.Table):
    """(conv_id, part, piece) and its rows, in order, of each part in a bucket."""
    rows = table.sort_by([(c, "ascending") for c in ("conv_id", "part", "piece", "turn", "role", "text") if c in table.column_names]).to_pylist()
    for key, own in groupby(rows, key=lambda r: (r["conv_id"], r["part"], r["piece"])):
        yield key, list(own)


def _in_pieces(turns: DataFrame) -> DataFrame:
    """The turns with the number ``piece`` that cuts parts of more than PART turns in order."""
    crowded = turns.groupBy(F.col("conv_id").alias("c"), F.col("part").alias("p")).agg(F.count("*").alias("n")).where(F.col("n") > PART).checkpoint()
    if crowded.isEmpty():
        return turns.withColumn("piece", F.lit(0).cast("long"))
    same = F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("part") == F.col("p"))
    order = ["turn", "role", "text"]
    ranges = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Saved, since ranges drawn again could differ.
    ranged = turns.join(crowded, same, "left_semi").repartitionByRange(ranges, "conv_id", "part", *order).withColumn("range", F.spark_partition_id()).checkpoint()
    place = F.row_number().over(Window.partitionBy("range", "conv_id", "part").orderBy(*order)) - 1
    piece = F.col("range").cast("long") * (1 << 40) + F.floor(place / PART)
    return turns.join(crowded, same, "left_anti").withColumn("piece", F.lit(0).cast("long")).unionByName(
        ranged.withColumn("piece", piece).drop("range"))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """conv_id, part, n_turns, n_messages, cost and rendered, a row for each part of each conversation."""
    turns = conversations.selectExpr(
        "cast(conv_id as long) conv_id", "cast(turn as long) turn", "role", "text",
        f"coalesce(floor(cast(turn as long) / {PART}), {2**62 // PART}) part").distinct()
    turns = _in_pieces(turns)
    buckets = turns.count() // BUCKET_ROWS + 1
    turns = turns.withColumn("bucket", F.pmod(F.xxhash64("conv_id", "part", "piece"), F.lit(buckets)))

    def tables(table: pa.Table) -> pa.Table:
        out = [{"conv_id": c, "part": p, "piece": q, "costs": through([r["role"] for r in rows]).ravel().tolist()} for (c, p, q), rows in _parts(table)]
        return pa.Table.from_pylist(out, pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("piece", pa.int64()), ("costs", pa.list_(pa.float64()))]))

    def boundaries(table: pa.Table) -> pa.Table:
        rows = table.sort_by([("part", "ascending"), ("piece", "ascending")]).to_pylist()
        states = path([np.array(r["costs"]).reshape(4, 4) for r in rows], START, ENDING)
        last = len(rows) - 1
        out = [{"c": r["conv_id"], "p": r["part"], "q": r["piece"], "begin": states[i], "end": None if i == last else states[i + 1]} for i, r in enumerate(rows)]
        return pa.Table.from_pylist(out, pa.schema([("c", pa.int64()), ("p", pa.int64()), ("q", pa.int64()), ("begin", pa.int32()), ("end", pa.int32())]))

    def repaired(table: pa.Table) -> pa.Table:
        out = []
        for (conv_id, part, piece), rows in _parts(table):
            begin = START if rows[0]["begin"] is None else rows[0]["begin"]
            text, cost, messages = render([(r["role"], r["text"]) for r in rows], begin, rows[0]["end"])
            out.append({"conv_id": conv_id, "part": part, "piece": piece, "n_turns": len(rows), "n_messages": messages, "cost": cost, "rendered": text})
        return pa.Table.from_pylist(out, pa.schema([
            ("conv_id", pa.int64()), ("part", pa.int64()), ("piece", pa.int64()), ("n_turns", pa.int64()), ("n_messages", pa.int64()), ("cost", pa.float64()), ("rendered", pa.string())]))

    key = F.struct("part", "piece")
    cut = turns.groupBy("conv_id").agg(F.min(key).alias("low"), F.max(key).alias("high")).where("low < high").select(F.col("conv_id").alias("long_id"))
    long = turns.select("conv_id", "part", "piece", "turn", "role", "text", "bucket").join(cut, F.col("conv_id").eqNullSafe(F.col("long_id"))).drop("long_id")
    states = (
        long.groupBy("bucket").applyInArrow(tables, "conv_id long, part long, piece long, costs array<double>")
        .groupBy("conv_id").applyInArrow(boundaries, "c long, p long, q long, begin int, end int")
    )
    number = F.dense_rank().over(Window.partitionBy("conv_id").orderBy("part", "piece")) - 1
    return (
        turns.join(states, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("part") == F.col("p")) & (F.col("piece") == F.col("q")), "left").drop("c", "p", "q")
        .groupBy("bucket").applyInArrow(repaired, "conv_id long, part long, piece long, n_turns long, n_messages long, cost double, rendered string")
        .withColumn("part", number.cast("long")).drop("piece")
    )
