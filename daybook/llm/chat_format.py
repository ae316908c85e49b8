"""Chat transcripts repaired at least cost and rendered for training.

A legal chat is an optional system turn and then user and assistant turns in
alternation, ending with the assistant. Each message either opens a turn or
joins the one before, under its own role or another, and empty turns may be
inserted; dynamic programming over the legal-turn automaton picks the cheapest
choice for the whole conversation.

Messages are sorted by conversation and range-partitioned, so a conversation
of any length is spread over partitions, and cut there into blocks of so many
rows. A stretch of a conversation is summed up by the least cost between any two
states of the automaton. Stretches that a block's border cuts are joined first,
per conversation; then every block finds its own edits between states that are
known. Texts never leave Spark: Python sees roles only and returns what stands
before and after each text.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.storage import saved

ROLES = ("system", "user", "assistant")
START = "start"
STATES = (START, *ROLES)
FOLLOWS = {START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
MERGE, INSERT, RELABEL = 1, 2, 3
_AT_END = {"assistant": (), "user": ("assistant",), "system": ("user", "assistant")}
NEVER = float("inf")


@lru_cache(maxsize=None)
def steps(role: str | None) -> dict[tuple[str, str], tuple[int, str, tuple[str, ...]]]:
    """Cheapest edit of a message per (state before, state after): cost, action, inserted turns."""
    best: dict = {}
    for before in STATES:
        for after in ROLES:
            change = 0 if after == role else RELABEL
            options = []
            if after in FOLLOWS[before]:
                options.append((change, "relabel" if change else "keep", ()))
            if after == before:
                options.append((change + MERGE, "merge", ()))
            options += [(change + INSERT, "insert", (gap,)) for gap in FOLLOWS[before]
                        if after in FOLLOWS[gap]]
            if options:
                best[before, after] = min(options)
    return best


def stretch_costs(roles: list[str | None]) -> list[list[float]]:
    """Least cost of a run of messages from each state to each state."""
    costs = []
    for first in STATES:
        now = {first: 0.0}
        for role in roles:
            now = _advance(now, role)
        costs.append([now.get(s, NEVER) for s in STATES])
    return costs


def _advance(now: dict[str, float], role: str | None) -> dict[str, float]:
    out: dict[str, float] = {}
    for (before, after), (cost, _, _) in steps(role).items():
        if before in now and now[before] + cost < out.get(after, NEVER):
            out[after] = now[before] + cost
    return out


def repair(roles: list[str | None], first: str = START, last: str | None = None) -> list[tuple]:
    """(role, cost, action, inserted turns) per message on the cheapest way.

    ``last`` is the state to end in; None ends the conversation, and the last
    message's cost includes the empty turns that close it.
    """
    tables = [{first: 0.0}]
    for role in roles:
        tables.append(_advance(tables[-1], role))
    closing = 0
    if last is None:
        last = min(tables[-1], key=lambda s: (tables[-1][s] + INSERT * len(_AT_END[s]), s))
        closing = INSERT * len(_AT_END[last])
    out = []
    for role, now in zip(reversed(roles), reversed(tables[:-1])):
        before = min((s for s in now if (s, last) in steps(role)),
                     key=lambda s: (now[s] + steps(role)[s, last][0], s))
        cost, action, inserted = steps(role)[before, last]
        out.append((last, cost + closing, action, inserted))
        last, closing = before, 0
    return out[::-1]


def _opened(role: str) -> str:
    return f"<|{role}|>\n"


def frames(edits: list[tuple], starts: bool, ends: bool) -> list[tuple[str, str]]:
    """What the transcript holds before and after each message's text."""
    out = []
    for role, _, action, inserted in edits:
        if action == "merge":
            out.append(("\n\n", ""))
            continue
        closed = "" if starts and not out else "<|end|>\n"
        out.append((closed + "".join(_opened(r) + "<|end|>\n" for r in inserted) + _opened(role), ""))
    if ends:
        closing = "<|end|>\n" + "".join(_opened(r) + "<|end|>\n" for r in _AT_END[edits[-1][0]])
        out[-1] = (out[-1][0], closing)
    return out


def _runs(conversations: list[str | None]) -> list[tuple[str | None, int, int]]:
    """(conversation, first row, row behind the last) in order."""
    out, at = [], 0
    for key, rows in groupby(conversations):
        n = sum(1 for _ in rows)
        out.append((key, at, at + n))
        at += n
    return out


def _stretches(block: pd.DataFrame) -> pd.DataFrame:
    """The first and the last conversation of a block with their costs from state to state."""
    block = block.sort_values("seq")
    runs, roles = _runs(block["conv"].tolist()), block["role"].tolist()
    rows = [(block["block"].iloc[0], i, key, sum(stretch_costs(roles[a:b]), []))
            for i, (key, a, b) in enumerate(runs) if i in (0, len(runs) - 1)]
    return pd.DataFrame(rows, columns=["block", "run", "conv", "costs"])


def _joined(stretches: pd.DataFrame) -> pd.DataFrame:
    """The states between which each stretch of one conversation lies (last null: its end)."""
    stretches = stretches.sort_values("block")
    costs = [{(a, b): c[4 * i + j] for i, a in enumerate(STATES) for j, b in enumerate(STATES)}
             for c in stretches["costs"]]
    tables = [{START: 0.0}]
    for cost in costs:
        tables.append({b: min(tables[-1][a] + cost[a, b] for a in tables[-1]) for b in STATES})
    state = min(_AT_END, key=lambda s: (tables[-1][s] + INSERT * len(_AT_END[s]), s))
    first, last = [], [None]
    for cost, now in zip(reversed(costs), reversed(tables[:-1])):
        state = min(now, key=lambda s: (now[s] + cost[s, state], s))
        first.append(state)
        last.append(state)
    return pd.DataFrame({"block": stretches["block"], "run": stretches["run"], "first": first[::-1],
                         "last": last[-2::-1]})


def _repaired(block: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values("seq")
    roles, runs = block["role"].tolist(), _runs(block["conv"].tolist())
    edits, around = [], []
    for i, (_, a, b) in enumerate(runs):
        first = block["first"].iloc[0] if i == 0 else START
        last = block["last"].iloc[0] if i == len(runs) - 1 else None
        found = repair(roles[a:b], first, last)
        edits += found
        around += frames(found, first == START, last is None)
    return pd.DataFrame({"seq": block["seq"], "new_role": [e[0] for e in edits], "cost": [e[1] for e in edits],
                         "action": [e[2] for e in edits], "before": [x[0] for x in around],
                         "after": [x[1] for x in around]})


def format_chats(messages: DataFrame, block_bits: int = 16) -> DataFrame:
    """Per message: conv_id, turn, role (repaired), action, cost, position and piece.

    The pieces of a conversation, joined by ``position``, are its transcript. Roles
    are compared in lower case; others, null ones too, cost a relabel. A null text
    is empty, a null turn comes last, ties follow role and text, and all
    messages without a conv_id form one conversation. Repeated rows are messages of
    their own, an empty table gives no rows, and other columns are ignored. A task
    holds the roles of 2 ** ``block_bits`` messages at a time.
    """
    rows = messages.select("conv_id", "turn", F.lower(F.trim("role")).alias("role"), "text",
                           F.monotonically_increasing_id().alias("row"))
    order = [F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_last(), F.col("role"), F.col("text"),
             F.col("row")]
    held = saved(saved(rows, "messages").repartitionByRange(*order).sortWithinPartitions(*order)
                 .withColumn("seq", F.monotonically_increasing_id()).drop("row"), "sorted-messages")
    parts = held.select(F.shiftright("seq", block_bits).alias("block"), "seq",
                        F.col("conv_id").cast("string").alias("conv"), "role")
    states = (parts.groupBy("block").applyInPandas(
        _stretches, "block long, run int, conv string, costs array<double>")
        .groupBy("conv").applyInPandas(_joined, "block long, run int, first string, last string"))
    borders = states.groupBy("block").agg(F.min_by("first", "run").alias("first"), F.max_by("last", "run").alias("last"))
    edits = parts.join(borders, "block").groupBy("block").applyInPandas(
        _repaired, "seq long, new_role string, cost int, action string, before string, after string")
    return held.join(edits, "seq").select(
        "conv_id", "turn", F.col("new_role").alias("role"), "action", "cost", F.col("seq").alias("position"),
        F.concat("before", F.coalesce("text", F.lit("")), "after").alias("piece"))
