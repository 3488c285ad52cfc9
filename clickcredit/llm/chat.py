"""Chat transcripts repaired to a legal order of turns at the least cost, and rendered."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from clickcredit.llm.scratch import stored

ROLES = ("system", "user", "assistant")
START = 3

#: The role that may follow each state; a state is the last role, or the start.
FOLLOWS = {START: ("system", "user"), 0: ("user",), 1: ("assistant",), 2: ("user",)}

#: What each repair costs: joining a turn to the last one, giving it another role, adding an empty turn.
MERGE, RELABEL, NAME, INSERT = 1, 2, 1, 3
NEVER = 10**12

#: Turns that are repaired together; longer conversations are cut and joined again.
PART_TURNS = 256

Move = tuple[int, int, tuple[int, ...], bool]


def moves(role: str | None) -> list[Move]:
    """Legal ways to take a turn, as (state before, state after, empty turns before it, merged), cheapest first."""
    found = []
    for before in (START, 0, 1, 2):
        for as_role in range(3):
            path: tuple[int, ...] | None = None
            if ROLES[as_role] in FOLLOWS[before]:
                path = ()
            elif as_role != 0:
                # One empty turn of the other side makes room for a user's or an assistant's turn.
                path = (3 - as_role,) if ROLES[3 - as_role] in FOLLOWS[before] else None
            if path is not None:
                found.append((before, as_role, path, False))
            if before == as_role:
                found.append((before, as_role, (), True))
    return sorted(found, key=lambda move: (cost(role, move), move))


def cost(role: str | None, move: Move) -> int:
    _, after, inserted, merged = move
    label = 0 if role == ROLES[after] else RELABEL if role in ROLES else NAME
    return label + MERGE * merged + INSERT * len(inserted)


MOVES = {role: [(move, cost(role, move)) for move in moves(role)] for role in (*ROLES, None)}


def ending(state: int) -> tuple[int, tuple[int, ...]]:
    """The cost of ending in a state, and the empty turns it takes: an assistant has the last word."""
    missing = {2: (), 1: (2,)}.get(state, (1, 2))
    return INSERT * len(missing), missing


def costs(roles: list[str | None]) -> list[list[int]]:
    """Least cost to get through the turns from each state to each."""
    table = []
    for first in range(4):
        now = [NEVER] * 4
        now[first] = 0
        for role in roles:
            after = [NEVER] * 4
            for (a, b, _, _), price in MOVES.get(role, MOVES[None]):
                after[b] = min(after[b], now[a] + price)
            now = after
        table.append(now)
    return table


def through(tables: list[list[list[int]]]) -> list[int]:
    """The states between parts, from the start to the end, on the cheapest way through all."""
    now, ways = [NEVER] * 4, []
    now[START] = 0
    for table in tables:
        best = [min((now[a] + table[a][b], a) for a in range(4)) for b in range(4)]
        now = [price for price, _ in best]
        ways.append([a for _, a in best])
    state = min(range(4), key=lambda s: (now[s] + ending(s)[0], s))
    states = [state]
    for way in reversed(ways):
        states.append(way[states[-1]])
    return states[::-1]


def repair(roles: list[str | None], first: int, last: int) -> list[Move]:
    """The cheapest moves that take the turns from one state to another."""
    now, ways = [NEVER] * 4, []
    now[first] = 0
    for role in roles:
        after: list[tuple[int, Move | None]] = [(NEVER, None)] * 4
        for move, price in MOVES.get(role, MOVES[None]):
            if now[move[0]] + price < after[move[1]][0]:
                after[move[1]] = (now[move[0]] + price, move)
        now = [price for price, _ in after]
        ways.append([move for _, move in after])
    path, state = [], last
    for way in reversed(ways):
        path.append(way[state])
        state = way[state][0]
    return path[::-1]


def render(turns: list[tuple[str | None, str | None]], path: list[Move], final: bool) -> str:
    """The repaired turns as text, each opened by its role and closed by an end mark."""
    out = []

    def close() -> None:
        out.append("<|end|>\n")

    for i, ((_, text), (before, role, inserted, merged)) in enumerate(zip(turns, path)):
        if merged:
            out.append("\n" + (text or ""))
            continue
        if before != START:
            close()
        for extra in inserted:
            out.append(f"<|{ROLES[extra]}|>\n")
            close()
        out.append(f"<|{ROLES[role]}|>\n{text or ''}")
    if final:
        close()
        for extra in ending(path[-1][1])[1]:
            out.append(f"<|{ROLES[extra]}|>\n")
            close()
    return "".join(out)


def in_parts(rows: DataFrame) -> DataFrame:
    """Different ``rows(conv_id, turn, role, text)`` with their ``part``: their place in the conversation by ``PART_TURNS``.

    Rows are ordered in ranges of similar size and counted on from the ranges before, so a
    conversation may hold most rows, and its turns may all have one number or none.
    """
    order = ["conv_id", "turn", "role", "text"]
    ranged = stored(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "chat-ranges")
    before = Window.partitionBy("conv_id").orderBy("_range")
    starts = (ranged.groupBy("conv_id", "_range").count()
              .select(F.col("conv_id").alias("_conv"), F.col("_range").alias("_at"), (F.sum("count").over(before) - F.col("count")).alias("_start")))
    inside = Window.partitionBy("conv_id", "_range").orderBy(*order[1:])
    return (ranged.withColumn("_rank", F.row_number().over(inside) - 1)
            .join(starts, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("_range") == F.col("_at")))
            .select(*order, F.floor((F.col("_start") + F.col("_rank")) / PART_TURNS).alias("part")))


def format_chats(turns: DataFrame) -> DataFrame:
    """``turns(conv_id, turn, role, text)`` as rendered conversations with legal turns.

    Legal is a system turn or none, then user and assistant in alternation, the assistant last.
    Of all repairs (joining turns, giving them other roles, adding empty ones) the cheapest is
    taken.  Returns ``(conv_id, part, n_turns, n_merged, n_relabelled, n_inserted, cost, text)``.
    A conversation's text is that of its parts in order; parts hold ``PART_TURNS`` turns,
    so nearly all conversations have one, and none has to fit into one task.  Turns are taken
    in the order of turn, role and text; repeated rows count once; null turn numbers come first,
    null and unknown roles get the role that fits best, null texts are empty.  Rows without a
    conv_id form one conversation.  Extra columns are ignored.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text").distinct()
    parts = (in_parts(rows).groupBy("conv_id", "part")
             .agg(F.array_sort(F.collect_list(F.struct(F.coalesce("turn", F.lit(-1)).alias("turn"), "role", "text"))).alias("turns")))

    @F.udf("array<array<long>>", useArrow=True)
    def priced(roles: list[str | None]) -> list[list[int]]:
        return costs(list(roles))

    @F.udf("array<int>", useArrow=True)
    def joined(tables: list[list[list[int]]]) -> list[int]:
        return through(tables)

    # A conversation's parts meet as small tables of costs only.
    table = F.struct("part", priced(F.col("turns.role")).alias("costs"))
    states = (parts.select("conv_id", "part", table.alias("table"))
              .groupBy("conv_id").agg(F.array_sort(F.collect_list("table")).alias("tables"))
              .select("conv_id", F.col("tables.part").alias("parts"), joined(F.col("tables.costs")).alias("states"))
              .select("conv_id", F.posexplode("parts").alias("i", "part"), "states")
              .select(F.col("conv_id").alias("conv"), F.col("part").alias("piece"), F.col("states")[F.col("i")].alias("first"),
                      F.col("states")[F.col("i") + 1].alias("last"), (F.size("states") == F.col("i") + 2).alias("final")))

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                pairs = [(t["role"], t["text"]) for t in row["turns"]]
                path = repair([r for r, _ in pairs], row["first"], row["last"])
                price, extra = ending(row["last"]) if row["final"] else (0, ())
                out.append({
                    "conv_id": row["conv_id"], "part": row["part"], "n_turns": len(pairs), "n_merged": sum(m[3] for m in path),
                    "n_relabelled": sum(r != ROLES[m[1]] for (r, _), m in zip(pairs, path)),
                    "n_inserted": sum(len(m[2]) for m in path) + len(extra),
                    "cost": price + sum(cost(r if r in ROLES else None, m) for (r, _), m in zip(pairs, path)),
                    "text": render(pairs, path, row["final"])})
            yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema([("conv_id", pa.int64()), *((n, pa.int64()) for n in ("part", "n_turns", "n_merged", "n_relabelled", "n_inserted", "cost")),
                        ("text", pa.string())])
    both = parts.join(states, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("part") == F.col("piece")))
    return (both.select(F.col("conv_id").cast("long"), "part", "turns", "first", "last", "final")
            .mapInArrow(rendered, "conv_id long, part long, n_turns long, n_merged long, n_relabelled long, n_inserted long, cost long, text string"))
