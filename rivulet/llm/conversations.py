"""Repair the structure of conversations: an optional system turn, then user and assistant in turn.

A conversation's repair is the cheapest path through its edit lattice. A node is a number of
turns dealt with and the role written last; an edge keeps, re-roles or deletes the next turn, or
inserts an empty one. Two Dijkstra searches, from both ends, meet in the middle.

Turns are sorted over the whole cluster and cut into pieces of at most :data:`PIECE_TURNS`. A
conversation within one piece is repaired there. For one that was cut, every piece is solved for
each pair of roles it may start and end with, and the solutions are joined like links of a chain,
so that no task ever holds the texts of a long conversation.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.workspace import Workspace

PIECE_TURNS = 256
BLANKS = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

#: States: nothing written yet, or the last role written was system, user or assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a role's initial, for every state in which the role may follow.
FOLLOWS = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
#: The only role that an edit may write in each state.
WRITTEN = ["user", "user", "assistant", "user"]
FINAL = (START, ASSISTANT)
#: Every pair of states that a piece can lead from and to.
PASSAGES = [(a, b) for a in range(4) for b in range(4) if b >= a or (a, b) == (ASSISTANT, USER)]

TURN = "struct<turn:bigint,role:string,text:string,edit:string>"
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def row_edits(turn: str, state: int) -> list[tuple[int, int, str]]:
    """``(state after, cost, edit)`` of everything that may be done with one turn. ``turn`` is the
    initial of its role, in upper case if its text is truncated, or "x" if it has to go."""
    edits = [(state, DELETE_COST, DELETE)]
    if turn != "x":
        extra = TRUNCATED_COST if turn.isupper() else 0
        edits.append((FOLLOWS[state][WRITTEN[state][0]], REROLE_COST + extra, REROLE))
        if turn.lower() in FOLLOWS[state]:
            edits.append((FOLLOWS[state][turn.lower()], extra, KEEP))
    return edits


@lru_cache(maxsize=4096)
def edits_between(turn: str) -> tuple[list, list]:
    """The edits of a turn by the state before and by the state after."""
    after = [row_edits(turn, state) for state in range(4)]
    before = [[(a, cost, edit) for a in range(4) for b, cost, edit in after[a] if b == state] for state in range(4)]
    return after, before


INSERTS = [[(FOLLOWS[state][WRITTEN[state][0]], INSERT_COST, INSERT)] for state in range(4)]
INSERTED = [[(a, cost, edit) for a in range(4) for b, cost, edit in INSERTS[a] if b == state] for state in range(4)]


@lru_cache(maxsize=1 << 16)
def cheapest_edits(turns: str, start: int = START, ends: tuple[int, ...] = FINAL) -> tuple[int, str] | None:
    """Cost and edits of the cheapest repair that leads from ``start`` to one of ``ends``, the least
    string of edits among equally cheap ones; None if there is no way.

    Labels are settled by cost, then by turns done, then by their edits. Keeping a turn may cost
    nothing, and this order still settles every node with its least string.
    """
    n = len(turns)

    def forward(at: int, state: int) -> Iterator[tuple[int, int, int, str]]:
        for after, cost, edit in INSERTS[state]:
            yield at, after, cost, edit
        if at < n:
            for after, cost, edit in edits_between(turns[at])[0][state]:
                yield at + 1, after, cost, edit

    def backward(at: int, state: int) -> Iterator[tuple[int, int, int, str]]:
        for before, cost, edit in INSERTED[state]:
            yield at, before, cost, edit
        if at:
            for before, cost, edit in edits_between(turns[at - 1])[1][state]:
                yield at - 1, before, cost, edit

    # Heap entries: cost, turns done as seen from the search's own end, edits, node.
    heads, tails = [(0, 0, "", 0, start)], [(0, 0, "", n, end) for end in ends]
    from_start: dict[tuple[int, int], tuple[int, str]] = {}
    to_end: dict[tuple[int, int], tuple[int, str]] = {}
    best = float("inf")
    while (heads or tails) and (heads[0][0] if heads else 0) + (tails[0][0] if tails else 0) <= best:
        ahead = bool(heads) and (not tails or heads[0][0] <= tails[0][0])
        heap, settled, other = (heads, from_start, to_end) if ahead else (tails, to_end, from_start)
        cost, _, edits, at, state = heapq.heappop(heap)
        if (at, state) in settled:
            continue
        settled[at, state] = cost, edits
        if (at, state) in other:
            best = min(best, cost + other[at, state][0])
        for to, into, more, edit in (forward if ahead else backward)(at, state):
            if (to, into) in other:
                best = min(best, cost + more + other[to, into][0])
            if (to, into) not in settled:
                heapq.heappush(heap, (cost + more, to if ahead else n - to, edits + edit if ahead else edit + edits,
                                      to, into))
    crossings = []
    for (at, state), (cost, edits) in from_start.items():
        if (at, state) in to_end and cost + to_end[at, state][0] == best:
            crossings.append(edits + to_end[at, state][1])
        for to, into, more, edit in forward(at, state):
            if (to, into) in to_end and cost + more + to_end[to, into][0] == best:
                crossings.append(edits + edit + to_end[to, into][1])
    return (int(best), min(crossings)) if crossings else None


def judged(turns: list[dict], firsts: set[int] | None) -> tuple[str, dict[str, int]]:
    """The turns as a string for :func:`cheapest_edits`, and how many have each fault. ``firsts``
    are the turns whose role and text have not been seen before; None: look within ``turns``."""
    seen, signs = set(), []
    counts = dict.fromkeys(COUNTS, 0)
    last_turn = last_role = None
    for i, turn in enumerate(turns):
        text = turn["text"].strip(BLANKS)
        initial = turn["role"][:1]
        known = (turn["role"], turn["text"]) in seen if firsts is None else i not in firsts
        seen.add((turn["role"], turn["text"]))
        sign = initial if initial in ("s", "u", "a") else "o"
        if not text:
            counts["blank"] += 1
            sign = "x"
        elif known:
            counts["duplicate"] += 1
            sign = "x"
        elif text[-1] not in SENTENCE_ENDS:
            counts["truncated"] += 1
            sign = sign.upper()
        signs.append(sign)
        between(counts, last_turn, turn["turn"], last_role, initial)
        last_turn, last_role = turn["turn"] if turn["turn"] is not None else last_turn, initial
    return "".join(signs), counts


def between(counts: dict[str, int], last_turn: int | None, turn: int | None, last_role: str | None, role: str) -> None:
    """Count what is wrong between two neighbouring turns: missing numbers, roles out of order."""
    if last_turn is not None and turn is not None:
        counts["gaps"] += max(turn - last_turn - 1, 0)
    if last_role is not None and last_role + role not in ("su", "ua", "au"):
        counts["illegal"] += 1


def edited(turns: list[dict], edits: str, state: int) -> list[dict]:
    """The turns after their edits, deleted and inserted ones included."""
    out, rest = [], iter(turns)
    for edit in edits:
        turn = {"turn": None, "role": None, "text": ""} if edit == INSERT else next(rest)
        role = turn["role"]
        if edit in (INSERT, REROLE):
            role = WRITTEN[state]
        if edit != DELETE:
            state = FOLLOWS[state][role[:1]]
        out.append({"turn": turn["turn"], "role": role, "text": turn["text"], "edit": edit})
    return out


def joined(solutions: list[dict]) -> tuple[int, str, tuple[int, ...]]:
    """The cheapest way through pieces in order: cost, edits, and the states between the pieces.
    ``solutions[i][a, b]`` is the cost and edits of piece ``i`` from state ``a`` to ``b``."""
    links = [{(a, b): (cost, edits, ()) for (a, b), (cost, edits) in found.items()} for found in solutions]
    while len(links) > 1:
        pairs = []
        for left, right in zip(links[::2], links[1::2]):
            both: dict[tuple[int, int], tuple] = {}
            for (a, b), (cost, edits, states) in left.items():
                for (c, d), (more, others, later) in right.items():
                    if b != c or ((a, d) in both and both[a, d][0] < cost + more):
                        continue
                    way = cost + more, edits + others, (*states, b, *later)
                    both[a, d] = min(both.get((a, d), way), way)
            pairs.append(both)
        links = pairs + links[len(pairs) * 2:]
    cost, edits, states, end = min((*links[0][START, end], end) for end in FINAL if (START, end) in links[0])
    return cost, edits, (START, *states, end)


def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted turns to pieces. A conversation that touches the edge of a batch may go on beyond it."""
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        codes = batch.column("conv_id").dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
        first = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1])))
        length = np.diff(np.append(first, n))
        starts = np.concatenate([np.arange(a, a + size, PIECE_TURNS) for a, size in zip(first, length)])
        whole = np.isin(starts, first[1:-1][length[1:-1] <= PIECE_TURNS])
        turns = pa.StructArray.from_arrays([batch.column(c) for c in ("turn", "role", "text")], ["turn", "role", "text"])
        pieces = pa.ListArray.from_arrays(pa.array(np.append(starts, n), pa.int32()), turns)
        yield pa.RecordBatch.from_arrays([batch.column("conv_id").take(pa.array(starts)),
                                          batch.column("at").take(pa.array(starts)), pa.array(whole), pieces],
                                         ["conv_id", "at", "whole", "turns"])


def repair_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        reports, repaired = [], []
        for turns in batch.column("turns").to_pylist():
            signs, counts = judged(turns, None)
            counts["cost"], edits = cheapest_edits(signs)
            reports.append(counts | {"audit": edits})
            repaired.append(edited(turns, edits, START))
        yield with_reports(batch.select(["conv_id", "at"]), reports, repaired)


def with_reports(keys: pa.RecordBatch, reports: list[dict], repaired: list[list[dict]]) -> pa.RecordBatch:
    turn = pa.struct([("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])
    columns = [pa.array([r[c] for r in reports], pa.int64()) for c in COUNTS]
    return pa.RecordBatch.from_arrays([*keys.columns, *columns, pa.array([r["audit"] for r in reports], pa.string()),
                                       pa.array(repaired, pa.list_(turn))], [*keys.schema.names, *COUNTS, "audit", "turns"])


def solve_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What a chain needs to know of each piece of a conversation that was cut."""
    for batch in batches:
        out = {name: [] for name in ("turn_from", "turn_to", "role_from", "role_to", "a", "b", "costs", "edits", *COUNTS)}
        for turns, firsts in zip(batch.column("turns").to_pylist(), batch.column("firsts").to_pylist()):
            signs, counts = judged(turns, set(firsts or ()))
            found = [(a, b, *way) for a, b in PASSAGES if (way := cheapest_edits(signs, a, (b,)))]
            numbers = [t["turn"] for t in turns if t["turn"] is not None]
            values = [numbers[0] if numbers else None, numbers[-1] if numbers else None, turns[0]["role"][:1],
                      turns[-1]["role"][:1], *map(list, zip(*found)), *counts.values()]
            for name, value in zip(out, values):
                out[name].append(value)
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), *[pa.list_(pa.int64())] * 3, pa.list_(pa.string()),
                 *[pa.int64()] * len(COUNTS)]
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("at"), *[
            pa.array(v, t) for v, t in zip(out.values(), types)]], ["conv_id", "at", *out])


def chain_pieces(table: pa.Table) -> pa.Table:
    """Choose each piece's part of the cheapest repair of one conversation."""
    table = table.sort_by("at")
    rows = table.drop_columns(["conv_id"]).to_pylist()
    solutions = [{(a, b): (c, e) for a, b, c, e in zip(r["a"], r["b"], r["costs"], r["edits"])} for r in rows]
    _, _, states = joined(solutions)
    out, last_turn, last_role = [], None, None
    for i, row in enumerate(rows):
        between(row, last_turn, row["turn_from"], last_role, row["role_from"])
        row["cost"], row["audit"] = solutions[i][states[i], states[i + 1]]
        out.append({"at": row["at"], "state": states[i], "audit": row["audit"], **{c: row[c] for c in COUNTS}})
        last_turn, last_role = row["turn_to"] if row["turn_to"] is not None else last_turn, row["role_to"]
    return pa.Table.from_pylist(out, pa.schema([("at", pa.int64()), ("state", pa.int64()), ("audit", pa.string()),
                                                *[(c, pa.int64()) for c in COUNTS]]))


def repair_cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        reports = batch.select([*COUNTS, "audit"]).to_pylist()
        repaired = [edited(turns, report["audit"], state) for turns, report, state in zip(
            batch.column("turns").to_pylist(), reports, batch.column("state").to_pylist())]
        yield with_reports(batch.select(["conv_id", "at"]), reports, repaired)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Repaired turns of ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``), in pieces.

    Each row is a run of neighbouring turns of one conversation: ``conv_id``, ``at`` (orders the
    pieces), the counts ``gaps, blank, duplicate, truncated, illegal, cost``, ``audit`` (one letter
    for each edit) and ``turns``, an array of (turn, role, text, edit) that holds deleted turns and
    inserted ones too. Sums over a conversation's pieces are its own counts; long conversations have
    several pieces, and so have some short ones.

    Turns are taken by number, null first, then by role and text. Nulls in role and text count as
    empty: such a role follows nothing, such a text is blank. Repeated rows are duplicates. Other
    columns are ignored, and an empty table gives no rows.
    """
    work = Workspace(conversations.sparkSession, "conversations")
    kind = conversations.schema["conv_id"].dataType.simpleString()
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    turns = conversations.select("conv_id", F.col("turn").cast("bigint"), F.coalesce("role", F.lit("")).alias("role"),
                                 F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "at", F.monotonically_increasing_id())
    pieces = work.stored(ordered.mapInArrow(
        cut, f"conv_id {kind}, at bigint, whole boolean, turns array<struct<turn:bigint,role:string,text:string>>"), "pieces")
    counts = ", ".join(f"{c} bigint" for c in COUNTS)
    repaired = f"conv_id {kind}, at bigint, {counts}, audit string, turns array<{TURN}>"

    parts = pieces.where("NOT whole").drop("whole")
    copies = parts.select("conv_id", "at", F.posexplode("turns").alias("i", "t")).groupBy(
        "conv_id", "t.role", F.sha2("t.text", 256).alias("text")).agg(F.min(F.struct("at", "i")).alias("first"))
    firsts = copies.groupBy(F.col("first.at").alias("at")).agg(F.collect_list("first.i").alias("firsts"))
    solved = parts.join(firsts, "at", "left").select("conv_id", "at", "turns", "firsts").mapInArrow(
        solve_pieces, f"conv_id {kind}, at bigint, turn_from bigint, turn_to bigint, role_from string, role_to string, "
                      f"a array<bigint>, b array<bigint>, costs array<bigint>, edits array<string>, {counts}")
    chained = solved.groupBy("conv_id").applyInArrow(chain_pieces, f"at bigint, state bigint, audit string, {counts}")
    return pieces.where("whole").select("conv_id", "at", "turns").mapInArrow(repair_whole, repaired).unionByName(
        parts.join(chained, "at").mapInArrow(repair_cut, repaired))


def conversation_reports(pieces: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`repair_conversations`: its counts, ``audit``, and
    ``repaired_sha256``, the hash of its remaining turns as lines ``role:text``."""
    kept = F.filter("turns", lambda t: t["edit"] != DELETE)
    lines = F.transform(kept, lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    parts = pieces.select("conv_id", *COUNTS, F.struct("at", "audit", lines.alias("lines")).alias("part"))
    whole = parts.groupBy("conv_id").agg(*[F.sum(c).alias(c) for c in COUNTS],
                                         F.array_sort(F.collect_list("part")).alias("parts"))
    return whole.select("conv_id", *COUNTS, F.array_join("parts.audit", "").alias("audit"), F.sha2(
        F.array_join(F.flatten("parts.lines"), "\n"), 256).alias("repaired_sha256"))
