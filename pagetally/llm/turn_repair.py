"""Repairing chat transcripts whose turns are damaged or out of line.

A repaired conversation alternates between user and assistant, from a user's
turn to an assistant's, after a system turn at most. The cheapest edits that
lead there are found over symbols, one per turn for its role and fault. Symbols
that often stand side by side are joined to rules (Re-Pair), and each rule gets a
matrix once: from every state of the pattern to every other, the least cost and
the edits that it takes. Conversations share these matrices.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetally.llm.tables import kept

BLANKS = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: What a truncated turn adds if it stays.
TRUNCATED_COST = 1

#: What has been written so far: nothing, a system turn, or last a user's or an assistant's turn.
NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
#: Turns to insert at the end, per state.
MISSING = {NOTHING: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}

#: Symbols of turns: must go (blank, repeated), or a role's first letter (x: any other), in capitals if truncated.
BLANK, DUPLICATE = "b", "d"
SYMBOLS = BLANK + DUPLICATE + "suaxSUAX"

#: A pair of symbols becomes a rule if it makes up at least one in so many symbols; rarer ones don't repay the search.
RARE = 1000


class Path(NamedTuple):
    """The cheapest edits between two states over some turns.

    ``rank`` orders the paths that begin in one state by their edits' letters.
    No path's letters begin another's, as each ends with its last turn's edit:
    so letters before decide over letters after. ``edits`` is a rope: letters,
    or a pair of ropes.
    """

    cost: int
    rank: int
    edits: str | tuple


Matrix = dict[tuple[int, int], Path]


def follower(state: int) -> int:
    """The state after a user's or assistant's turn, whichever may come next."""
    return ASSISTANT if state == USER else USER


def ranked(best: dict[tuple[int, int], tuple]) -> Matrix:
    """Paths from (cost, sort key, edits), numbered by sort key among those that begin in one state."""
    order = {start: sorted(value[1] for (s, _), value in best.items() if s == start) for start in STATES}
    return {(start, end): Path(cost, order[start].index(key), edits) for (start, end), (cost, key, edits) in best.items()}


def symbol_matrix(symbol: str) -> Matrix:
    """All useful ways to take one turn: up to two inserted turns, then an edit of the turn itself."""
    best: dict[tuple[int, int], tuple] = {}
    for start, inserted in product(STATES, range(3)):
        state = start
        for _ in range(inserted):
            state = follower(state)
        options = [(DELETE, state)]
        if symbol not in (BLANK, DUPLICATE):
            options.append((REROLE, follower(state)))
            role = symbol.lower()
            if role == "s" and state == NOTHING:
                options.append((KEEP, SYSTEM))
            elif role == ("a" if state == USER else "u"):
                options.append((KEEP, follower(state)))
        for edit, end in options:
            edits = INSERT * inserted + edit
            cost = COSTS[INSERT] * inserted + COSTS[edit] + (TRUNCATED_COST if symbol.isupper() and edit != DELETE else 0)
            best[start, end] = min(best.get((start, end), (cost, edits, edits)), (cost, edits, edits))
    return ranked(best)


def multiplied(left: Matrix, right: Matrix) -> Matrix:
    """The cheapest paths over the turns of ``left``, then those of ``right``."""
    best: dict[tuple[int, int], tuple] = {}
    for (start, middle), a in left.items():
        for end in STATES:
            b = right.get((middle, end))
            if b:
                found = (a.cost + b.cost, (a.rank, b.rank), (a.edits, b.edits))
                if (start, end) not in best or found[:2] < best[start, end][:2]:
                    best[start, end] = found
    return ranked(best)


def written(edits: str | tuple) -> str:
    """The letters of a rope."""
    letters, waiting = [], [edits]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            letters.append(part)
        else:
            waiting += reversed(part)
    return "".join(letters)


def grammar(sequences: list[str]) -> tuple[list[np.ndarray], list[tuple[int, int]]]:
    """The sequences with frequent pairs replaced by rules, and the pair that each rule stands for.

    Symbols are numbered as in SYMBOLS, rules go on from there.
    """
    end = -1
    numbers = {symbol: i for i, symbol in enumerate(SYMBOLS)}
    symbols = np.array([numbers.get(c, end) for c in "\n".join(sequences) + "\n"], dtype=np.int64)
    rules: list[tuple[int, int]] = []
    while True:
        inside = (symbols[:-1] != end) & (symbols[1:] != end)
        width = len(SYMBOLS) + len(rules)
        codes = np.where(inside, symbols[:-1] * width + symbols[1:], -1)
        pairs, counts = np.unique(codes[inside], return_counts=True)
        if not len(pairs) or counts.max() < max(2, len(symbols) / RARE):
            break
        pair = int(pairs[counts.argmax()])
        at = np.flatnonzero(codes == pair)
        # In a run of one symbol, pairs overlap: every other one is taken.
        run = np.cumsum(np.append(True, np.diff(at) > 1)) - 1
        begins = at[np.append(True, np.diff(at) > 1)]
        at = at[(at - begins[run]) % 2 == 0]
        symbols[at] = width
        symbols = np.delete(symbols, at + 1)
        rules.append(divmod(pair, width))
    return np.split(symbols, np.flatnonzero(symbols == end) + 1)[:-1], rules


def solved(sequences: list[str]) -> list[Matrix]:
    """The matrix of every sequence of symbols."""
    rest, rules = grammar(sequences)
    matrices = [symbol_matrix(symbol) for symbol in SYMBOLS]
    for left, right in rules:
        matrices.append(multiplied(matrices[left], matrices[right]))
    found = []
    for sequence in rest:
        first, *others = sequence[:-1].tolist()
        total = matrices[first]
        for symbol in others:
            total = multiplied(total, matrices[symbol])
        found.append(total)
    return found


def ordering(text: Column) -> list[Column]:
    """Columns that order the turns of a conversation without their whole texts."""
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.substring(text, 1, 32), F.xxhash64(text), F.xxhash64(F.lit(1), text)]


def turn_symbols(turns: DataFrame) -> DataFrame:
    """The symbols of each conversation's turns in order: conv_id, part, symbols.

    Light rows (no texts) are put in order by ranges, so a conversation of any
    length spreads over several parts.
    """
    ended = F.rtrim(F.col("text"), F.lit(BLANKS))
    role = F.substring("role", 1, 1)
    role = F.when(role.isin("s", "u", "a"), role).otherwise("x")
    symbol = F.when(ended == "", BLANK).when(F.substring(ended, -1, 1).isin(".", "!", "?"), role).otherwise(F.upper(role))
    named = [c.alias(f"order{i}") for i, c in enumerate([F.col("turn"), F.col("role"), *ordering(F.col("text"))[2:]])]
    light = turns.select("conv_id", *named, symbol.alias("symbol"))
    order = ["conv_id", *(f"order{i}" for i in range(len(named)))]
    light = kept(light.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "turn-order")
    # A turn repeats an earlier one unless it is the first with its role and text.
    firsts = light.groupBy("conv_id", "order1", "order3", "order4").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    symbol = F.when((F.col("symbol") == BLANK) | F.col("first"), F.col("symbol")).otherwise(DUPLICATE)
    marked = light.join(firsts, "place", "left").select("conv_id", "place", F.shiftright("place", 33).alias("part"), symbol.alias("symbol"))
    return marked.groupBy("conv_id", "part").agg(F.expr("listagg(symbol, '') within group (order by place)").alias("symbols"))


def with_paths(symbols: DataFrame) -> DataFrame:
    """``turn_symbols`` with the paths between all states: paths (start, end, cost, edits)."""
    paths = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequences = batch["symbols"].to_pylist()
            different = list(dict.fromkeys(sequences))
            known = {
                sequence: [{"start": s, "end": e, "cost": path.cost, "edits": written(path.edits)} for (s, e), path in matrix.items()]
                for sequence, matrix in zip(different, solved(different))
            }
            yield pa.record_batch([batch["conv_id"], batch["part"], batch["symbols"], pa.array([known[s] for s in sequences], paths)], ["conv_id", "part", "symbols", "paths"])

    return symbols.mapInArrow(run, "conv_id long, part long, symbols string, paths array<struct<start: int, end: int, cost: long, edits: string>>")


class Conversation:
    """One conversation on its way through a task: first its paths, part by part, then its turns."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.symbols, self.n = conv_id, "", 0
        self.best = {NOTHING: (0, "")}
        self.edits: Iterator[str] | None = None
        self.state, self.step = NOTHING, 0
        self.role_before: str | None = None

    def take_paths(self, symbols: str, paths: list[dict]) -> None:
        self.symbols += symbols
        best: dict[int, tuple[int, str]] = {}
        for path in paths:
            if path["start"] in self.best:
                cost, edits = self.best[path["start"]]
                found = (cost + path["cost"], edits + path["edits"])
                best[path["end"]] = min(best.get(path["end"], found), found)
        self.best = best

    def row(self, edit: str, role: str | None, text: str | None, symbol: str | None = None, turn: int | None = None, illegal: bool = False) -> tuple:
        self.step += 1
        fault = {BLANK: "blank", DUPLICATE: "duplicate"}.get(symbol, "truncated" if symbol and symbol.isupper() else None)
        cost = COSTS[edit] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
        return self.conv_id, self.step, edit, fault, illegal, cost, turn, role, text

    def written_role(self) -> str:
        self.state = follower(self.state)
        return "user" if self.state == USER else "assistant"

    def inserted(self) -> Iterator[tuple]:
        """Inserted turns up to the next edit of another kind, which is left in ``edit``."""
        if self.edits is None:
            ways = [(cost + COSTS[INSERT] * MISSING[state], edits + INSERT * MISSING[state]) for state, (cost, edits) in self.best.items()]
            self.edits = iter(min(ways)[1])
        for self.edit in self.edits:
            if self.edit != INSERT:
                return
            yield self.row(INSERT, self.written_role(), "")

    def take_turn(self, turn: int | None, role: str, text: str) -> Iterator[tuple]:
        yield from self.inserted()
        symbol = self.symbols[self.n]
        self.n += 1
        illegal = self.role_before is not None and self.role_before[:1] + role[:1] not in ("su", "ua", "au")
        self.role_before = role
        if self.edit == REROLE:
            role = self.written_role()
        elif self.edit == KEEP:
            self.state = SYSTEM if symbol.lower() == "s" else follower(self.state)
        yield self.row(self.edit, role, text, symbol, turn, illegal)


def repairs(conversations: DataFrame) -> DataFrame:
    """The cheapest edits that put every conversation right, one row per edit.

    ``conversations`` has conv_id, turn, role and text. Columns: conv_id, step
    (from 1), edit, fault, illegal, cost, turn, role, text. The rows whose edit
    is not ``D`` are the repaired conversation, in the order of ``step``.

    Edits: K keeps a turn; R gives it the role user or assistant; D deletes it; I
    inserts an empty turn. A blank turn (white space only) and a duplicate (role
    and text as in an earlier turn) must go. A turn is truncated unless it ends
    with ``.``, ``!`` or ``?``; keeping it costs extra. Of equally cheap edits, the
    first in the order of their letters is taken. ``illegal`` marks turns whose
    role cannot follow that of the turn before them.

    Turns are ordered by ``turn`` (null first), ties by role and text as far as its first
    32 characters decide, then in a fixed order. Null roles and texts count as
    empty. Rows without a conv_id are one conversation. Other columns are ignored.
    """
    turns = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    paths = with_paths(turn_symbols(turns))
    columns = ["conv_id", "part", "turn", "role", "text", "symbols", "paths"]
    both = paths.unionByName(turns, allowMissingColumns=True).select(columns)
    in_order = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("part").asc_nulls_last(), *ordering(F.col("text")))

    schema = pa.schema([("conv_id", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("fault", pa.string()), ("illegal", pa.bool_()), ("cost", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            rows: list[tuple] = []
            for conv_id, part, turn, role, text, symbols, found in zip(*(batch[c].to_pylist() for c in columns)):
                if current is None or current.conv_id != conv_id:
                    rows += current.inserted() if current else ()
                    current = Conversation(conv_id)
                if part is None:
                    rows += current.take_turn(turn, role, text)
                else:
                    current.take_paths(symbols, found)
            if rows:
                yield table(rows)
        rows = list(current.inserted()) if current else []
        if rows:
            yield table(rows)

    return in_order.mapInArrow(run, "conv_id long, step long, edit string, fault string, illegal boolean, cost long, turn long, role string, text string")


def repair_report(edits: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conv_id of ``conversations``: what ``edits`` (of ``repairs``) found and did.

    Columns: conv_id, gaps (missing turn numbers), blank, duplicate, truncated,
    illegal, cost, audit (the edits' letters) and repaired_sha256 (of the repaired
    ``role:text``, one per line). A conversation without edits has zeros and empty
    texts. A digest needs a conversation's text in one row.
    """
    done = edits.groupBy(F.col("conv_id").alias("found_id")).agg(
        (F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn"))).alias("gaps"),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")),
        F.count_if("illegal").alias("illegal"),
        F.sum("cost").alias("cost"),
        F.expr("listagg(edit, '') within group (order by step)").alias("audit"),
        F.expr("listagg(if(edit <> 'D', role || ':' || text, null), '\n') within group (order by step)").alias("repaired"),
    )
    every = conversations.select(F.col("conv_id").cast("long")).distinct()
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return every.join(done, F.col("conv_id").eqNullSafe(F.col("found_id")), "left").select(
        "conv_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers), F.coalesce("audit", F.lit("")).alias("audit"), F.sha2(F.coalesce("repaired", F.lit("")), 256).alias("repaired_sha256")
    )
