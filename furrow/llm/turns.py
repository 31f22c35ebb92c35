"""Repairs the turn structure of conversations with as few edits as possible.

A repaired conversation alternates between user and assistant, ends with the assistant, and may start with a system turn.
Turns are kept, given another role or deleted, and empty ones are inserted; the cheapest edits win, and on a tie those whose
initials come first in ASCII order.

The search goes through the turns once and keeps the best edits for each role that the repaired conversation may end with.
Edits are linked nodes that share their beginnings, so a step adds one node instead of copying a list. Ties are settled at
the first edit that differs: ancestors 1, 2, 4, ... steps back and rolling hashes find it in a logarithmic number of steps,
and a walk along the nodes that are not shared makes sure that equal hashes meant equal edits. What all candidates have in
common is final and leaves memory at once, so a conversation is never held whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

BLANKS = " \t\n\v\f\r"
STOPS = (".", "!", "?")
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3  # costs
_NEXT = {"": "user", "s": "user", "u": "assistant", "a": "user"}  # the role after a turn, by initials
_PRIME, _BASE = (1 << 61) - 1, 1_000_003
_SETTLE_TURNS, _SETTLE_CHARS = 256, 1 << 22
_ROWS, _CHARS = 4096, 1 << 22

_COUNTS = ("blank", "duplicate", "truncated", "illegal", "turns")
_STEP = "edit string, times long, role string, text string, cost long, blank long, duplicate long, truncated long, illegal long, turns long, first_turn long, last_turn long"
_SUMMARY = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class Edits:
    """Sequences of edits as nodes; node 0 is the empty one."""

    def __init__(self):
        self.edit, self.depth, self.hash, self.up = [""], [0], [0], [[]]

    def add(self, node: int, edit: str) -> int:
        up = [node]
        while len(self.up[up[-1]]) >= len(up):
            up.append(self.up[up[-1]][len(up) - 1])
        self.edit.append(edit)
        self.depth.append(self.depth[node] + 1)
        self.hash.append((self.hash[node] * _BASE + ord(edit)) % _PRIME)
        self.up.append(up)
        return len(self.up) - 1

    def _level(self, x: int, y: int) -> tuple[int, int]:
        """The ancestors of both nodes at the depth of the shallower one."""
        if self.depth[x] < self.depth[y]:
            return self._level(y, x)[::-1]
        while excess := self.depth[x] - self.depth[y]:
            x = self.up[x][excess.bit_length() - 1]
        return x, y

    def _fork(self, x: int, y: int, mark: Sequence[int]) -> tuple[int, int]:
        """The ancestors of two equally deep nodes that differ in ``mark`` while their parents do not."""
        for k in reversed(range(len(self.up[x]))):
            if k < len(self.up[x]) and mark[self.up[x][k]] != mark[self.up[y][k]]:
                x, y = self.up[x][k], self.up[y][k]
        return x, y

    def shared(self, x: int, y: int) -> int:
        """The last node that both sequences go through."""
        x, y = self._level(x, y)
        return x if x == y else self.up[self._fork(x, y, range(len(self.up)))[0]][0]

    def before(self, a: int, b: int) -> bool:
        """Whether the sequence ``a`` comes before ``b`` in ASCII order."""
        x, y = self._level(a, b)
        differ = None
        if self.hash[x] != self.hash[y]:
            differ = x, y = self._fork(x, y, self.hash)
            x, y = self.up[x][0], self.up[y][0]
        while x != y:  # equal hashes: look at the edits themselves
            if self.edit[x] != self.edit[y]:
                differ = x, y
            x, y = self.up[x][0], self.up[y][0]
        return self.edit[differ[0]] < self.edit[differ[1]] if differ else self.depth[a] < self.depth[b]

    def since(self, node: int, start: int) -> list[int]:
        """The nodes after ``start`` up to ``node``."""
        out = []
        while node != start:
            out.append(node)
            node = self.up[node][0]
        return out[::-1]


@dataclass
class Turns:
    """A turn, or a run of turns that must all go and of which only numbers are kept."""

    counts: dict[str, int]
    times: int = 1
    role: str | None = None
    text: str | None = None
    first_turn: int | None = None
    last_turn: int | None = None


class Repair:
    """One conversation, turn by turn. ``settle`` gives the steps that are final."""

    def __init__(self):
        self.edits, self.best = Edits(), {"": (0, 0)}
        self.waiting: list[Turns] = []
        self.run: Turns | None = None
        self.end, self.role, self.turn = "", None, None
        self.limit, self.chars = _SETTLE_TURNS, 0
        self._insert()

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        counts = dict.fromkeys(_COUNTS, 0)
        if fault:
            counts[fault] = 1
        counts["illegal"] = int(self.role is not None and self.role + role[:1] not in ("su", "ua", "au"))
        counts["turns"] = int(turn is not None and turn != self.turn)
        self.role, self.turn = role[:1], turn
        if fault not in ("blank", "duplicate"):
            self._close_run()
            self._extend(Turns(counts, 1, role, text, turn, turn))
            self.chars += len(text)
        elif self.run:
            self.run.times += 1
            self.run.last_turn = turn
            self.run.first_turn = turn if self.run.first_turn is None else self.run.first_turn
            for k, v in counts.items():
                self.run.counts[k] += v
        else:
            self.run = Turns(counts, first_turn=turn, last_turn=turn)

    def _close_run(self) -> None:
        # All of a run goes whatever the other edits are, and deleting comes before inserting in ASCII order, so no edit
        # stands inside a run, and one node for all of it compares like one for each turn.
        if self.run:
            run, self.run = self.run, None
            self._extend(run)

    def _extend(self, turns: Turns) -> None:
        self.waiting.append(turns)
        old, self.best = self.best, {}
        for state, (cost, node) in old.items():
            self._offer(state, cost + DELETE * turns.times, node, "D")
            if turns.role is not None:
                own, due = turns.role[:1], _NEXT[state][0]
                cost += TRUNCATED * turns.counts["truncated"]
                if own == due or (own == "s" and state == ""):
                    self._offer(own, cost, node, "K")
                self._offer(due, cost + REROLE, node, "R")
        self._insert()
        # After the assistant all can follow that can follow a system turn, and all but one kept turn that can follow nothing.
        if "a" in self.best:
            for state, more in (("s", 0), ("", DELETE)):
                if state in self.best and self.best[state][0] > self.best["a"][0] + more:
                    del self.best[state]

    def _insert(self) -> None:
        changed = True
        while changed:
            changed = False
            for state, (cost, node) in list(self.best.items()):
                changed |= self._offer(_NEXT[state][0], cost + INSERT, node, "I")

    def _offer(self, state: str, cost: int, node: int, edit: str) -> bool:
        now = self.best.get(state)
        if now and cost > now[0]:
            return False
        new = self.edits.add(node, edit)
        if now and cost == now[0] and not self.edits.before(new, now[1]):
            return False
        self.best[state] = cost, new
        return True

    def settle(self, last: bool = False) -> list[tuple]:
        if last:
            self._close_run()
            # Only an empty conversation or one that ends with the assistant is well formed.
            final = [self.best[s] for s in ("", "a") if s in self.best]
            least = min(cost for cost, _ in final)
            nodes = [node for cost, node in final if cost == least]
            self.best = {"": (least, nodes[0] if len(nodes) < 2 or self.edits.before(*nodes) else nodes[1])}
        elif len(self.waiting) < self.limit and self.chars < _SETTLE_CHARS:
            return []
        nodes = [node for _, node in self.best.values()]
        common = nodes[0]
        for node in nodes[1:]:
            common = self.edits.shared(common, node)
        steps, used = [], 0
        for node in self.edits.since(common, 0):
            edit = self.edits.edit[node]
            turns = Turns(dict.fromkeys(_COUNTS, 0)) if edit == "I" else self.waiting[used]
            used += edit != "I"
            role, text, cost = None, None, DELETE * turns.times
            if edit != "D":
                role, text = (turns.role, turns.text) if edit == "K" else (_NEXT[self.end], turns.text or "")
                cost = {"K": 0, "R": REROLE, "I": INSERT}[edit] + TRUNCATED * turns.counts["truncated"]
                self.end = role[:1]
            steps.append((edit, turns.times, role, text, cost, *turns.counts.values(), turns.first_turn, turns.last_turn))
        self.waiting = self.waiting[used:]
        old, self.edits, new = self.edits, Edits(), {common: 0}
        for node in sorted({n for end in nodes for n in old.since(end, common)}):
            new[node] = self.edits.add(new[old.up[node][0]], old.edit[node])
        self.best = {state: (cost, new[node]) for state, (cost, node) in self.best.items()}
        self.limit, self.chars = _SETTLE_TURNS + 2 * len(self.waiting), 0
        return steps


def _batches(rows: Iterator[tuple], schema: pa.Schema, text: int) -> Iterator[pa.RecordBatch]:
    """Rows as batches that stay small beside long texts; ``text`` is the place of the long column."""
    some, size = [], 0
    for row in rows:
        some.append(row)
        size += len(row[text] or "")
        if len(some) == _ROWS or size > _CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)
            some, size = [], 0
    if some:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[c.to_pylist() for c in batch.columns])


def _repair(schema: pa.Schema):
    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        now, repair = None, None
        for conv_id, *turn in _rows(batches):
            if repair is None or conv_id != now:
                yield from ((now, *s) for s in (repair.settle(last=True) if repair else ()))
                now, repair = conv_id, Repair()
            repair.add(*turn)
            yield from ((now, *s) for s in repair.settle())
        yield from ((now, *s) for s in (repair.settle(last=True) if repair else ()))

    return lambda batches: _batches(steps(batches), schema, 4)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The edits that repair each conversation (conv_id, turn, role, text), together and in order.

    Columns: conv_id; ``edit``: K (keep), R (another role), I (insert) or D (delete); ``times``: the turns deleted at once, else
    1; ``role`` and ``text`` of the repaired turn, null if deleted; ``cost``; and for the turns of this step how many are
    ``blank``, ``duplicate`` or ``truncated`` (the first that holds), follow an ``illegal`` role, or start a new turn number
    (``turns``), with the ``first_turn`` and ``last_turn``.

    Turns are taken by number (null first), then role and text. A null role or text counts as one space. Blank turns and those
    whose role and text were there before always go. Truncated turns, which do not end a sentence, cost extra if they stay. Each
    conversation is one stream of turns through one task, which keeps only what is not decided yet. Other columns are ignored.
    """
    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    end = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    fault = F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate").when(~end.isin(*STOPS), "truncated")
    rows = rows.repartition("conv_id").withColumn("copy", copy).select("conv_id", "turn", "role", "text", fault.alias("fault"))
    schema = StructType([StructField("conv_id", rows.schema["conv_id"].dataType), *StructType.fromDDL(_STEP).fields])
    return rows.sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(_repair(_arrow(schema)), schema)


def _arrow(schema: StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def _summarize(schema: pa.Schema, names: list[str]):
    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        now, total = None, None

        def row() -> tuple:
            gaps = total["last"] - total["first"] + 1 - total["turns"] if total["turns"] else 0
            return now, gaps, *[total[k] for k in _COUNTS[:4]], total["cost"], "".join(total["audit"]), total["sha"].hexdigest()

        for step in _rows(batches):
            step = dict(zip(names, step))
            if total is None or step["conv_id"] != now:
                if total:
                    yield row()
                now = step["conv_id"]
                total = dict.fromkeys(("cost", *_COUNTS), 0) | {"first": None, "last": None, "audit": [], "sha": hashlib.sha256(), "lines": 0}
            for k in ("cost", *_COUNTS):
                total[k] += step[k]
            total["first"] = step["first_turn"] if total["first"] is None else total["first"]
            total["last"] = total["last"] if step["last_turn"] is None else step["last_turn"]
            total["audit"].append(step["edit"] * step["times"])
            if step["edit"] != "D":
                total["sha"].update(("\n" * (total["lines"] > 0) + step["role"] + ":" + step["text"]).encode())
                total["lines"] += 1
        if total:
            yield row()

    return lambda batches: _batches(summaries(batches), schema, 7)


def summarize_repairs(steps: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair_conversations``, whose rows must still be in their order.

    ``gaps``: turn numbers missing between the first and the last; the faults and the cost; ``audit``: the initials of all
    edits; ``repaired_sha256``: of the repaired turns as ``role:text``, joined by line breaks.
    """
    schema = StructType([steps.schema["conv_id"], *StructType.fromDDL(_SUMMARY).fields])
    return steps.mapInArrow(_summarize(_arrow(schema), steps.columns), schema)
