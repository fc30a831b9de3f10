"""Repair of conversation structure at the least cost.

A sound conversation is an optional system turn, then user and assistant turns
in alternation, ending with an assistant turn; an empty one is sound as well.
Turns may be kept (K, free), given the user or assistant role (R, 2), deleted
(D, 3) or inserted with an empty text (I, 2).  Blank turns and repetitions of
an earlier turn must be deleted; a turn that breaks off costs 1 more unless it
is deleted.  Among the cheapest repairs the one whose letters come first wins.

Turns are searched in blocks by depth-first branch and bound.  The search keeps
an explicit stack, drops a branch whose cost plus a lower bound for the turns
that are left exceeds the best repair found, and remembers per turn and role
state the best way there, so that a worse one is not followed again.  It ends
when no branch is left, which proves the result.  A block is searched from
every role state it may be entered in; the blocks of a conversation are then
chained.  So a conversation of any length is spread over many tasks, and only
its letters and costs come together in one.

NULL roles and texts count as empty, NULL turn numbers come first, and turns of
one number go by role and text.  Rows that are equal in all columns are one
turn and its repetitions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from crosswalk.operators.graph import cut_lineage

BLOCK = 128
REROLE, DELETE, INSERT = 2, 3, 2

# Role states: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
_FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
_NEXT_ROLE = ("user", "user", "assistant", "user")
_NEXT_STATE = (USER, USER, ASSISTANT, USER)
_ENDS = (START, ASSISTANT)

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
_SPACE = " \t\n\x0b\f\r"


def marked_turns(conversations: DataFrame) -> DataFrame:
    """Distinct turns in order (``at`` rises along each conversation) with their first fault.

    Adds ``copies`` (equal rows), ``initial`` of the role, and ``fault``.
    """
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies"))
    said = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    last = F.right(F.rtrim("text", F.lit(_SPACE)), F.lit(1))
    fault = (F.when(last == "", BLANK).when(F.row_number().over(said) > 1, DUPLICATE)
             .when(~last.isin(".", "!", "?"), TRUNCATED))
    order = ["conv_id", "turn", "role", "text"]
    ordered = (rows.withColumn("fault", fault).withColumn("initial", F.substring("role", 1, 1))
               .repartitionByRange(*order).sortWithinPartitions(*order))
    return cut_lineage(ordered.withColumn("at", F.monotonically_increasing_id()))


def _clashes(initials: list[str]) -> int:
    """Neighbours that cannot stand next to each other."""
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def _least_left(turns: list[tuple]) -> list[int]:
    """A lower bound of the cost from each turn on.

    Faults cost what they must.  Of two neighbours that stay and do not fit
    together one has to change, or something has to come between them; pairs
    that share no turn each pay for that.
    """
    bound, least, following = [0], 0, None
    pairs, pairs_behind = 0, 0  # most such pairs from the following turn on, and from the one after it on
    for initial, fault, copies in reversed(turns):
        if fault in (BLANK, DUPLICATE):
            least += DELETE * copies
        else:
            least += DELETE * (copies - 1) + (fault == TRUNCATED)
            clash = following is not None and _clashes([initial, following])
            pairs, pairs_behind = max(pairs, pairs_behind + 1 if clash else 0), pairs
            following = initial
        bound.append(least + 2 * pairs)
    return bound[::-1]


def _first_repair(turns: list[tuple], state: int) -> int:
    """The cost of a plain repair that ends in a dialogue.

    A turn that does not fit changes its role if the next one then fits; else one is inserted before it.
    """
    stay = [initial for initial, fault, _ in turns if fault not in (BLANK, DUPLICATE)]
    cost = sum(DELETE * (copies - (fault not in (BLANK, DUPLICATE))) + (fault == TRUNCATED) for _, fault, copies in turns)
    for initial, following in zip(stay, [*stay[1:], ""]):
        if (state, initial) not in _FOLLOWS:
            cost += INSERT
            changed = _NEXT_STATE[state]
            if initial not in ("u", "a") or (changed, following) in _FOLLOWS:
                state = changed
                continue
            state = changed
        state = _FOLLOWS[state, initial]
    return cost if state in (USER, ASSISTANT) else cost + INSERT


def cheapest_edits(turns: list[tuple], entry: int = START) -> dict[int, tuple[int, str]]:
    """Per role state after ``turns``, (initial, fault, copies) each, the cheapest (cost, letters)."""
    left, end = _least_left(turns), len(turns)
    limit = _first_repair(turns, entry) + INSERT  # one insertion leads from either state of a dialogue to the other
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, entry, 0, "")]
    while stack:  # branches come up in the order of their letters, so at equal cost the first one stays
        i, state, cost, letters = stack.pop()
        if (i, state) in reached and reached[i, state][0] <= cost:
            continue
        if state in (USER, ASSISTANT):
            if cost + left[i] > limit:
                continue
            if i == end:
                limit = min(limit, cost + INSERT)
        reached[i, state] = (cost, letters)
        if i < end:
            initial, fault, copies = turns[i]
            again, rest = DELETE * (copies - 1), "D" * (copies - 1)
            if fault not in (BLANK, DUPLICATE):
                stay = cost + again + (fault == TRUNCATED)
                stack.append((i + 1, _NEXT_STATE[state], stay + REROLE, letters + "R" + rest))
                if (state, initial) in _FOLLOWS:
                    stack.append((i + 1, _FOLLOWS[state, initial], stay, letters + "K" + rest))
        stack.append((i, _NEXT_STATE[state], cost + INSERT, letters + "I"))
        if i < end:
            stack.append((i + 1, state, cost + DELETE + again, letters + "D" + rest))
    return {state: best for (i, state), best in reached.items() if i == end}


_BLOCKS = ("first long, ats array<long>, initials array<string>, copies array<long>, turns array<long>, blank long, "
           "duplicate long, truncated long, illegal long, "
           "ways array<struct<entry:int,state:int,cost:long,letters:string>>")


def _block(conv_id, rows: list[dict], entries) -> dict:
    turns = [(r["initial"], r["fault"], r["copies"]) for r in rows]
    numbers = [r["turn"] for r in rows if r["turn"] is not None]
    initials = [r["initial"] for r in rows]
    again = sum(r["copies"] - 1 for r in rows)  # repetitions next to their turn
    count = {fault: sum(r["copies"] for r in rows if r["fault"] == fault) for fault in (BLANK, DUPLICATE)}
    repeated = sum(r["copies"] - 1 for r in rows if r["fault"] not in count)
    return {"conv_id": conv_id, "first": rows[0]["at"], "ats": [r["at"] for r in rows], "initials": initials,
            "copies": [r["copies"] for r in rows],
            "turns": [min(numbers), max(numbers), len(set(numbers))] if numbers else [],
            BLANK: count[BLANK], DUPLICATE: count[DUPLICATE] + repeated,
            TRUNCATED: sum(r["fault"] == TRUNCATED for r in rows), "illegal": _clashes(initials) + again,
            "ways": [{"entry": entry, "state": state, "cost": cost, "letters": letters}
                     for entry in entries for state, (cost, letters) in cheapest_edits(turns, entry).items()]}


def search_blocks(turns: DataFrame) -> DataFrame:
    """The cheapest edits of every block of turns, for each role state before and after it."""
    schema = StructType.fromDDL(f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {_BLOCKS}")
    layout = to_arrow_schema(schema)

    def search(batches):
        started, conv_id, rows, entries = False, None, [], range(4)  # the first conversation may have begun in another task
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                new = started and row["conv_id"] != conv_id
                if rows and (new or len(rows) == BLOCK):
                    done.append(_block(conv_id, rows, entries))
                    rows, entries = [], range(4)
                if new:
                    entries = (START,)
                started, conv_id = True, row["conv_id"]
                rows.append(row)
            yield pa.RecordBatch.from_pylist(done, layout)
        if rows:
            yield pa.RecordBatch.from_pylist([_block(conv_id, rows, entries)], layout)
    return turns.select("conv_id", "at", "turn", "initial", "fault", "copies").mapInArrow(search, schema)


class _Way:
    """A repair of the blocks so far: the newest block's letters and the repair before them."""

    def __init__(self, cost: int, before: _Way | None = None, entry: int = START, letters: str = ""):
        self.cost, self.before, self.entry, self.letters = cost, before, entry, letters

    def parts(self) -> list[_Way]:
        way, found = self, []
        while way.before is not None:
            found.append(way)
            way = way.before
        return found[::-1]

    def __lt__(self, other: _Way) -> bool:
        if self.cost != other.cost:
            return self.cost < other.cost
        mine, theirs, a, b = [], [], self, other
        while a is not b:  # both have as many blocks behind them
            mine.append(a.letters)
            theirs.append(b.letters)
            a, b = a.before, b.before
        return "".join(reversed(mine)) < "".join(reversed(theirs))


def _chain(blocks: list[dict]) -> _Way:
    """The cheapest repair of a conversation from those of its blocks."""
    ways = {START: _Way(0)}
    for block in blocks:
        longer: dict[int, _Way] = {}
        for part in block["ways"]:
            before = ways.get(part["entry"])
            if before is not None:
                way = _Way(before.cost + part["cost"], before, part["entry"], part["letters"])
                if part["state"] not in longer or way < longer[part["state"]]:
                    longer[part["state"]] = way
        ways = longer
    return min(ways[state] for state in _ENDS if state in ways)


def _left_turns(blocks: list[dict], way: _Way) -> Iterator[dict]:
    """The turns that a repair leaves: the row each goes by, and its new role if it gets one."""
    for block, part in zip(blocks, way.parts()):
        state, letters, i = part.entry, part.letters, 0
        for n, (at, initial, copies) in enumerate(zip(block["ats"], block["initials"], block["copies"])):
            end = i
            while letters[end] == "I":
                end += 1
            end += copies
            if n == len(block["ats"]) - 1:
                end = len(letters)
            for step, edit in enumerate(letters[i:end]):
                if edit == "D":
                    continue
                yield {"at": at, "step": step, "edit": edit, "new_role": None if edit == "K" else _NEXT_ROLE[state]}
                state = _FOLLOWS[state, initial] if edit == "K" else _NEXT_STATE[state]
            i = end


def _summary(blocks: list[dict], way: _Way) -> dict:
    ranges = [b["turns"] for b in blocks if b["turns"]]
    shared = sum(a[1] == b[0] for a, b in zip(ranges, ranges[1:]))
    gaps = ranges[-1][1] - ranges[0][0] + 1 - sum(r[2] for r in ranges) + shared if ranges else 0
    borders = sum(_clashes([a["initials"][-1], b["initials"][0]]) for a, b in zip(blocks, blocks[1:]))
    return {"gaps": gaps, **{name: sum(b[name] for b in blocks) for name in (BLANK, DUPLICATE, TRUNCATED)},
            "illegal": sum(b["illegal"] for b in blocks) + borders, "cost": way.cost,
            "audit": "".join(part.letters for part in way.parts())}


_SUMMARY = "gaps:long,blank:long,duplicate:long,truncated:long,illegal:long,cost:long,audit:string"


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The faults and edits of each conversation, and its repaired turns.

    From (conv_id, turn, role, text): a table (conv_id, gaps, blank, duplicate,
    truncated, illegal, cost, audit), where ``gaps`` counts missing turn
    numbers, ``illegal`` the neighbours whose roles do not fit together and
    ``audit`` holds the letters of the edits; and a table (conv_id, at, step,
    edit, role, text), in the order of ``at`` and ``step``.  A conversation of
    which nothing is left has no row in the second.
    """
    turns = marked_turns(conversations)
    kind = turns.schema["conv_id"].dataType.simpleString()
    schema = StructType.fromDDL(f"conv_id {kind}, at long, step int, edit string, new_role string, summary struct<{_SUMMARY}>")
    layout = to_arrow_schema(schema)

    def chain(batches):
        blocks: list[dict] = []

        def settle():
            way, conv_id = _chain(blocks), blocks[0]["conv_id"]
            rows = [{"conv_id": conv_id, "summary": _summary(blocks, way)}]
            for row in _left_turns(blocks, way):
                rows.append({"conv_id": conv_id, **row})
                if len(rows) == 10_000:
                    yield pa.RecordBatch.from_pylist(rows, layout)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, layout)
        for batch in batches:
            for block in batch.to_pylist():
                if blocks and block["conv_id"] != blocks[0]["conv_id"]:
                    yield from settle()
                    blocks = []
                blocks.append(block)
        if blocks:
            yield from settle()
    blocks = search_blocks(turns).repartition("conv_id").sortWithinPartitions("conv_id", "first")
    settled = cut_lineage(blocks.mapInArrow(chain, schema))
    left = settled.where("edit is not null").select("at", "step", "edit", "new_role").join(turns, "at")
    text = F.when(F.col("edit") == "I", "").otherwise(F.col("text"))
    return (settled.where("summary is not null").select("conv_id", "summary.*"),
            left.select("conv_id", "at", "step", "edit", F.coalesce("new_role", "role").alias("role"), text.alias("text")))


def text_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of the repaired turns as lines ``role:text``, hashed as they stream by."""
    schema = StructType.fromDDL(f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")
    layout = to_arrow_schema(schema)

    def digest(batches):
        conv_id, so_far = None, None
        for batch in batches:
            done = []
            for key, role, text in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "role", "text"))):
                if so_far is None or key != conv_id:
                    if so_far is not None:
                        done.append({"conv_id": conv_id, "sha256": so_far.hexdigest()})
                    conv_id, so_far = key, hashlib.sha256()
                else:
                    so_far.update(b"\n")
                so_far.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_pylist(done, layout)
        if so_far is not None:
            yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, "sha256": so_far.hexdigest()}], layout)
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "at", "step")
            .select("conv_id", "role", "text").mapInArrow(digest, schema))
