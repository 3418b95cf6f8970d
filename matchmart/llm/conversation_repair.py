"""Repair of conversations: the cheapest edits that make the roles alternate.

A repaired conversation is empty, or an optional system turn followed by pairs of a user's and
an assistant's turn. Blank and repeated turns are deleted; others are kept, given another role
or deleted, and empty turns may be inserted. The edits are listed as an audit of initials, one
for each: Delete, Insert, Keep, Rerole.

*Search.* A place in the lattice is the number of turns read and the state of the roles written.
Two searches by cost (Dijkstra's), one from the start and one from the end, meet in the middle.
They go on until every crossing of equal cost is finished; the crossing whose two halves give the
least audit wins. Long conversations are searched in pieces of ``PIECE_TURNS``, from every state at a
piece's start to every state at its end, and the pieces are put together in the same way.

*Size.* The search sees one letter a turn, never the text, so a conversation's turns are only held
in the form in which its audit holds them. Texts pass as a sorted stream (``repaired_turns``).

Defined results: turns come in order of ``turn``, NULL first, then of role and a hash of the text;
a NULL role or text counts as empty; a NULL id is a conversation of its own; repeated rows are
repeated turns; an empty table gives an empty result. Only the named columns are looked at.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from matchmart.llm.ordered import in_order

DELETE, RENAME, INSERT, TRUNCATED = 3, 2, 2, 1
PIECE_TURNS = 256
# The role that each initial written leads to, per state: nothing yet, or the last initial.
NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
ROLES = {"u": "user", "a": "assistant"}
WHITE = "' \\t\\n\\u000b\\f\\r'"


def steps(initials: str, faults: str, place: int, state: str) -> Iterator[tuple[str, int, int, str]]:
    """Edits possible at a place of the lattice: letter, cost, and the place after it."""
    for role in NEXT[state]:
        if role in ROLES:
            yield "I", INSERT, place, role
    if place < len(initials):
        yield "D", DELETE, place + 1, state
        if faults[place] not in "bd":
            extra = TRUNCATED * (faults[place] == "t")
            if initials[place] in NEXT[state]:
                yield "K", extra, place + 1, initials[place]
            for role in NEXT[state]:
                if role in ROLES:
                    yield "R", RENAME + extra, place + 1, role


def steps_back(initials: str, faults: str, place: int, state: str) -> Iterator[tuple[str, int, int, str]]:
    """The same edits, by the place that they lead to."""
    for before in (place, place - 1):
        if before >= 0:
            for origin in NEXT:
                for letter, cost, after, reached in steps(initials, faults, before, origin):
                    if (after, reached) == (place, state):
                        yield letter, cost, before, origin


@lru_cache(maxsize=1 << 16)
def search(initials: str, faults: str, start: str, ends: tuple[str, ...]) -> tuple[int, str] | None:
    """Cost and audit of the cheapest edits from state ``start`` to one of ``ends``, or None.

    Of edits that cost the same, the least audit is taken.
    """
    size = len(initials)
    found = ({(0, start): (0, "")}, {(size, end): (0, "") for end in ends})
    # Edits that cost nothing move on by one turn, so turns are finished in their order.
    heaps = ([(0, 0, "", start)], [(0, -size, "", end) for end in ends])
    done: tuple[set, set] = (set(), set())
    best = min((found[0][p][0] for p in found[0] if p in found[1]), default=None)
    while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best):
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, place, audit, state = heapq.heappop(heaps[side])
        place = abs(place)
        if (place, state) in done[side]:
            continue
        done[side].add((place, state))
        for letter, more, after, reached in (steps_back if side else steps)(initials, faults, place, state):
            label = (cost + more, letter + audit if side else audit + letter)
            if label < found[side].get((after, reached), (float("inf"),)):
                found[side][after, reached] = label
                heapq.heappush(heaps[side], (label[0], -after if side else after, label[1], reached))
                if (after, reached) in found[1 - side]:
                    whole = label[0] + found[1 - side][after, reached][0]
                    best = whole if best is None else min(best, whole)
    crossings = ((found[0][p][0] + found[1][p][0], found[0][p][1] + found[1][p][1])
                 for p in found[0] if p in found[1])
    return min(crossings, default=None)


def cheapest_edits(initials: str, faults: str) -> tuple[int, str]:
    """Cost and audit for a whole conversation, given one letter a turn in each text.

    ``initials`` are those of the roles; ``faults`` are ``b`` (blank), ``d`` (duplicate), ``t``
    (truncated) or ``.``.
    """
    labels = {"": (0, "")}
    for at in range(0, max(len(initials), 1), PIECE_TURNS):
        last = at + PIECE_TURNS >= len(initials)
        piece = initials[at:at + PIECE_TURNS], faults[at:at + PIECE_TURNS]
        reached: dict[str, tuple[int, str]] = {}
        for start, (cost, audit) in labels.items():
            for ends in [("", "a")] if last else [(end,) for end in NEXT]:
                if (found := search(*piece, start, ends)) is not None:
                    label = cost + found[0], audit + found[1]
                    reached[ends[0]] = min(label, reached.get(ends[0], label))
        labels = reached
    return labels[""]


def _named(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The columns in use, under their own names, with what turns are ordered by."""
    rows = turns.select(F.col(conversation).alias("conv"), F.col(turn).alias("turn"),
                        F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
                        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    return rows.withColumn("digest", F.unhex(F.md5("text")))


def repair_plan(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its faults by kind, and the edits that repair it.

    ``gaps`` counts turn numbers missing between the first and the last, ``illegal`` neighbours whose
    roles may not follow each other. A turn has one fault at most: the first of blank, duplicate (role
    and text seen earlier) and truncated (without a closing ``.``, ``!`` or ``?``).
    """
    copies = Window.partitionBy("conv", "role", "digest").orderBy(F.asc_nulls_first("turn"))
    rows = (_named(turns, conversation, turn, role, text)
            .withColumn("ending", F.expr(f"right(trim(TRAILING {WHITE} FROM text), 1)"))
            .select("conv", "turn", "role", "digest", "ending")
            .withColumn("copy", F.row_number().over(copies)))
    letters = rows.select(
        "conv", "turn", F.struct(
            "turn", "role", "digest", "copy",
            F.expr("CASE WHEN left(role, 1) IN ('s', 'u', 'a') THEN left(role, 1) ELSE '-' END").alias("initial"),
            F.expr("CASE WHEN ending = '' THEN 'b' WHEN copy > 1 THEN 'd'"
                   " WHEN ending NOT IN ('.', '!', '?') THEN 't' ELSE '.' END").alias("fault")).alias("row"))
    grouped = letters.groupBy("conv").agg(F.sort_array(F.collect_list("row")).alias("rows"),
                                          (F.max("turn") - F.min("turn") + 1).alias("range"))

    @F.pandas_udf("cost long, audit string, illegal long")
    def edits(initials: pd.Series, faults: pd.Series) -> pd.DataFrame:
        found = [(*cheapest_edits(i, f), sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(i, i[1:]))))
                 for i, f in zip(initials, faults)]
        return pd.DataFrame(found, columns=["cost", "audit", "illegal"])

    numbers = "size(filter(array_distinct(rows.turn), t -> t IS NOT NULL))"
    texts = grouped.select("conv", F.expr(f"coalesce(range - {numbers}, 0L)").alias("gaps"), *(
        F.expr(f"array_join(transform(rows, r -> r.{name}), '')").alias(f"{name}s") for name in ("initial", "fault")))
    counts = [F.expr(f"CAST(length(faults) - length(replace(faults, '{kind[0]}', '')) AS long)").alias(kind)
              for kind in ("blank", "duplicate", "truncated")]
    return (texts.withColumn("edits", edits("initials", "faults"))
            .select(F.col("conv").alias(conversation), "gaps", *counts, "edits.illegal", "edits.cost", "edits.audit"))


def repaired_turns(turns: DataFrame, plan: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                   role: str = "role", text: str = "text") -> DataFrame:
    """The repaired conversations: ``conversation``, ``place`` (from 1), ``role`` and ``text``.

    The rows of a conversation come together and in order. Its audit travels ahead of its turns, so
    each turn is dealt with as it passes by. Inserted turns have an empty text.
    """
    rows = _named(turns, conversation, turn, role, text)
    audits = plan.select(F.col(conversation).alias("conv"), "audit")
    stream = in_order(audits.unionByName(rows, allowMissingColumns=True), "conv", F.desc_nulls_last("audit"),
                      F.asc_nulls_first("turn"), "role", "digest").select("conv", "audit", "role", "text")
    schema = StructType([StructField(conversation, turns.schema[conversation].dataType),
                         *StructType.fromDDL("place long, role string, text string").fields])

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, place, state = "", 0, 0, ""
        for batch in batches:
            out: list[tuple] = []

            def write(index: int, name: str, words: str | None) -> None:
                nonlocal place, state
                place, state = place + 1, name[:1]
                out.append((index, place, name, words))

            def insert(index: int) -> None:
                nonlocal at
                while audit[at:at + 1] == "I":
                    write(index, "assistant" if state == "u" else "user", "")
                    at += 1

            for index, (found, name, words) in enumerate(zip(*(
                    batch.column(c).to_pylist() for c in ("audit", "role", "text")))):
                if found is not None:
                    audit, at, place, state = found, 0, 0, ""
                else:
                    edit, at = audit[at], at + 1
                    if edit != "D":
                        write(index, name if edit == "K" else "assistant" if state == "u" else "user", words)
                insert(index)
            index, *columns = zip(*out) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv").take(pa.array(index, pa.int64())),
                 *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string())))], schema.names)

    return stream.mapInArrow(edited, schema)
