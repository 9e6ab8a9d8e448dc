"""Least-cost repair of chat conversations by weighted parsing of intervals.

A sound conversation has an optional system turn and then pairs of a user and an assistant
turn. Each nonterminal of the repair grammar, in Chomsky normal form, names two states
of that pattern: ``(p, q)`` derives every edit of a span of turns that leads from ``p`` to ``q``, either by a
turn or by ``(p, r) (r, q)``. A cell holds the least cost of such an edit and its audit, one
letter for each step:

* ``K`` keeps a turn as it is, free of charge
* ``R`` makes it a user or assistant turn, at 2
* ``D`` deletes it, at 3; blank and repeated turns can only go
* ``I`` inserts an empty user or assistant turn at any place, at 2

A truncated turn that stays costs 1 more. Equal costs are settled by the audit that sorts first.

Cells are joined bottom-up, in spans of twice the length each time. Whatever the place at which a
span is split, its two parts pass through one of the four states there, so one split
gives the whole cell. Long conversations are parsed in blocks of turns by many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from fleetlens.llm.tables import stored
from fleetlens.llm.words import WHITE_SPACE

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
#: Steps of the pattern (s?(ua)+)? by role initial: state before and after.
STEPS = {"s": ((0, 1),), "u": ((0, 2), (1, 2), (3, 2)), "a": ((2, 3),)}
STATES = range(4)
ENDS = (0, 3)
#: A turn is one character: its role's initial (x for other roles), a capital if truncated, or a digit if it has to go.
SOUND, TRUNCATED, DOOMED = "suax", "SUAX", "0123"
LEGAL = {"su", "ua", "au"}
#: Bits of the place within a task that tell the turns of a block; a block has at most 2 ** BLOCK_BITS turns.
BLOCK_BITS = 10

Cells = dict[tuple[int, int], tuple[int, str]]


def join(left: Cells, right: Cells) -> Cells:
    """The cells of a span from those of its two parts."""
    out: Cells = {}
    for (p, r), (cost, audit) in left.items():
        for q in STATES:
            if (r, q) in right:
                more, rest = right[r, q]
                found = (cost + more, audit + rest)
                if (p, q) not in out or found < out[p, q]:
                    out[p, q] = found
    return out


def _inserted() -> Cells:
    """Insertions alone, any number of them: the cells of a span without turns."""
    step: Cells = {(p, p): (0, "") for p in STATES}
    step |= {way: (INSERT_COST, INSERT) for role in "ua" for way in STEPS[role]}
    closure = step
    while (longer := join(closure, step)) != closure:
        closure = longer
    return closure


INSERTED = _inserted()


@lru_cache
def turn_cells(code: str) -> Cells:
    """The cells of one turn, with any insertions around it."""
    cells: Cells = {(p, p): (DELETE_COST, DELETE) for p in STATES}
    if code not in DOOMED:
        extra = TRUNCATED_COST if code in TRUNCATED else 0
        cells |= {way: (REROLE_COST + extra, REROLE) for role in "ua" for way in STEPS[role]}
        cells |= {way: (extra, KEEP) for way in STEPS.get(code.lower(), ())}
    return join(join(INSERTED, cells), INSERTED)


@lru_cache(maxsize=50_000)
def _short_span(codes: str) -> Cells:
    return _paired([turn_cells(code) for code in codes])


def _paired(cells: list[Cells]) -> Cells:
    while len(cells) > 1:
        cells = [join(*cells[k : k + 2]) if k + 1 < len(cells) else cells[k] for k in range(0, len(cells), 2)]
    return cells[0] if cells else INSERTED


def parse(codes: str) -> Cells:
    """The cells of a span of turns; spans of up to 8 turns are remembered, as few differ."""
    return _paired([_short_span(codes[k : k + 8]) for k in range(0, len(codes), 8)])


def edits(audit: str, codes: list[str]) -> list[str]:
    """The audit cut into the blocks of ``codes``, with the new role of every turn that gets one.

    A step is ``k`` or ``d`` for a turn kept or deleted, ``u`` or ``a`` for one that gets this role and
    ``U`` or ``A`` for one inserted. Insertions after a block's last turn belong to the next block, if any.
    """
    out: list[str] = []
    state, at = 0, 0
    for number, block in enumerate(codes):
        steps, turn = [], 0
        while at < len(audit) and (turn < len(block) or number + 1 == len(codes)):
            letter = audit[at]
            at += 1
            if letter == DELETE:
                steps.append("d")
            else:
                role = SOUND[(SOUND + TRUNCATED).index(block[turn]) % 4] if letter == KEEP else "a" if state == 2 else "u"
                state = next(after for before, after in STEPS[role] if before == state)
                steps.append("k" if letter == KEEP else role if letter == REROLE else role.upper())
            turn += letter != INSERT
        out.append("".join(steps))
    return out


def placed_turns(turns: DataFrame) -> DataFrame:
    """Every turn with its ``place`` in the order of the whole table: by conversation, turn, role and text."""
    text, role = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("text", "role"))
    order = [F.asc_nulls_first(name) for name in ("conv_id", "turn", "role")]
    # Ranges go by the beginning of the text only, which keeps the driver's sample of keys small.
    sorted_turns = (
        turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
        .repartitionByRange(*order, F.substring("text", 1, 32)).sortWithinPartitions(*order, "text")
    )
    return stored(sorted_turns.withColumn("place", F.monotonically_increasing_id()), "placed_turns")


def diagnosed(placed: DataFrame) -> DataFrame:
    """``conv_id``, ``turn`` and ``place`` of every placed turn, its ``fault`` if any, and its ``code`` for the parser."""
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = F.when(end == "", "blank").when(~end.isin(".", "!", "?"), "truncated")
    known = placed.select("conv_id", "turn", "role", "place", fault.alias("fault"), F.unhex(F.sha2("text", 256)).alias("digest"))
    firsts = known.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("first")).select("first")
    rows = known.drop("digest").join(firsts, F.col("place") == F.col("first"), "left")
    rows = rows.withColumn("fault", F.when(F.col("first").isNull() & ~F.col("fault").eqNullSafe("blank"), "duplicate").otherwise(F.col("fault")))
    initial = F.substring("role", 1, 1)
    kind = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    code = F.when(F.col("fault") == "truncated", F.upper(kind)).when(F.col("fault").isNull(), kind).otherwise(F.translate(kind, SOUND, DOOMED))
    return stored(rows.select("conv_id", "turn", "place", "fault", code.alias("code")), "diagnosed_turns")


CELLS = pa.list_(pa.struct({"p": pa.int64(), "q": pa.int64(), "cost": pa.int64(), "audit": pa.string()}))
EDITS = pa.list_(pa.struct({"first": pa.int64(), "steps": pa.string()}))


def _each_row(rows: DataFrame, work: Callable[..., tuple], columns: dict[str, pa.DataType]) -> DataFrame:
    """The first column of ``rows``, and the ``columns`` that ``work`` computes from the others of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = zip(*(work(*row) for row in zip(*(column.to_pylist() for column in batch.columns[1:]), strict=True)), strict=True)
                arrays = [pa.array(values, kind) for values, kind in zip(found, columns.values(), strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names)

    names = [rows.columns[0], *columns]
    return rows.mapInArrow(run, T.StructType([rows.schema[0], *from_arrow_schema(pa.schema(columns))]))


def _parse_block(first: int, codes: str) -> tuple[int, str, list[dict]]:
    return first, codes, [{"p": p, "q": q, "cost": cost, "audit": audit} for (p, q), (cost, audit) in parse(codes).items()]


def _join_blocks(blocks: list[dict]) -> tuple[int, int, str, list[dict]]:
    cells = _paired([{(c["p"], c["q"]): (c["cost"], c["audit"]) for c in block["cells"]} for block in blocks])
    cost, audit = min(cells[0, q] for q in ENDS if (0, q) in cells)
    codes = [block["codes"] for block in blocks]
    initials = "".join(codes).translate(str.maketrans(TRUNCATED + DOOMED, SOUND * 2))
    illegal = sum(initials[k : k + 2] not in LEGAL for k in range(len(initials) - 1))
    steps = [{"first": block["first"], "steps": part} for block, part in zip(blocks, edits(audit, codes), strict=True)]
    return illegal, cost, audit, steps


def parsed(found: DataFrame) -> DataFrame:
    """``illegal`` neighbours, ``cost``, ``audit`` and the ``edits`` of each block, for every conversation of diagnosed turns."""
    codes = F.array_join(F.sort_array(F.collect_list(F.struct("place", "code")))["code"], "")
    blocks = found.groupBy("conv_id", F.shiftright("place", BLOCK_BITS)).agg(F.min("place").alias("first"), codes.alias("codes"))
    cells = _each_row(blocks.select("conv_id", "first", "codes"), _parse_block, {"first": pa.int64(), "codes": pa.string(), "cells": CELLS})
    joined = cells.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("first", "codes", "cells"))).alias("blocks"))
    return _each_row(joined, _join_blocks, {"illegal": pa.int64(), "cost": pa.int64(), "audit": pa.string(), "edits": EDITS})


def repaired_turns(placed: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``role`` and ``text``, in the order of ``first`` and ``step``."""
    blocks = repairs.select("conv_id", F.inline("edits"))
    steps = blocks.select("conv_id", "first", "steps", F.posexplode(F.split("steps", "")).alias("step", "edit")).where("edit not in ('', 'd')")
    # The turns of a block have places in a row; inserted ones have none.
    turn = F.length(F.translate(F.left("steps", F.col("step")), "UA", ""))
    steps = steps.select("conv_id", "first", "step", "edit", F.when(~F.col("edit").isin("U", "A"), F.col("first") + turn).alias("at"))
    role = F.when(F.col("edit") == "k", F.col("role")).when(F.lower("edit") == "u", "user").otherwise("assistant")
    return steps.join(placed.select("place", "role", "text"), F.col("at") == F.col("place"), "left").select(
        "conv_id", "first", "step", role.alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, written as lines of ``role:text``; turns are read one after the other."""
    id_type = repaired.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            ids, digests = [], []
            for key, line in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if running is None or key != current:
                    if running is not None:
                        ids.append(current)
                        digests.append(running.hexdigest())
                    current, running = key, hashlib.sha256(line.as_py().encode())
                else:
                    running.update(b"\n" + line.as_py().encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.field(0).type), pa.array(digests, pa.string())], names)
        if running is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], batch.schema.field(0).type), pa.array([running.hexdigest()])], names)

    names = ["conv_id", "repaired_sha256"]
    lines = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "first", "step")
    return lines.select("conv_id", F.concat("role", F.lit(":"), "text")).mapInArrow(digest, f"conv_id {id_type}, repaired_sha256 string")


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report on every conversation, and the turns of the repaired ones (see ``repaired_turns``).

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``; others are ignored. The report has, for
    each conversation, ``gaps`` in its turn numbers, its ``blank``, ``duplicate`` and ``truncated`` turns (the first that
    holds for a turn), ``illegal`` pairs of neighbours, and the ``cost`` and ``audit`` of its repair.

    Turns are taken by number, those without one first; turns with the same number by role and text. A null text is
    blank, a null role is one that no sound conversation has, and turns without a conversation make up one of their own.
    Repeated rows are duplicates. An empty table gives an empty report.
    """
    placed = placed_turns(turns)
    found = diagnosed(placed)
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = found.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).cast("bigint").alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
    )
    repairs = stored(parsed(found), "conversation_repairs")
    named = repairs.select(F.col("conv_id").alias("_id"), "illegal", "cost", "audit")
    report = counts.join(named, F.col("conv_id").eqNullSafe(F.col("_id"))).drop("_id")
    return report, repaired_turns(placed, repairs)
