"""Repair of conversations against a search through all edits, on chat turns made up for the test."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from fleetlens.llm import conversation_repair

ROLES = ["user", "assistant", "system", "tool", None]
WORDS = ["Hello there.", "How are you?", "Fine!", "cut off in the", " \n", "", None, "Fine!\n"]


def conversation(key, n, rng):
    turns = [(key, None if rng.random() < 0.05 else k + (k > 3), rng.choice(ROLES[:2] if rng.random() < 0.8 else ROLES), rng.choice(WORDS)) for k in range(n)]
    # Distinct texts keep some turns from being repeats.
    return [(c, t, role, text if rng.random() < 0.3 else f"{k} {text or ''}") for k, (c, t, role, text) in enumerate(turns)]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    out = [row for key in range(120) for row in conversation(key, rng.randrange(1, 12), rng)]
    return out + conversation(500, 2500, rng) + conversation(None, 5, rng) + [(600, 1, "user", "Hi."), (600, 1, "user", "Hi."), (601, None, None, None)]


def order(row):
    return row[1] is not None, row[1] or 0, row[2] or "", (row[3] or "").encode()


def least_edits(turns):
    """Cost, audit and result of the cheapest edits that give ``(s?(ua)+)?``, from the last turn to the first."""
    after = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
    full = {"u": "user", "a": "assistant"}
    best = {0: (0, "", ()), 3: (0, "", ())}

    def inserted(best):
        for _ in range(4):
            for (p, role), q in after.items():
                if role != "s" and q in best:
                    cost, audit, out = best[q]
                    best[p] = min(best.get(p, (10**9,)), (cost + 2, "I" + audit, ((full[role], ""), *out)), key=lambda x: x[:2])
        return best

    best = inserted(best)
    for role, text, fault in reversed(turns):
        ways = {p: [(cost + 3, "D" + audit, out)] for p, (cost, audit, out) in best.items()}
        if fault in (None, "truncated"):
            for (p, to), q in after.items():
                if q in best:
                    cost, audit, out = best[q]
                    cost += fault == "truncated"
                    if to == role[:1]:
                        ways.setdefault(p, []).append((cost, "K" + audit, ((role, text), *out)))
                    if to != "s":
                        ways.setdefault(p, []).append((cost + 2, "R" + audit, ((full[to], text), *out)))
        best = inserted({p: min(found, key=lambda x: x[:2]) for p, found in ways.items()})
    return best[0]


def expected(turns):
    seen, judged = set(), []
    for _, _, role, text in sorted(turns, key=order):
        role, text = role or "", text or ""
        kept = text.rstrip(" \t\n\x0b\x0c\r")
        fault = "blank" if not kept else "duplicate" if (role, text) in seen else None if kept[-1] in ".!?" else "truncated"
        seen.add((role, text))
        judged.append((role, text, fault))
    numbers = [t[1] for t in turns if t[1] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    counts = [sum(f == name for *_, f in judged) for name in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
    cost, audit, out = least_edits(judged)
    return (gaps, *counts, illegal, cost, audit), "\n".join(f"{role}:{text}" for role, text in out)


def test_repairs_equal_those_of_a_search(spark, rows, monkeypatch):
    monkeypatch.setattr(conversation_repair, "BLOCK_BITS", 5)  # blocks of at most 32 turns, so the long one needs many
    table = spark.createDataFrame([(*row, "clash") for row in rows], "conv_id bigint, turn int, role string, text string, place string")
    report, repaired = conversation_repair.repair(table.repartition(5))
    found = {r.conv_id: r for r in report.collect()}
    digests = {r.conv_id: r.repaired_sha256 for r in conversation_repair.transcript_digests(repaired).collect()}
    by_conv = {}
    for row in rows:
        by_conv.setdefault(row[0], []).append(row)
    assert found.keys() == by_conv.keys()
    for key, turns in by_conv.items():
        counts, transcript = expected(turns)
        r = found[key]
        assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) == counts, key
        assert digests.get(key, hashlib.sha256().hexdigest()) == hashlib.sha256(transcript.encode()).hexdigest(), key


def test_repaired_conversations_are_sound(spark, rows):
    table = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    repaired = conversation_repair.repair(table)[1].orderBy("first", "step").collect()
    initials = {}
    for r in repaired:
        initials[r.conv_id] = initials.get(r.conv_id, "") + r.role[0]
    assert len(initials) > 50 and all(re.fullmatch("s?(ua)+", found) for found in initials.values())


def test_no_turns_give_no_report(spark):
    report, repaired = conversation_repair.repair(spark.createDataFrame([], "conv_id int, turn int, role string, text string"))
    assert report.count() == 0 and conversation_repair.transcript_digests(repaired.where(F.lit(True))).count() == 0
