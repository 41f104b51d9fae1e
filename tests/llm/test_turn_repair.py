"""Repaired conversations against a search over whole edit sequences. All turns are made up for the tests."""

from __future__ import annotations

import heapq
import random
from hashlib import sha256

from pyspark.sql import functions as F

from pagetally.llm import turn_repair

FULL = {"u": "user", "a": "assistant"}


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Cost, letters and repaired text of the cheapest edits, by Dijkstra's search."""
    faults, seen = [], set()
    for turn in turns:
        ended = turn[1].rstrip(" \t\n\x0b\x0c\r")
        faults.append("gone" if not ended or turn in seen else "truncated" if ended[-1] not in ".!?" else "")
        seen.add(turn)
    waiting, visits = [(0, "", 0, "", ())], {}
    while True:
        cost, letters, i, last, written = heapq.heappop(waiting)
        # The first path to a place is its cheapest and, among those, first by letters.
        if i == len(turns) and last in ("", "a"):
            return cost, letters, "\n".join(written)
        if (i, last, letters) in visits:
            continue
        visits[i, last, letters] = True
        role = "a" if last == "u" else "u"
        heapq.heappush(waiting, (cost + 2, letters + "I", i, role, (*written, f"{FULL[role]}:")))
        if i < len(turns):
            own, text = turns[i]
            more = faults[i] == "truncated"
            heapq.heappush(waiting, (cost + 3, letters + "D", i + 1, last, written))
            if faults[i] != "gone":
                heapq.heappush(waiting, (cost + 2 + more, letters + "R", i + 1, role, (*written, f"{FULL[role]}:{text}")))
                if own[:1] == role or (own[:1] == "s" and not last):
                    heapq.heappush(waiting, (cost + more, letters + "K", i + 1, own[:1], (*written, f"{own}:{text}")))


def test_equals_a_search_over_all_edits(spark):
    draw = random.Random(5)
    talks = []
    for conv_id in range(120):
        roles = draw.choices(["user", "assistant", "system", "tool"], [5, 5, 1, 1], k=draw.randrange(1, 7))
        talks.append([(conv_id, turn, role, draw.choice(["Yes.", "No!", "And then", "", " \n", f"Turn {turn}? "])) for turn, role in enumerate(roles)])
    rows = [row for talk in talks for row in talk]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    report = {r.conv_id: r for r in turn_repair.repair_report(turn_repair.repairs(frame), frame).collect()}
    for talk in talks:
        cost, letters, repaired = cheapest([row[2:] for row in talk])
        got = report[talk[0][0]]
        assert (got.cost, got.audit, got.repaired_sha256) == (cost, letters, sha256(repaired.encode()).hexdigest())


def test_faults_gaps_and_repaired_turns(spark):
    rows = [(1, None, "user", "Hi."), (1, 2, "assistant", "Hello."), (1, 2, "assistant", "Hello."), (1, 5, "user", "So"), (1, 7, "assistant", None), (None, 1, None, "Lost."), (2, 1, "system", "Be kind.")]
    frame = spark.createDataFrame([(*row, "x", "x") for row in rows], "conv_id long, turn long, role string, text string, part string, symbols string")
    edits = turn_repair.repairs(frame)
    more = frame.union(frame.limit(1).withColumn("conv_id", F.lit(3).cast("long")))
    report = {r.conv_id: tuple(r)[1:8] for r in turn_repair.repair_report(edits, more).collect()}
    assert report[1] == (3, 1, 1, 1, 1, 9, "KKDDD")
    assert report[2] == (0, 0, 0, 0, 0, 3, "D") and report[None] == (0, 0, 0, 0, 0, 3, "D")
    assert report[3] == (0, 0, 0, 0, 0, 0, "")
    stays = edits.where("edit <> 'D' and conv_id = 1").orderBy("step").collect()
    assert [(r.role, r.text) for r in stays] == [("user", "Hi."), ("assistant", "Hello.")]
    assert turn_repair.repairs(frame.limit(0)).collect() == []


def test_a_long_conversation_in_several_parts(spark):
    # Small parts would be joined again.
    coalescing = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalescing, "false")
    # Each turn asks something else, and every tenth answer is missing.
    rows = [(1, i, "assistant" if i % 2 else "user", f"{i}.") for i in range(20_000) if i % 20 != 11]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(6)
    try:
        assert turn_repair.turn_symbols(frame).count() > 1
        got = turn_repair.repair_report(turn_repair.repairs(frame), frame).first()
    finally:
        spark.conf.unset(coalescing)
    assert (got.gaps, got.cost, got.audit) == (1000, 2000, "K" * 11 + ("IK" + "K" * 18) * 999 + "IK" + "K" * 7)


def test_rules_share_frequent_pairs():
    sequences, rules = turn_repair.grammar(["uaua" * 8, "ss", "uuuuu"])
    assert len(rules) == 5 and sequences[0].tolist() == [14, 14, -1]
    matrices = turn_repair.solved(["ua", "uuu"])
    best = matrices[0][turn_repair.NOTHING, turn_repair.ASSISTANT]
    assert (best.cost, turn_repair.written(best.edits)) == (0, "KK")
