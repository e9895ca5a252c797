"""Conversation repair against an exhaustive search.  All turns are made up for the test."""

import hashlib
import heapq
import random
import re

from saleslake.llm.conversation_repair import cheapest_edits, repair_conversations, transcript_digests

LEGAL = re.compile(r"(s?(ua)+)?")
TEXTS = ["Yes.", "No!", "Why?", "cut off", "also cut", " ", "", None]


def search(turns: list[tuple]) -> tuple[int, str, str]:
    """Cost, edits and transcript of the first legal repair by cost and ASCII order, from all edit strings."""
    seen = set()
    faults = []
    for role, text in turns:
        bare = (text or "").strip(" \t\n\x0b\f\r")
        faults.append("gone" if not bare or (role, text) in seen else "cut" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    heap = [(0, "", 0, "", ())]
    done = set()
    while True:
        cost, edits, at, roles, lines = heapq.heappop(heap)
        if at == len(turns) and LEGAL.fullmatch(roles):
            return cost, edits, "\n".join(lines)
        if (at, roles[-1:], len(roles) > 0) in done:
            continue
        done.add((at, roles[-1:], len(roles) > 0))
        steps = []
        if at < len(turns):
            role, text = turns[at]
            steps.append((2, "D", at + 1, "", ()))
            if faults[at] != "gone":
                extra = 5 * (faults[at] == "cut")
                steps += [(extra + 1, "R", at + 1, new[0], (f"{new}:{text}",)) for new in ("user", "assistant")]
                if role:
                    steps.append((extra, "K", at + 1, role[0], (f"{role}:{text}",)))
        steps += [(5, "I", at, new[0], (f"{new}:",)) for new in ("user", "assistant")]
        for c, e, to, initial, line in steps:
            if re.fullmatch(r"s?(ua)*u?", roles + initial):
                heapq.heappush(heap, (cost + c, edits + e, to, roles + initial, lines + line))


def made_up_turns() -> dict[int | None, list[tuple]]:
    found = {}
    for seed in range(250):
        rng = random.Random(seed)
        roles = rng.choice([["user", "assistant"], ["system", "user", "assistant", "tool", None, "", "USER"]])
        found[seed] = [(rng.choice(roles), rng.choice(TEXTS[:3]) + str(rng.randrange(3)) + "." if rng.random() < 0.7 else rng.choice(TEXTS)) for _ in range(rng.randrange(1, 8))]
    found[None] = [("user", "Only this?")]
    return found


def test_repairs_equal_exhaustive_search(spark):
    made_up = made_up_turns()
    rows = [(c, t, role, text, "x") for c, turns in made_up.items() for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    report, repaired = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string"))
    digests = {r.conv_id: r.transcript_sha256 for r in transcript_digests(repaired).collect()}
    found = {r.conv_id: r for r in report.collect()}
    assert set(found) == set(made_up)
    for c, turns in made_up.items():
        cost, edits, transcript = search(turns)
        assert (found[c].cost, found[c].audit) == (cost, edits), turns
        assert digests.get(c, hashlib.sha256(b"").hexdigest()) == hashlib.sha256(transcript.encode()).hexdigest(), turns


def test_faults_and_gaps(spark):
    rows = [
        (1, None, "system", "Be kind."), (1, 3, "user", "Hi."), (1, 3, "user", "Hi."), (1, 7, "user", "cut"), (1, 8, "assistant", " "),
        (2, None, "user", "Yes."), (2, None, "assistant", "No."),
    ]
    report, repaired = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal) for r in report.collect()}
    assert found[1] == (3, 1, 1, 1, 2)
    assert found[2][0] == 0
    turns = [(r.turn, r.role, r.text) for r in repaired.where("conv_id = 1").orderBy("place").collect()]
    assert turns == [(None, "user", "Be kind."), (3, "assistant", "Hi.")]  # cheaper than an answer to "Hi."


def test_very_long_conversation_and_empty_table(spark):
    turns = spark.range(30_000).selectExpr("1L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Turn ', id, '.') text")
    report, repaired = repair_conversations(turns)
    assert report.first().audit == "K" * 30_000
    text = "\n".join(f"{'assistant' if i % 2 else 'user'}:Turn {i}." for i in range(30_000))
    assert transcript_digests(repaired).first().transcript_sha256 == hashlib.sha256(text.encode()).hexdigest()
    report, repaired = repair_conversations(turns.limit(0))
    assert report.count() == repaired.count() == transcript_digests(repaired).count() == 0


def test_no_turn_needs_no_edit():
    assert cheapest_edits("") == (0, "", "")
