"""Conversation repair against a search over all edits. All turns are made up for the tests."""

import hashlib
import heapq
import random
import re

from pricelake.llm.conversations import Repair, Turn, repair_conversations, report_conversations

SOUND = re.compile("(s?(ua)+)?")


def plain_faults(turns):
    seen, out = set(), []
    for role, text in turns:
        last = text.strip(" \t\n\v\f\r")[-1:]
        out.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None)
        seen.add((role, text))
    return out


def plain_repair(turns):
    """The cheapest edits, least by their initials, from all sequences in order of cost."""
    faults = plain_faults(turns)
    todo, seen = [(0, "", "", 0)], set()
    while todo:
        cost, kinds, roles, at = heapq.heappop(todo)
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, kinds, roles
        # Of two ways to the same roles' end, the first one found is the better one.
        if (roles[-1:], at) in seen or not re.fullmatch("s?(ua)*u?", roles):
            continue
        seen.add((roles[-1:], at))
        for r in "ua":
            heapq.heappush(todo, (cost + 3, kinds + "I", roles + r, at))
        if at < len(turns):
            heapq.heappush(todo, (cost + 4, kinds + "D", roles, at + 1))
            if faults[at] not in ("blank", "duplicate"):
                more = 3 * (faults[at] == "truncated")
                heapq.heappush(todo, (cost + more, kinds + "K", roles + turns[at][0][:1], at + 1))
                for r in "ua":
                    heapq.heappush(todo, (cost + more + 3, kinds + "R", roles + r, at + 1))


def made_up(seed):
    rng = random.Random(seed)
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", "So."] + [f"{i}." for i in range(6)]
    roles = ["user", "assistant", "user", "assistant", "system", "tool"]
    return [(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(0, 10))]


def test_cheapest_edits():
    for seed in range(1500):
        turns = made_up(seed)
        repair, edits = Repair(), []
        for i, ((role, text), fault) in enumerate(zip(turns, plain_faults(turns), strict=True)):
            edits += repair.add(Turn(0, i, role, text, fault))
        cost, rest = repair.finish()
        edits += rest
        got = cost, "".join(e.kind for e in edits), "".join(e.role[:1] for e in edits)
        assert got == plain_repair(turns), turns


def test_memory_stays_small():
    repair, most = Repair(), 0
    for i in range(20_000):
        repair.add(Turn(0, i, ("user", "assistant", "user")[i % 3], f"{i}.", None))
        deepest = max(edit.depth for _, edit in repair.survivors.values())
        most = max(most, deepest - repair.root.depth)
    assert most < 20


def test_conversations(spark):
    made = {i: made_up(i) for i in range(60)}
    rows = [(i, n, role, text, "same name") for i, turns in made.items() for n, (role, text) in enumerate(turns)]
    rows += [(100, None, None, None, None), (100, 3, "user", "Hi.", None), (100, 7, "user", "Hi.", None), (None, 1, "user", "x" * 100_000, None)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string")
    reports = {r.conv_id: r for r in report_conversations(df).collect()}
    repaired = {}
    for r in repair_conversations(df).orderBy("conv_id", "position").collect():
        repaired.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert set(reports) == {r[0] for r in rows}
    for i, turns in made.items():
        if turns:
            cost, kinds, _ = plain_repair(turns)
            faults = plain_faults(turns)
            r = reports[i]
            assert (r.cost, r.audit, r.gaps) == (cost, kinds, 0)
            assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
            initials = [role[0] for role, _ in turns]
            assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
            assert r.repaired_sha256 == hashlib.sha256("\n".join(repaired.get(i, [])).encode()).hexdigest()
    odd = reports[100]
    assert (odd.gaps, odd.blank, odd.duplicate, odd.audit) == (3, 1, 1, "DKDI")
    assert repaired[100] == ["user:Hi.", "assistant:"]
    assert report_conversations(df.limit(0)).count() == repair_conversations(df.limit(0)).count() == 0
