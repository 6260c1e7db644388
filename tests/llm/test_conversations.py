"""Repair of conversations against all possible edits.  All chat turns are made up for the tests."""

import hashlib
import random
import re

from dimforge.llm.conversations import cheapest_edits, repair, repair_summary

TARGET = re.compile(r"(s?(ua)+)?")


def all_edits(symbols, limit):
    """Every sequence of edits of at most ``limit`` cost that gives a right conversation: (cost, letters)."""
    waiting, best = [(0, "", "", 0)], []
    while waiting:
        cost, audit, roles, at = waiting.pop()
        if cost > limit or len(roles) > 1 and not re.fullmatch(r"s?(ua)*u?", roles) or len(roles) == 1 and roles not in "su":
            continue
        if at == len(symbols):
            if TARGET.fullmatch(roles):
                best.append((cost, audit))
        else:
            role, fault = symbols[at]
            waiting.append((cost + 3, audit + "D", roles, at + 1))
            if fault not in "bd":
                more = int(fault == "t")
                waiting.append((cost + more, audit + "K", roles + role, at + 1))
                waiting += [(cost + 2 + more, audit + "R", roles + new, at + 1) for new in "ua"]
        waiting += [(cost + 2, audit + "I", roles + new, at) for new in "ua"]
    return min(best)


def test_cheapest_edits_against_all_edits():
    r = random.Random(4)
    price = {"K": 0, "D": 3, "I": 2, "R": 2}
    for _ in range(250):
        symbols = [r.choice("ssuuuaaa-") + r.choice("---tbd") for _ in range(r.randrange(6))]
        if r.random() < 0.5:
            symbols = [s for s in symbols for _ in range(r.randrange(1, 3))][:5]
        runs = []
        for s in symbols:
            runs.append((s, runs.pop()[1] + 1 if runs and runs[-1][0] == s else 1))
        audit = "".join(edit for edit, _ in cheapest_edits(runs))
        kept = iter(audit.replace("I", ""))
        cost = sum(price[e] for e in audit) + sum(s[1] == "t" and next(kept) != "D" or s[1] != "t" and not next(kept) for s in symbols)
        assert (cost, audit) == all_edits(symbols, cost), symbols


def test_long_runs_of_equal_messages():
    for run in (("u-", 100_001), ("at", 4_096), ("sb", 513)):
        assert list(cheapest_edits([run])) == list(cheapest_edits([(run[0], 1)] * run[1]))


def test_repaired_messages(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"), (1, 2, "assistant", "Hi!"), (1, 5, "user", "Bye"),
        (2, None, None, None), (2, 7, "user", "x" * 300_000), (3, 1, "assistant", ""), (None, 1, "user", "Why?"),
    ]
    table = spark.createDataFrame([(*r, "other") for r in rows], "conv_id long, turn int, role string, text string, fault string")
    got = {r.conv_id: r for r in repair_summary(table).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    show = lambda r: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit)
    # Deleting the cut message costs as much as answering it.
    assert show(got[1]) == (2, 0, 1, 1, 1, 6, "KKKDD")
    assert got[1].repaired_sha256 == digest("system:Be kind.", "user:Hello.", "assistant:Hi!")
    assert show(got[2]) == (0, 1, 0, 1, 1, 6, "DD") and show(got[3]) == (0, 1, 0, 0, 0, 3, "D")
    assert got[3].repaired_sha256 == digest("") and show(got[None]) == (0, 0, 0, 0, 0, 2, "KI")
    assert got[None].repaired_sha256 == digest("user:Why?", "assistant:")
    assert [r.edit for r in repair(table.filter("conv_id = 1")).collect()] == [*"KKKDD"]
    assert repair_summary(table.limit(0)).count() == 0
