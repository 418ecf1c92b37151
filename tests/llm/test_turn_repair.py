"""Repair of conversations against a search through all edits. All turns are made up."""

import hashlib
import random
import re

from starloom.llm.turn_repair import least_audit, repair_report, repaired_turns

STARTS = re.compile("s?(ua)*u?")
WHOLE = re.compile("(s?(ua)+)?")


def searched(codes):
    """The cheapest, then least, audit of all that lead to a legal conversation."""
    best = [(10**9, "")]

    def go(i, made, cost, audit):
        if cost > best[0][0] or not STARTS.fullmatch(made) or len(made) > len(codes) + 3:
            return
        if i == len(codes) and WHOLE.fullmatch(made):
            best[0] = min(best[0], (cost, audit))
        for role in "ua":
            go(i, made + role, cost + 3, audit + "I")
        if i < len(codes):
            role, fault = "sua?"[codes[i] // 4], codes[i] % 4
            go(i + 1, made, cost + 4, audit + "D")
            if fault < 2:
                go(i + 1, made + role, cost + 3 * fault, audit + "K")
                for other in "ua":
                    go(i + 1, made + other, cost + 3 + 3 * fault, audit + "R")

    go(0, "", 0, "")
    return best[0]


def test_audits_match_a_full_search():
    rng = random.Random(1)
    for _ in range(300):
        codes = bytes(rng.choice((0, 4, 8, 4, 8, 12, 1, 5, 9, 13, 2, 6, 10, 3, 7)) for _ in range(rng.randint(0, 5)))
        assert least_audit(codes) == least_audit(codes, 2) == searched(codes)


def test_long_conversations_are_solved_in_blocks():
    rng = random.Random(2)
    codes = bytes(rng.choice((0, 4, 8, 4, 8, 12, 5, 6)) for _ in range(3000))
    assert least_audit(codes, 100_000) == least_audit(codes, 7)


def test_reports_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 4, "assistant", "Yes."), (1, 4, "assistant", "Yes."),
        (2, None, None, None), (2, 3, "user", "cut off"), (3, 1, "assistant", "Alone!"), (3, 1, "user", "  \t"),
    ]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn int, role string, text string, edit string, place int")
    ids = spark.createDataFrame([(1,), (1,), (4,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(turns, ids).collect()}

    def digest(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert got == {
        1: (2, 0, 1, 0, 1, 4, "KKKD", digest("system:Be kind.", "user:Hi?", "assistant:Yes.")),
        2: (0, 1, 0, 1, 1, 8, "DD", digest("")),
        3: (0, 1, 0, 0, 0, 7, "IKD", digest("user:", "assistant:Alone!")),
        4: (0, 0, 0, 0, 0, 0, "", digest("")),
    }
    edits = [tuple(r) for r in repaired_turns(turns).where("conv_id = 3").orderBy("place").collect()]
    assert edits == [(3, 1, "I", "user", ""), (3, 2, "K", "assistant", "Alone!"), (3, 3, "D", "user", "  \t")]
    assert repair_report(turns.limit(0)).count() == repaired_turns(turns.limit(0)).count() == 0
