"""The cheapest repairs against a search over all edits, on conversations made up for the test."""

import hashlib
import random
from functools import lru_cache

from registro.llm.turn_repair import repair_turns, solve, symbol

SPACES = " \t\n\v\f\r"
ENDS = {"": True, "s": False, "u": False, "a": True}
FOLLOWS = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}


def faults_of(rows):
    """rows: (turn, role, text), in order."""
    seen, out = set(), []
    for _, role, text in rows:
        left = text.rstrip(SPACES)
        out.append("blank" if not left else "duplicate" if (role, text) in seen else "" if left[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def plain_repair(initials, faults):
    """The cheapest edits, and the first of them in the alphabet, by trying everything from each row on."""

    @lru_cache(None)
    def best(i, state, inserted):
        ways = [(0, "")] if i == len(initials) and ENDS[state] else []
        step = lambda cost, edit, *rest: ways.append((cost + best(*rest)[0], edit + best(*rest)[1]))
        if inserted < 3:
            for role in "ua":
                if (state, role) in FOLLOWS:
                    step(3, "I", i, role, inserted + 1)
        if i < len(initials):
            step(4, "D", i + 1, state, 0)
            if faults[i] not in ("blank", "duplicate"):
                extra = 3 * (faults[i] == "truncated")
                if (state, initials[i]) in FOLLOWS:
                    step(extra, "K", i + 1, initials[i], 0)
                for role in "ua":
                    if (state, role) in FOLLOWS:
                        step(3 + extra, "R", i + 1, role, 0)
        return min(ways, default=(10**9, ""))

    return best(0, "", 0)


def plain_text(rows, audit):
    lines, state, i = [], "", 0
    for edit in audit:
        role, text = ("", "") if edit == "I" else rows[i][1:]
        i += edit != "I"
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if state == "u" else "user"
        state = role[0]
        lines.append(f"{role}:{text}")
    return "\n".join(lines)


def test_equals_search_over_all_edits(spark):
    draw = random.Random(4)
    texts = ["Yes.", "No!", "Why? ", "cut off", "", " \t\n", "é ß.", "One. Two", "z" * 9000 + "."]
    rows, expected = [], {}
    for conv in range(500):
        turns = sorted(draw.sample(range(14), draw.randint(1, 9)))
        own = [(t, draw.choice(["user", "assistant", "user", "assistant", "system", "tool", " "]), draw.choice(texts)) for t in turns]
        faults, initials = faults_of(own), [r[1][0] for r in own]
        cost, audit = plain_repair(tuple(initials), tuple(faults))
        illegal = sum((a + b) not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        digest = hashlib.sha256(plain_text(own, audit).encode()).hexdigest()
        expected[conv] = (turns[-1] - turns[0] + 1 - len(turns), *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, digest)
        rows += [(conv, t, role if role != " " else None, text, "x") for t, role, text in own]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit string").repartition(5)
    assert {r[0]: tuple(r[1:]) for r in repair_turns(turns).collect()} == expected


def test_long_conversations_share_new_symbols():
    """Long repetitive sequences, so that pairs of symbols are replaced many times over."""
    draw = random.Random(5)
    kinds = {symbol(role, fault): ("sua?"[role], ("", "blank", "duplicate", "truncated")[fault]) for role in range(4) for fault in range(4)}
    part = [draw.choice(list(kinds)) for _ in range(12)]
    sequences = ["".join(part[:draw.randint(1, 12)] * draw.randint(1, 6) + draw.sample(list(kinds), 3)) for _ in range(200)]
    for sequence, found in zip(sequences, solve(sequences)):
        assert found == plain_repair(tuple(kinds[c][0] for c in sequence), tuple(kinds[c][1] for c in sequence)), sequence


def test_odd_rows(spark):
    """Missing numbers, texts and ids, repeated rows, and no rows at all."""
    rows = [(1, None, "user", "Hi."), (1, 3, "assistant", "Yes."), (1, 3, "assistant", "Yes."), (2, None, None, None), (None, 5, "user", "Hm?"), (None, 9, "assistant", "Go.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in repair_turns(turns).collect()}
    assert (found[1].audit, found[1].duplicate, found[1].gaps, found[1].cost) == ("KKD", 1, 0, 4)
    assert (found[2].audit, found[2].repaired_sha256) == ("D", hashlib.sha256(b"").hexdigest())
    assert (found[None].audit, found[None].gaps) == ("KK", 3)
    assert repair_turns(turns.limit(0)).count() == 0
