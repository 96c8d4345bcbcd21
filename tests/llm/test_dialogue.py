import hashlib
import re
from collections import defaultdict
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.llm import dialogue

COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}


def cheapest(turns):
    """All edits of ``(role, fault)`` turns within a cost that deleting every
    turn can't exceed; the least cost and audit."""
    best = (4 * len(turns), "D" * len(turns))

    def grow(at, initials, cost, audit):
        nonlocal best
        if (cost, audit) > best or not re.fullmatch("s?(ua)*u?", initials):
            return
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            best = min(best, (cost, audit))
        for role in "ua":
            if cost + 3 <= best[0]:
                grow(at, initials + role, cost + 3, audit + "I")
        if at < len(turns):
            role, fault = turns[at]
            grow(at + 1, initials, cost + 4, audit + "D")
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                grow(at + 1, initials + role[0], cost + extra, audit + "K")
                for new in "ua":
                    grow(at + 1, initials + new, cost + extra + 3, audit + "R")

    grow(0, "", 0, "")
    return best


def cost_of(turns, found):
    """Cost of edits, after checking that they repair the turns."""
    assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for _, role in found if role))
    left = iter(turns)
    cost = 0
    for edit, _ in found:
        cost += COSTS[edit]
        if edit != "I":
            _, fault = next(left)
            assert edit == "D" or fault not in ("blank", "duplicate")
            cost += 3 * (fault == "truncated" and edit != "D")
    assert next(left, None) is None
    return cost


TURN = st.tuples(st.sampled_from(["system", "user", "assistant", "tool"]),
                 st.sampled_from([None, None, None, "truncated", "blank", "duplicate"]))


@settings(max_examples=150, deadline=None)
@given(st.lists(TURN, max_size=5))
def test_edits_are_the_cheapest_of_all(turns):
    found = list(dialogue.edits(turns))
    assert (cost_of(turns, found), "".join(edit for edit, _ in found)) == cheapest(turns)


@settings(max_examples=60, deadline=None)
@given(st.lists(TURN, max_size=60))
def test_same_edits_when_parsed_in_small_steps(turns):
    """Writing out early what all stacks share changes nothing."""
    whole = list(dialogue.edits(turns))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dialogue, "STEP", 3)
        assert list(dialogue.edits(turns)) == whole


def expected(rows):
    """A conversation's report from plain Python; only short ones."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, turns = set(), []
    for _, role, text in rows:
        bare = text.rstrip(" \t\n\v\f\r")
        fault = ("blank" if not bare else "duplicate" if (role, text) in seen
                 else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
        turns.append((role, fault))
    faults = [fault for _, fault in turns]
    numbers = {r[0] for r in rows} - {None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    cost, audit = cheapest(turns)
    lines, at, roles = [], 0, ""
    for edit in audit:
        row = rows[at] if edit != "I" else (None, "", "")
        at += edit != "I"
        if edit != "D":
            role = row[1] if edit == "K" else "assistant" if roles.endswith("u") else "user"
            roles += role[0]
            lines.append(f"{role}:{row[2]}")
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *(faults.count(name) for name in ("blank", "duplicate", "truncated")),
            sum(pair not in ("su", "ua", "au") for pair in pairs), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_reports_equal_plain_python(spark):
    """Made-up turns: nulls, gaps, repeated numbers, blanks and clashing names."""
    texts = ["Hi.", "Well?", "no end", " \t", "", None, "Hi."]
    roles = ["user", "assistant", "system", None, "tool"]
    rows = [(i // 4 if i // 4 else None, [None, 1, 2, 5, 2][(i * 7 + i // 3) % 5], roles[(i * i + i // 5) % 5],
             texts[(i * 3 + i // 7) % 7], "x", i) for i in range(160)]
    frame = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, edit string, copy int")
    groups = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        groups[conv].append((turn, " " if role is None else role, " " if text is None else text))
    lost = spark.createDataFrame([(900,), (900,)], "conv_id bigint")
    found = dialogue.repair_report(frame.repartition(5), frame.select("conv_id").union(lost)).collect()
    want = {conv: expected(group) for conv, group in groups.items()}
    want[900] = (0,) * 6 + ("", hashlib.sha256(b"").hexdigest())
    assert {r[0]: tuple(r[1:]) for r in found} == want and len(found) == len(want)
    assert dialogue.repair_report(frame.limit(0), frame.limit(0)).count() == 0


def test_a_very_long_conversation_is_written_out_as_it_is_read():
    turns = ((role, None) for _, role in product(range(20_000), ("user", "user", "assistant")))
    read = 0

    def counted():
        nonlocal read
        for turn in turns:
            read += 1
            yield turn

    found = dialogue.edits(counted())
    next(found)
    assert read < 1000
    assert sum(edit == "I" for edit, _ in found) == 20_000
