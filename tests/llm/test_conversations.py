"""Conversation repairs against a search over all edits."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

from riskledger.llm.conversations import plan_repairs, repaired_turns, summarise_repairs

SCHEMA = "conv_id long, turn long, role string, text string, problem string"


def cheapest_repair(rows: list[tuple[str, str, str | None]]) -> tuple[int, str, list[str]]:
    """Cost, letters and repaired lines for rows of (role, text, problem).

    The search always goes on from the cheapest way, and among those from the one that spells first.
    """
    queue = [(0, "", 0, "", ())]
    seen = set()
    while True:
        cost, letters, at, roles, lines = heapq.heappop(queue)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters, list(lines)
        if (at, roles[-1:]) in seen:
            continue
        seen.add((at, roles[-1:]))

        def go(price: int, letter: str, step: int, role: str = "", text: str = "") -> None:
            if re.fullmatch("s?(ua)*u?", roles + role[:1]):
                more = (f"{role}:{text}",) if role else ()
                heapq.heappush(queue, (cost + price, letters + letter, at + step, roles + role[:1], lines + more))

        for new in ("user", "assistant"):
            go(2, "I", 0, new)
        if at < len(rows):
            role, text, problem = rows[at]
            go(3, "D", 1)
            if problem not in ("blank", "duplicate"):
                late = problem == "truncated"
                if role[:1] in ("s", "u", "a"):
                    go(late, "K", 1, role, text)
                for new in ("user", "assistant"):
                    go(2 + late, "R", 1, new, text)


def problem_of(role: str, text: str, seen: set) -> str | None:
    last = re.sub(r"[\x20\x09-\x0D]+", "", text)[-1:]
    is_copy = (role, text) in seen
    seen.add((role, text))
    return "blank" if not last else "duplicate" if is_copy else "truncated" if last not in ".!?" else None


def expected_summary(turns: list[tuple]) -> tuple:
    """Figures of one conversation from its rows of (turn, role, text)."""
    seen: set = set()
    ordered = sorted((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for t, r, x in turns)
    rows = [(role, text, problem_of(role, text, seen)) for *_, role, text in ordered]
    numbers = {turn for known, turn, *_ in ordered if known}
    cost, letters, lines = cheapest_repair(rows)
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *[sum(row[2] == problem for row in rows) for problem in ("blank", "duplicate", "truncated")],
        sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])),
        cost,
        letters,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def test_cheapest_edits(spark):
    # Made-up chat turns, with every kind of fault.
    draw = random.Random(3)
    roles, texts = ["user", "assistant", "system", "tool", "", None], ["Yes.", "No!", "Well", "é?", " \n", "", None, "Fine. \t"]
    rows = []
    for conversation in range(300):
        for turn in range(draw.randrange(1, 9)):
            number = draw.choice([turn, turn, turn, turn + 1, None])
            rows.append((conversation, number, draw.choice(roles[: draw.choice([2, 6])]), draw.choice(texts), "x"))
    rows += [(None, 0, "user", "Hello.", "x"), (None, 1, "user", "Hello.", "x")]
    expected = defaultdict(list)
    for conversation, turn, role, text, _ in rows:
        expected[conversation].append((turn, role, text))
    plan = plan_repairs(spark.createDataFrame(rows, SCHEMA))
    found = {r.conv_id: tuple(r)[1:] for r in summarise_repairs(plan).collect()}
    assert found == {conversation: expected_summary(turns) for conversation, turns in expected.items()}
    left = defaultdict(str)
    for r in repaired_turns(plan).collect():
        left[r.conv_id] += r.role[0]
    assert all(re.fullmatch("s?(ua)+", roles) for roles in left.values())


def test_very_long_conversation(spark):
    # Longer than several Arrow batches, with one repeated turn far from its first.
    rows = [(1, t, ("user", "assistant")[t % 2], f"Line {t}.") for t in range(40_000)] + [(1, 40_000, "user", "Line 0.")]
    summary = summarise_repairs(plan_repairs(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).first()
    assert (summary.audit, summary.duplicate, summary.cost) == ("K" * 40_000 + "D", 1, 3)


def test_one_shuffle_and_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    plan = summarise_repairs(plan_repairs(empty))
    assert plan.count() == 0
    assert plan._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
