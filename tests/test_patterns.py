"""Pattern jobs against plain loops over the rows."""

import itertools
import math
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from riskledger.operators.risk_spread import spread_risk
from riskledger.plans import lists
from riskledger.sources.tables import Tables


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def log(spark, request):
    """A table folder, and its log as plain rows with ``amt_twd``."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    rates = {r["currency"]: r["factor"] for r in lists.fx_factors(spark, folder).collect()}
    rows = []
    for r in Tables(spark, folder).whole_log().collect():
        amount = None if r.txn_amt is None else r.txn_amt * rates.get(r.currency_type, 1.0)
        rows.append({**r.asDict(), "amt_twd": amount})
    return folder, rows


def plain_cycles(edges: set[tuple]) -> list[tuple]:
    """Every cycle among (sender, receiver, moment, amount), followed step by step."""
    sent = defaultdict(list)
    for edge in edges:
        sent[edge[0]].append(edge)
    found = []

    def go(path: tuple) -> None:
        for edge in sent[path[-1][1]]:
            fits = path[-1][2] < edge[2] <= path[0][2] + 72 * 3600 and 0.8 * path[-1][3] <= edge[3] <= path[-1][3]
            if fits and edge[1] == path[0][0]:
                found.append((*path, edge))
            elif fits and len(path) < 3 and edge[1] not in {e[0] for e in path}:
                go((*path, edge))

    for edge in edges:
        go((edge,))
    return found


def test_risk_of_a_chain(spark):
    # Accounts in a row, the first one flagged, and a pair apart from them.
    links = [(f"n{i:02}", f"n{i + 1:02}") for i in range(12)] + [("x", "y"), ("x", "x")]
    flagged = spark.createDataFrame([("n00",), ("z",)], "acct string")
    found = {r.acct: r.risk for r in spread_risk(spark.createDataFrame(links, "a string, b string"), flagged).collect()}
    size = 13
    matrix, right = np.eye(size), np.zeros(size)
    right[0] = 1
    for i in range(1, size):
        ends = [i - 1, i + 1] if i < size - 1 else [i - 1]
        matrix[i, ends] -= 0.5 / len(ends)
    exact = np.linalg.solve(matrix, right)
    assert [found[f"n{i:02}"] for i in range(size)] == pytest.approx(exact.tolist(), rel=0.01)
    assert (found["x"], found["y"], len(found)) == (0, 0, size + 2)


def test_risk_across_blocks(spark):
    # Made-up transfers: two accounts that have more links than a block should hold, one of them flagged,
    # accounts that send again and again, and a pair apart from the others.
    draw = random.Random(8)
    links = [(draw.randrange(2, 90), draw.choice([0, 0, 1, *range(2, 90)])) for _ in range(900)] + [(0, 1)] * 7
    links += [(n, n + 1) for n in range(89, 110)] + [(200, 201)]
    size, marked = 202, [1, 5, 60, 150]
    counts = np.zeros((size, size))
    for a, b in links:
        if a != b:
            counts[a, b] += 1
            counts[b, a] += 1
    total = counts.sum(1)
    matrix = np.eye(size) - 0.5 * counts / np.maximum(total, 1)[:, None]
    matrix[marked] = np.eye(size)[marked]
    exact = np.linalg.solve(matrix, np.isin(np.arange(size), marked).astype(float))
    frame = spark.createDataFrame([(str(a), str(b)) for a, b in links], "a string, b string")
    flagged = spark.createDataFrame([(str(n),) for n in marked], "acct string")
    found = {int(r.acct): r for r in spread_risk(frame, flagged, block_links=150).collect()}
    assert sorted(found) == np.flatnonzero(total).tolist()
    for n, r in found.items():
        assert (r.is_flagged, r.links) == (int(n in marked), total[n])
        assert r.risk == pytest.approx(exact[n], rel=0.01)
    assert found[200].risk == found[201].risk == 0


def test_rounds_store_little(spark):
    # Storing every account's risk in every round took some 700 bytes an account.
    def stored() -> int:
        folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
        return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names)

    draw, size = random.Random(4), 20_000
    links = [(str(n), str(draw.randrange(size))) for n in range(size) for _ in range(3)]
    frame, before = spark.createDataFrame(links, "a string, b string"), stored()
    assert spread_risk(frame, spark.createDataFrame([("7",)], "acct string")).count() == size
    assert stored() - before < 200 * size


def partner_sets(rows: list[dict]) -> dict[str, set]:
    partners = defaultdict(set)
    for r in rows:
        a, b = r["from_acct"], r["to_acct"]
        if None not in (a, b) and a != b:
            partners[a].add(b)
            partners[b].add(a)
    return partners
