"""Connected components against repeated passes over all links."""

import random

from riskledger.operators.components import connected_components


def test_components(spark):
    draw = random.Random(3)
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 140)]
    links += [(draw.randrange(200, 400), draw.randrange(200, 400)) for _ in range(120)]
    smallest = {n: n for link in links for n in link if link[0] != link[1]}
    for _ in range(400):
        for a, b in links:
            if a != b:
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == smallest
    assert len(found) == len(smallest)


def test_text_nodes(spark):
    links = spark.createDataFrame([("b", "c"), ("c", "a"), ("x", "x"), ("z", "y")], "a string, b string")
    found = {tuple(r) for r in connected_components(links).collect()}
    assert found == {("a", "a"), ("b", "a"), ("c", "a"), ("y", "y"), ("z", "y")}
