import random

import pytest

from cardflow.operators import components as module
from cardflow.operators.components import components


def plain_components(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {x: find(x) for x in parent}


@pytest.mark.parametrize("order", ["ascending", "descending", "shuffled", "folded"])
def test_a_long_chain_takes_few_passes(spark, monkeypatch, order):
    n = 10_000
    ids = {"ascending": list(range(n)), "descending": list(range(n, 0, -1)), "shuffled": random.Random(5).sample(range(n), n),
           "folded": [i // 2 if i % 2 == 0 else n - i // 2 for i in range(n)]}[order]
    passes = []
    monkeypatch.setattr(module, "cut", lambda df: passes.append(1) or df.checkpoint())
    found = components(spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long")).collect()
    assert sorted(r.node for r in found) == sorted(ids)
    assert {r.label for r in found} == {min(ids)}
    assert len(passes) <= 20


def test_random_links_match_union_find(spark):
    rng = random.Random(11)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(300)] + [(7, i) for i in range(500, 900)]
    found = components(spark.createDataFrame(links + links[:50], "a long, b long")).collect()
    expected = plain_components([x for x in links if x[0] != x[1]])
    assert len(found) == len(expected) and {r.node: r.label for r in found} == expected


def test_text_nodes_and_no_links(spark):
    found = components(spark.createDataFrame([("b", "c"), ("c", "a"), ("x", "x")], "a string, b string")).collect()
    assert sorted(map(tuple, found)) == [("a", "a"), ("b", "a"), ("c", "a")]
    assert components(spark.createDataFrame([], "a long, b long")).collect() == []
