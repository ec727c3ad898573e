"""Connected components equal a union-find, on chains, stars and odd edges."""


import pytest

from ledgerlens.functions.components import connected_components


def _expected(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            low, high = sorted((find(a), find(b)))
            parent[high] = low
    return {x: find(x) for x in list(parent)}


@pytest.mark.parametrize("edges", [
    [(i, i + 1) for i in range(60)],
    [(99, i) for i in range(40)] + [(7, 200), (200, 201)],
    [(a, b) for a, b in zip(range(0, 90, 3), range(90, 0, -3))],
    [(1, 1), (None, 3), (2, 5), (5, 2), (2, 5)],
    [(None, None)],
], ids=["chain", "star", "crossing", "odd", "none"])
def test_matches_union_find(spark, edges):
    frame = spark.createDataFrame(edges, "a long, b long")
    got = connected_components(frame, "a", "b").collect()
    assert {r["node"]: r["component"] for r in got} == _expected(edges)
    assert len(got) == len({r["node"] for r in got})
