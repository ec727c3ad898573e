"""Identity clusters equal a union-find over all linked pairs."""

import datetime as dt

import pytest

from ledgerlens.operators.identity import customer_identity_clusters
from ledgerlens.sources import tables
from ledgerlens.sources.tables import load_bank

from .conftest import scale_dir


def _fold(s):
    return None if s is None else s.strip().lower()


def brute_force(rows):
    parent = {r["customer_id"]: r["customer_id"] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(x, y):
        a, b = find(x), find(y)
        if a != b:
            parent[max(a, b)] = min(a, b)
    for i, r in enumerate(rows):
        for s in rows[i + 1:]:
            same_email = r["email"] is not None and _fold(r["email"]) == _fold(s["email"])
            same_person = (None not in (r["first_name"], r["last_name"], r["created_at"])
                           and _fold(r["first_name"]) == _fold(s["first_name"])
                           and _fold(r["last_name"]) == _fold(s["last_name"])
                           and r["created_at"] == s["created_at"])
            if same_email or same_person:
                union(r["customer_id"], s["customer_id"])
    roots = {k: find(k) for k in parent}
    sizes = {}
    for v in roots.values():
        sizes[v] = sizes.get(v, 0) + 1
    return {k: (v, sizes[v]) for k, v in roots.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clusters_match_union_find(spark, folder):
    c = load_bank(spark, scale_dir(folder)).customers
    got = {r[0]: (r[1], r[2]) for r in customer_identity_clusters(c).collect()}
    assert got == brute_force([r.asDict() for r in c.collect()])


def test_transitive_chain(spark):
    # Made-up records: 1-2 share an email, 2-3 share name and sign-up, 4 is alone.
    t0 = dt.datetime(2024, 1, 1)
    rows = [(1, "Ann", "Lee", " A@x.com", "C", "R", t0), (2, "Bo", "Kay", "a@X.com ", "C", "R", t0),
            (3, "bo ", "KAY", "z@x.com", "C", "R", t0), (4, "Bo", "Kay", "q@x.com", "C", "R", None),
            (5, "Cy", "Dee", "c@x.com", "C", "R", t0)]
    c = spark.createDataFrame(rows, tables.CUSTOMERS)
    got = {r[0]: (r[1], r[2]) for r in customer_identity_clusters(c).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1)}
