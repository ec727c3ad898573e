"""Merkle proofs against a plain tree, over trees of many shapes."""

import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import manifest

from . import brute


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("sizes", [
    {"en": 1}, {None: 1, "en": 2}, {"en": 8, "de": 9, "é": 64, "z": 65, None: 512, "": 513},
    {"en": 512 * 9 + 3, "fr": 512 * 8, "de": 700}, {"en": 512 * 65 + 1, None: 5}])
def test_every_row_has_its_proof(spark, sizes):
    rows = [(tree, i // 2 or None, _digest(f"{tree}-{i}")) for tree, n in sizes.items() for i in range(n)]
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "lang string, id long, leaf string, root string")
    proved = manifest.prove_rows(frame, "lang", "id", "leaf")
    got = proved.withColumn("end", manifest.folded(F.col("leaf"), F.col("steps"))).collect()
    expected = brute.manifest(rows)
    assert len(got) == len(rows)
    for r in got:
        assert (r["subroot"], r["root"], [tuple(s) for s in r["steps"]]) == expected[r["leaf"]]
        assert r["end"] == r["root"]


def test_a_changed_row_leads_elsewhere_and_copies_are_proved(spark):
    rows = [("en", 1, _digest("a")), ("en", 1, _digest("a")), ("de", None, _digest("b"))]
    frame = spark.createDataFrame(rows, "lang string, id long, leaf string")
    proved = manifest.prove_rows(frame, "lang", "id", "leaf")
    wrong = proved.where(manifest.folded(F.lit(_digest("x")), F.col("steps")) == F.col("root"))
    right = proved.where(manifest.folded(F.col("leaf"), F.col("steps")) == F.col("root"))
    assert wrong.count() == 0 and right.count() == 3


def test_leaf_digests_tell_nulls_from_texts(spark):
    row = spark.createDataFrame([(1, None, "é:", "-")], "a long, b string, c string, d string")
    assert row.select(manifest.leaf_digest("a", "b", "c", "d")).first()[0] == _digest("1:1-3:é:1:-")


def test_no_rows(spark):
    none = spark.createDataFrame([], "lang string, id long, leaf string")
    assert manifest.prove_rows(none, "lang", "id", "leaf").count() == 0
