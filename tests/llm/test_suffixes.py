"""Removal of repeated byte strings against a search of all strings; the texts are made up."""

import random

import pytest

from ledgerlens.llm import suffixes

from .brute import without_repeated_strings


def _texts(rng):
    letters = "abé "
    passage = "".join(rng.choices("abcdefgh éü", k=400))
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(30)]
    for _ in range(40):
        start, end = sorted(rng.sample(range(401), 2))
        part = list(passage[start:end])
        for _ in range(rng.randint(0, 3)):
            if part:
                part[rng.randrange(len(part))] = rng.choice("XYZ")
        texts.append(f"{rng.random()}{''.join(part)}{rng.random()}")
    return [*texts, passage, passage, "", None, "a" * 900, "ab" * 30, "日本" * 20]


@pytest.mark.parametrize("length", [4, 7, 20, 200])
def test_strings_that_start_twice_are_removed(spark, length):
    texts = _texts(random.Random(length))
    docs = spark.createDataFrame([(i % 70 or None, t, i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_spans long")
    docs = docs.withColumn("number", docs["n_spans"]).repartition(5)
    got = {r["number"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]))
           for r in suffixes.cut_repeated_strings(docs, length).collect()}
    assert got == dict(enumerate(without_repeated_strings(texts, length)))


def test_equal_rows_repeat_each_other(spark):
    docs = spark.createDataFrame([(1, "x" + "0123456789" * 3)] * 2 + [(2, "short")], "doc_id long, text string")
    got = suffixes.cut_repeated_strings(docs, 31).select("doc_id", "n_removed").collect()
    assert sorted(map(tuple, got)) == [(1, 31), (1, 31), (2, 0)]


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert suffixes.cut_repeated_strings(none).count() == 0
