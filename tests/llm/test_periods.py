"""Periodic runs against a word-by-word search; the texts are made up."""

import random

from pyspark.sql import functions as F

from ledgerlens.llm import periods

from .brute import periodic_runs, split_words


def _collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def _texts():
    rng = random.Random(11)
    texts = ["", " \n\t", "x", "a b " * 6, "a b " * 5 + "a", "same " * 700, "ababababa" * 3,
             " ".join("ababababa" * 4), "one two three\tfour\x0b" * 9, "\x1c a \x1c a" * 8, None]
    for _ in range(120):
        words = [str(rng.randrange(rng.choice([2, 3, 40]))) for _ in range(rng.randint(1, 160))]
        for _ in range(rng.randint(0, 3)):
            start, period = rng.randrange(len(words)), rng.randint(1, 45)
            for i in range(start + period, rng.randint(start, len(words))):
                words[i] = words[i - period]
        texts.append(" ".join(words))
    return texts


def test_every_run_is_found_whole(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts + texts[:3])],
                                 "doc_id long, text string, runs long").repartition(3)
    found = docs.select("doc_id", periods.periodic_runs(docs, F.col("text")).alias("f")).collect()
    assert len(found) == len(texts) + 3
    for row in found:
        words = split_words((texts + texts[:3])[row["doc_id"]])
        expected = periodic_runs(words, 12)
        assert [tuple(r) for r in row["f"]["runs"]] == expected
        assert row["f"]["n_words"] == len(words) and row["f"]["collapsed"] == _collapsed(words, expected)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "text string")
    assert docs.select(periods.periodic_runs(docs, F.col("text"))).count() == 0
