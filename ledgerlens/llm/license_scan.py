"""License notices in texts: exact phrases, and an exact set-similarity join with templates.

A text block matches a template when one of its lines, or a run of words as
long as the template, holds at least a given share of the template's words.
Runs cross line ends, as notices are often wrapped.  Template words are ordered from rare to frequent in the
whole corpus, so every match shares one of the template's first few words;
blocks meet templates on those alone.  Length and position then rule out
pairs that can no longer reach the threshold, and the rest are counted out.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.url_rules import LOWER, UPPER

#: Phrases whose every occurrence is reported, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Wordings by which works commonly declare their license.
TEMPLATES = {
    "Released under the MIT License": "mit-notice",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    "software and associated documentation files": "mit-text",
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "This work is licensed under the GNU General Public License, version 3": "gpl-3.0",
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met": "bsd-text",
    "Licensed under CC BY-NC 4.0": "cc-by-nc-4.0",
    "Licensed under CC BY-SA 4.0": "cc-by-sa-4.0",
}
#: A word: a run of ASCII letters, digits and anything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Blocks are paragraphs, cut after sentence ends.
BLOCK_END = r"\n\s*\n|(?<=[.!?])\s+"
LINE_END = r"[\n\r]+"


def words_of(text: Column) -> Column:
    """Words of a text in order, A-Z in lower case."""
    return F.filter(F.split(F.translate(text, UPPER, LOWER), GAP), lambda w: w != "")


def _phrase_places(text: Column, phrases: dict[str, str]) -> Column:
    """``at, label`` of every place where a phrase's words stand in a row, in order of places."""
    def starts(words: Column, phrase: str, label: str) -> Column:
        def stands(i: Column) -> Column:
            same = [F.get(words, i + k).eqNullSafe(w) for k, w in enumerate(phrase.split())]
            return reduce(Column.__and__, same)

        places = F.filter(F.sequence(F.lit(0), F.size(words)), stands)
        return F.transform(places, lambda i: F.struct(i.cast("long").alias("at"),
                                                      F.lit(label).alias("label")))

    def of_words(words: Column) -> Column:
        return F.array_sort(F.concat(*[starts(words, p, label) for p, label in phrases.items()]))

    return F.get(F.transform(F.array(words_of(text)), of_words), F.lit(0))


def _any_word(words: list[str]) -> str:
    """Pattern for texts that hold one of the words, whatever stands around them."""
    return "(?i)" + "|".join(sorted(rf"\Q{w}\E" for w in words))


def template_matches(docs: DataFrame, templates: dict[str, str] = TEMPLATES,
                     least: float = 0.9) -> DataFrame:
    """``row_key, label, share``: each template found in a block of a row's text.

    ``share`` is the largest share of the template's distinct words in one
    line or run of words, at least ``least``.  ``row_key`` is the hash of ``doc_id`` and ``text``.
    ``templates`` is a short list held by the driver, like the word counts
    that order it; counts are taken over all texts.
    """
    spark = docs.sparkSession
    split = {t: set(filter(None, _split(t))) for t in templates}
    vocabulary = sorted(set().union(*split.values()))
    seen = F.array_distinct(F.filter(F.split(F.col("text"), GAP),
                                     lambda w: F.lower(w).isin(vocabulary)))
    often = dict(docs.select(F.explode(seen).alias("w")).groupBy(F.lower("w"))
                 .count().collect())  # at most one row per template word
    rank = {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (often.get(w, 0), w)))}
    rows, first = [], set()
    for text, label in templates.items():
        ranks = sorted(rank[w] for w in split[text])
        need = math.ceil(len(ranks) * least - 1e-9)
        rows += [(r, i, ranks, need, len(_split(text)), label) for i, r in enumerate(ranks[:len(ranks) - need + 1])]
        first |= set(ranks[:len(ranks) - need + 1])
    index = F.broadcast(spark.createDataFrame(
        rows, "rank int, i int, ranks array<int>, need int, length int, label string"))
    order = F.create_map(*[F.lit(x) for pair in rank.items() for x in pair])

    def ranks_in(text: Column) -> Column:
        return F.transform(words_of(text), lambda w: F.element_at(order, w))

    def shared(words: Column) -> Column:
        return F.size(F.array_intersect(words, F.col("ranks")))

    def in_runs(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - F.col("length") + 1, F.lit(1)))
        return F.array_max(F.transform(starts, lambda i: shared(F.slice(words, i, F.col("length")))))

    ranked = F.array_sort(F.array_distinct(F.array_compact(ranks_in(F.col("block")))))
    blocks = (docs.where(F.col("text").rlike(_any_word([w for w in rank if rank[w] in first])))
              .select(F.xxhash64("doc_id", "text").alias("row_key"),
                      F.explode(F.split("text", BLOCK_END)).alias("block"))
              .select("row_key", "block", ranked.alias("held")))
    meeting = blocks.select("row_key", "block", "held", F.posexplode("held").alias("j", "rank"))
    left_over = F.least(F.size("held") - F.col("j"), F.size("ranks") - F.col("i"))
    in_lines = F.array_max(F.transform(F.split("block", LINE_END), lambda line: shared(ranks_in(line))))
    together = F.when(F.col("block").rlike(LINE_END), F.greatest(
        in_lines, F.get(F.transform(F.array(ranks_in(F.col("block"))), in_runs), F.lit(0))
    )).otherwise(shared(F.col("held")))
    return (meeting.join(index, "rank")
            .where((F.size("held") >= F.col("need")) & (left_over + F.col("i") >= F.col("need")))
            .where(shared(F.col("held")) >= F.col("need"))
            .withColumn("shared", together).where("shared >= need")
            .groupBy("row_key", "label").agg(F.max(F.col("shared") / F.size("ranks")).alias("share")))


def _split(text: str) -> list[str]:
    """Words of a template."""
    return "".join(c.lower() if c.isascii() and c.isalnum() or c > "\x7f" else " "
                   for c in text).split()


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES,
                  templates: dict[str, str] = TEMPLATES, least: float = 0.9) -> DataFrame:
    """``doc_id, n_words, places, labels, score`` for each row of ``docs``.

    ``places`` lists ``at`` (word number from 0) and ``label`` of each phrase;
    ``labels`` holds theirs and those of matching templates, sorted.  ``score`` is
    1 with any phrase, else the best template's share, else 0.  Null texts are
    empty; repeated rows are each reported.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    matches = (template_matches(texts, templates, least).groupBy("row_key")
               .agg(F.collect_set("label").alias("templates"), F.max("share").alias("share")))
    last = [p.split()[-1] for p in phrases]
    none = F.array().cast("array<struct<at:bigint,label:string>>")
    scanned = texts.select(
        "doc_id", F.xxhash64("doc_id", "text").alias("row_key"),
        F.regexp_count("text", F.lit(WORD)).cast("long").alias("n_words"),
        F.when(F.col("text").rlike(_any_word(last)), _phrase_places(F.col("text"), phrases))
        .otherwise(none).alias("places"))
    own = F.transform("places", lambda p: p["label"])
    added = F.coalesce("templates", F.array().cast("array<string>"))
    return scanned.join(matches, "row_key", "left").select(
        "doc_id", "n_words", "places", F.array_sort(F.array_union(own, added)).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
