"""Language identification by multilingual mixture inference.

Each language is a distribution over hashed character trigrams, learned from
labelled texts.  A text is explained as a mixture of languages: expectation
maximisation estimates the proportions, and a language joins the mixture only
while it raises the log-likelihood by more than a penalty.  The likelihood is
concave in the proportions, so its slope towards an absent language bounds
what that language could add; most texts are settled by that bound alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerlens.llm.batches import send_texts_in_small_batches

#: Trigrams are hashed to this many buckets.
BUCKETS = 1 << 15
#: Labelled texts per language that a model is fitted on, about.
FIT_TEXTS = 5_000
#: A text without any letter has no language.
NONE = "und"

#: A-Z become lower-case; other ASCII that isn't a letter becomes a blank.
FOLD = np.array([b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32
                 for b in range(256)], np.uint32)


def trigrams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's trigrams and how often each occurs; runs of blanks count once."""
    folded = FOLD[np.frombuffer(b" " + text + b" ", np.uint8)]
    folded = folded[np.r_[True, (folded[1:] != 32) | (folded[:-1] != 32)]]
    codes = folded[:-2] << 16 | folded[1:-1] << 8 | folded[2:]
    buckets = (codes * np.uint32(2654435761)) >> np.uint32(17)
    if len(buckets) < BUCKETS // 4:
        return buckets, np.ones(len(buckets))
    counts = np.bincount(buckets, minlength=BUCKETS)
    used = np.flatnonzero(counts)
    return used, counts[used].astype(float)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, bucket, n`` summed over a task."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"], strict=True):
            sums = totals.setdefault(lang.as_py(), np.zeros(BUCKETS, np.int64))
            buckets, n = trigrams(text.as_py())
            np.add.at(sums, buckets, n.astype(np.int64))
    for lang, sums in totals.items():
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(used), pa.string()), pa.array(used.astype(np.int32)),
             pa.array(sums[used])], names=["lang", "bucket", "n"])


class LanguageModel:
    """Trigram distributions of some languages, and the mixture inference over them."""

    def __init__(self, languages: list[str], shares: np.ndarray, penalty: float = 0.5):
        self.languages, self.shares, self.penalty = languages, shares, penalty

    def proportions(self, text: bytes) -> dict[str, float]:
        """Estimated share of each language found in a text."""
        buckets, n = trigrams(text)
        shares, total = self.shares[:, buckets], n.sum()
        if not total or not self.languages:
            return {}
        chosen = [int(np.argmax(np.log(shares) @ n))]
        weights, mixed = np.ones(1), shares[chosen[0]]
        # in log-likelihood: a new proportion must pay for itself, as in the BIC
        price = self.penalty * math.log(total + 1) + 2
        while len(chosen) < len(self.languages):
            slopes = shares @ (n / mixed) - total
            slopes[chosen] = -1
            new = int(np.argmax(slopes))
            if slopes[new] <= price:
                break
            own = shares[[*chosen, new]]
            trial = np.append(weights * 0.9, 0.1)
            for _ in range(60):
                before = trial
                trial = trial * (own @ (n / (trial @ own))) / total
                if np.abs(trial - before).max() < 1e-3:
                    break
            if n @ np.log(trial @ own) - n @ np.log(mixed) <= price:
                break
            chosen, weights, mixed = [*chosen, new], trial, trial @ own
        return {self.languages[i]: float(w) for i, w in zip(chosen, weights, strict=True)}


def fit_languages(labelled: DataFrame, fit_texts: int = FIT_TEXTS) -> LanguageModel:
    """Learn every non-null ``lang`` of ``labelled`` (``text``, ``lang``).

    Per language, about ``fit_texts`` different texts chosen by their hash are
    used, all if there are fewer, and at least one.  Copies count once.  What reaches the driver is one count per
    language and trigram bucket.
    """
    send_texts_in_small_batches(labelled.sparkSession)
    known = labelled.select("lang", "text").where("lang is not null and text is not null")
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    sizes = (known.select("lang", F.xxhash64("text").alias("hash"), draw.alias("draw")).distinct()
             .groupBy("lang").agg(F.count("*").alias("n"), F.min("draw").alias("least")))
    chosen = (known.join(F.broadcast(sizes), "lang")  # one row per language
              .where((draw < (fit_texts << 30) / F.col("n")) | (draw == F.col("least")))
              .select("lang", "text").distinct())
    counts = (chosen.select("lang", F.col("text").cast("binary").alias("text"))
              .mapInArrow(_count_trigrams, "lang string, bucket int, n bigint")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(set(counts["lang"].to_pylist()))
    sums = np.full((len(languages), BUCKETS), 0.1)
    if languages:
        rows = np.searchsorted(languages, counts["lang"].to_pylist())
        sums[rows, counts["bucket"].to_numpy()] += counts["n"].to_numpy()
    return LanguageModel(languages, sums / sums.sum(axis=1, keepdims=True))


def has_letter(text: str) -> bool:
    """Whether any character of a text is a letter, of whatever script."""
    return any(map(str.isalpha, text))


def identify(docs: DataFrame, text: Column, model: LanguageModel) -> Column:
    """``lang_pred``, its share of the text as ``score``, and ``proportions`` of all languages.

    The prediction is the largest language of the mixture, ties going to the
    one found first.  Null texts, texts without a letter and models without
    languages give ``und`` with score 0.  Texts are read whole.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("struct<lang_pred:string,score:double,proportions:map<string,double>>")
    def found(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            content = value.as_py() or ""
            shares = (shared.value.proportions(content.encode())
                      if has_letter(content) else {})
            best = max(shares, key=shares.get, default=NONE)
            rows.append({"lang_pred": best, "score": min(1.0, shares.get(best, 0.0)),
                         "proportions": list(shares.items())})
        return pa.array(rows, pa.struct([("lang_pred", pa.string()), ("score", pa.float64()),
                                         ("proportions", pa.map_(pa.string(), pa.float64()))]))
    return found(text)


def keep_identified(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``text`` is in some language, with that language as ``lang``.

    The others are dropped.  Where no row of ``labelled`` has a language, none
    can be told from another, and every text with a letter stays as it is.
    """
    model = fit_languages(labelled)
    if model.languages:
        told = docs.withColumn("_found", identify(docs, F.col("text"), model)["lang_pred"])
        named = F.col("_found").alias("lang")
        return (told.where(F.col("_found") != NONE)
                .select(*[named if c == "lang" else F.col(f"`{c}`") for c in docs.columns]))

    @arrow_udf("boolean")
    def lettered(texts: pa.Array) -> pa.Array:
        return pa.array([has_letter(t.as_py() or "") for t in texts], pa.bool_())
    return docs.where(lettered(F.col("text")))
