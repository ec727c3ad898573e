"""Document fingerprints from spot signatures.

A spot signature is a common word followed by the next content words; other
common words in between are skipped.  Such chains occur all over running
prose and hardly in menus or boilerplate, and an edit changes only those near
it.  A document's fingerprint is the set of its signatures, and two documents
are as alike as the Jaccard similarity of their sets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Common function words of English, French, German and Spanish.
ANCHORS = (
    "a an and are as at be but by for from had has have he her his in is it not of on or she that "
    "the their they this to was were which with you "
    "au aux ce cette dans de des du elle en est et il la le les leur mais ne ou par pas pour que "
    "qui se son sur un une "
    "aber auch auf aus bei das dem den der die ein eine einer er es ich im ist mit nicht sich sie "
    "sind und von war wie zu zum zur "
    "al como con del el ella esta este ha las lo los no para pero por si su una y"
).split()


def signatures(text: Column, chain: int = 2, anchors: list[str] = ANCHORS) -> Column:
    """Sorted distinct 32-bit hashes of the text's spot signatures, never empty.

    A signature starts at a common word that a content word follows and takes
    ``chain`` content words.  A text without any has the hash of itself as its
    only signature; null counts as empty.
    """
    text = F.coalesce(text, F.lit(""))

    def spots(words: Column, contents: Column) -> Column:
        def spot(at: Column, i: Column) -> Column:
            previous = F.when(i > 0, F.get(contents, i - 1)).otherwise(-1)
            links = [F.get(words, F.get(contents, i + k)) for k in range(1, chain)]
            return F.when((at - previous > 1) & (i + chain <= F.size(contents)),
                          F.hash(F.get(words, at - 1), F.get(words, at), *links))
        return F.array_compact(F.transform(contents, spot))

    def of_words(words: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(words) - 1)
        contents = F.filter(places, lambda i: ~F.get(words, i).isin(anchors))
        return F.get(F.transform(F.array(contents), lambda c: spots(words, c)), F.lit(0))

    # A one-element transform computes its element once, however often it is used.
    words = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    found = F.get(F.transform(F.array(words), of_words), F.lit(0))
    return F.get(F.transform(F.array(F.array_sort(F.array_distinct(found))), lambda s: F.when(
        F.size(s) > 0, s).otherwise(F.array(F.hash(text)))), F.lit(0))


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets; 0 where the sizes alone keep it below ``least``."""
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return F.when(small < least * large, 0.0).otherwise(shared / (small + large - shared))


def fingerprint(signature_set: Column) -> Column:
    """A signature set as text: eight hex digits for each signature."""
    return F.array_join(F.transform(signature_set, lambda s: F.lpad(F.hex(
        s.cast("bigint").bitwiseAND(0xFFFFFFFF)), 8, "0")), "")


def similar_sets(sets: DataFrame, least: float = 0.8) -> DataFrame:
    """``a, b, likeness``: pairs of different signature sets alike by ``least`` or more.

    ``sets`` has one column ``sigs``; equal sets count as one, and ``a`` and ``b``
    are the sets' 64-bit hashes.  Sets are partitioned by length so that only
    neighbouring partitions can hold partners.  Within them, sets meet on
    their rarest signatures, and sizes prune pairs before they are compared.
    """
    distinct = sets.select("sigs").distinct().select(F.xxhash64("sigs").alias("id"), "sigs")
    rows = distinct.select("id", F.size("sigs").alias("n"), F.explode("sigs").alias("sig"))
    often = rows.groupBy("sig").agg(F.count("*").alias("often"))
    rarest = Window.partitionBy("id").orderBy("often", "sig")
    length_class = F.floor(F.log("n") / -math.log(least) + 1e-9) if least < 1 else F.col("n")
    prefix = (rows.join(often, "sig").withColumn("i", F.row_number().over(rarest))
              .where(F.col("i") <= F.col("n") - F.ceil(F.col("n") * least - 1e-9) + 1)
              .select("id", "n", "sig", length_class.cast("long").alias("class")))
    left = prefix.select(F.col("id").alias("a"), F.col("n").alias("n_a"), "sig", "class")
    right = prefix.select(F.col("id").alias("b"), F.col("n").alias("n_b"), "sig",
                          F.explode(F.array(F.col("class"), F.col("class") - 1)).alias("class"))
    sized = ((F.col("n_a") < F.col("n_b")) | ((F.col("n_a") == F.col("n_b")) & (F.col("a") < F.col("b")))
             ) & (F.col("n_a") >= F.col("n_b") * least - 1e-9)
    pairs = left.join(right, ["sig", "class"]).where(sized).select("a", "b").distinct()
    return (pairs.join(distinct.toDF("a", "sigs_a"), "a").join(distinct.toDF("b", "sigs_b"), "b")
            .select("a", "b", likeness(F.col("sigs_a"), F.col("sigs_b"), least).alias("likeness"))
            .where(F.col("likeness") >= least))
