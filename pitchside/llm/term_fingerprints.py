"""Fingerprints of texts from their moderately rare terms (I-Match).

Very common terms say little about a text, and very rare ones are often slips that a copy
corrects.  So only terms within a band of inverse document frequency count, and texts that
differ outside the band keep one fingerprint.  A single hash of these terms would change
with any of them.  The lexicon is therefore also thinned at random, many times and to
several densities, and each thinned lexicon gives a hash of its own.  Texts that share many
terms agree on many of these hashes.

Everything here is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.llm.words import SPACES

#: A term counts if the base-2 logarithm of (texts / texts with the term) lies within this band.
RAREST, MOST_COMMON = 10.0, 5.0
#: Random lexicons of each density; each density is a quarter of the one before.
DRAWS, DENSITIES = 21, 5
#: A text with fewer terms from the lexicon counts as a term itself, so that such texts are told apart.
LEAST_TERMS = 3

_DIGITS = 3  # hexadecimal digits of each hash
_NONE = "-" * _DIGITS
_SCALES = 3  # hashes of a term; each decides for a third of the draws whether they keep it


def _terms(text: Column) -> Column:
    """The distinct terms of a text (null: none), in lower case."""
    return F.array_distinct(F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SPACES), ""))


def term_lexicon(docs: DataFrame, text: str = "text", rarest: float = RAREST, most_common: float = MOST_COMMON) -> DataFrame:
    """The terms within the band, as a table of 64-bit ``term`` hashes.

    A term of the lexicon occurs in at least one of 2 ** ``rarest`` texts.  So the lexicon
    has at most 2 ** ``rarest`` times as many terms as a text has on average, however many
    texts there are, and can be broadcast.
    """
    texts = docs.select(F.count(F.lit(1)).alias("texts"))
    counted = docs.select(F.explode(_terms(F.col(text))).alias("word")).groupBy(F.xxhash64("word").alias("term")).agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log2(F.col("texts") / F.col("n"))
    return counted.join(F.broadcast(texts), F.lit(True)).where(rarity.between(most_common, rarest)).select("term")


def _hashes(scales: Column) -> Column:
    """Short hashes of the terms that the random lexicons keep: for each draw, the densest first.

    ``scales`` has the same terms under ``_SCALES`` hashes.  A lexicon keeps the terms that
    have zeros at its own place in one of these, and each density wants two zeros more.  So
    the sparser lexicons of a draw choose among what the densest keeps.
    """
    places = [1 << (draw // _SCALES * 8) for draw in range(DRAWS)]
    kept = lambda terms, zeros: F.filter(terms, lambda term: term.bitwiseAND(zeros) == 0)
    sizes = F.lit([4**density - 1 for density in range(1, DENSITIES + 1)])
    each = lambda place: lambda dense: F.transform(sizes, lambda size: F.xxhash64(kept(dense, place * size)))
    draws = F.transform(F.lit(places), lambda place, k: F.get(F.transform(F.array(kept(F.get(scales, k % _SCALES), place * 3)), each(place)), 0))
    nothing = F.xxhash64(F.array().cast("array<bigint>"))
    short = lambda value: F.when(value == nothing, _NONE).otherwise(F.right(F.lpad(F.hex(value), 16, "0"), F.lit(_DIGITS)))
    return F.transform(F.flatten(draws), short)


def fingerprint_texts(docs: DataFrame, lexicon: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every text.

    A fingerprint is the number of terms (eight hexadecimal digits), a hash of all of them
    (sixteen), and a short hash for each thinned lexicon.  Equal texts have equal fingerprints.  A null text
    is an empty one.  Rows that are equal in id and text give one row; a null id is an id
    like any other.  Other columns are ignored, and no rows give no rows.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    words = rows.select("id", F.xxhash64("text").alias("whole"), F.explode_outer(_terms(F.col("text"))).alias("word"))
    words = words.select("id", "whole", F.xxhash64("word").alias("term"))
    known = words.join(F.broadcast(lexicon.select("term", F.col("term").alias("known"))), "term", "left")
    found = known.groupBy("id", "whole").agg(F.sort_array(F.collect_set("known")).alias("terms"))
    few = F.size("terms") < LEAST_TERMS
    found = found.withColumn("terms", F.when(few, F.sort_array(F.array_append("terms", F.col("whole")))).otherwise(F.col("terms")))
    again = lambda terms: F.transform(terms, lambda term: F.xxhash64(term))
    scales = [F.col("terms")]
    while len(scales) < _SCALES:
        scales.append(again(scales[-1]))
    hashes = F.get(F.transform(F.array(F.array(*scales)), _hashes), 0)  # so that the scales are computed once a text
    own = F.lpad(F.hex(F.size("terms")), 8, "0"), F.lpad(F.hex(F.xxhash64("terms")), 16, "0")
    return found.select(F.col("id").alias(doc_id), F.concat(*own, F.array_join(hashes, "")).alias("fingerprint"))


def likeness(one: Column, other: Column) -> Column:
    """How much of their terms two fingerprints share, from 0 to 1 (equal ones: 1).

    It is the share of agreeing hashes among lexicons that hold a term of either text.
    Lexicons so dense that they hold several terms of the larger text differ with almost any
    change, so only the sparser ones count.
    """
    count = lambda x: F.conv(F.substring(x, 1, 8), 16, 10).cast("long")
    most = F.greatest(count(one), count(other))
    first = sum((most > 4**density).cast("int") for density in range(1, DENSITIES))
    tail = lambda x: F.substring(x, 25, DRAWS * DENSITIES * _DIGITS).cast("binary")

    def share(parts: Column) -> Column:
        def add(total: Column, k: Column) -> Column:  # hashes held by either text, plus 1000 for each that agrees
            at = k * _DIGITS + 1
            a, b = (F.substring(parts[name], at, F.lit(_DIGITS)) for name in ("one", "other"))
            none = F.lit(_NONE).cast("binary")
            return total + F.when(k % DENSITIES < parts["first"], 0).when(a != b, 1).when(a == none, 0).otherwise(1001)

        total = F.aggregate(F.sequence(F.lit(0), F.lit(DRAWS * DENSITIES - 1)), F.lit(0), add)
        return F.coalesce(F.try_divide(F.floor(total / 1000), total % 1000), F.lit(0.0))

    parts = F.struct(tail(one).alias("one"), tail(other).alias("other"), first.alias("first"))
    return F.when(one == other, 1.0).otherwise(F.get(F.transform(F.array(parts), share), 0))
