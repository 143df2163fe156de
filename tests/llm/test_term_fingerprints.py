"""Fingerprints of made-up texts."""

import pytest
from pyspark.sql import functions as F

from pitchside.llm.term_fingerprints import fingerprint_texts, likeness, term_lexicon

SCHEMA = "doc_id long, text string, term long, fingerprint string"


def _text(k, n=60):
    return " ".join(f"w{(k * 37 + i * i) % 400}" for i in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, _text(i)) for i in range(300)]
    # A copy, a text in other case and order, one with a new rare word, and odd rows.
    rows += [(300, _text(5)), (301, " ".join(reversed(_text(5).upper().split()))), (302, _text(5) + " unheard"),
             (303, None), (304, ""), (305, "lonely"), (306, "alone"), (307, "lonely"), (None, _text(5)), (300, _text(5))]
    return spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(4).cache()


def test_lexicon_is_the_band_of_document_frequencies(spark, docs):
    rows = docs.collect()
    counts = {}
    for r in rows:
        for word in set((r.text or "").lower().split()):
            counts[word] = counts.get(word, 0) + 1
    want = {w for w, n in counts.items() if 2**3 <= len(rows) / n <= 2**5}
    words = spark.createDataFrame([(w,) for w in want], "word string").select(F.xxhash64("word").alias("term"))
    got = term_lexicon(docs, rarest=5, most_common=3)
    assert {r.term for r in got.collect()} == {r.term for r in words.collect()} and want


def test_fingerprints_follow_the_terms(docs):
    got = {r.doc_id: r.fingerprint for r in fingerprint_texts(docs, term_lexicon(docs, rarest=8, most_common=1)).collect()}
    assert len(got) == 309  # rows equal in id and text are one
    assert got[5] == got[300] == got[301] == got[302] == got[None]
    assert got[303] == got[304] and got[305] == got[307] != got[306] and got[5] != got[6]
    assert fingerprint_texts(docs.limit(0), term_lexicon(docs.limit(0))).count() == 0


def test_likeness_grows_with_shared_terms(spark):
    words = [f"w{i}" for i in range(4000)]
    texts = [(0, " ".join(words[:1000])), (1, " ".join(words[50:1050])), (2, " ".join(words[500:1500])), (3, " ".join(words[2000:3000]))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    lexicon = spark.createDataFrame([(w,) for w in words], "word string").select(F.xxhash64("word").alias("term"))
    prints = fingerprint_texts(docs, lexicon).cache()
    first = prints.where("doc_id = 0").select(F.col("fingerprint").alias("first"))
    near = [r.near for r in prints.join(first).orderBy("doc_id").select(likeness(F.col("first"), F.col("fingerprint")).alias("near")).collect()]
    assert near[0] == 1 and near[0] > near[1] > near[2] > near[3] and near[1] > 0.6 and near[3] < 0.1
