"""Every corpus operator on small made-up rows, odd ones included, against plain Python."""

import collections
import math
import random
import re
import textwrap
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pitchside.llm import (decontamination, language_model, licences, mixture, near_duplicates, personal_data, quality_classifier,
                           quality_rules, repeated_passages, token_files)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id int, node string, size double, `group` int, band int, train boolean"


def _prose(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice("alder birch cedar dogwood elm fir ginkgo hazel ivy juniper".split()) + str(draw.randrange(60)) for _ in range(n))


def _rows():
    # Made-up texts: null and empty ones, white space only, a copy, a near copy, a repeated row, a null id, and a long text.
    base = _prose(1, 120)
    texts = [base, base, base.replace(base.split()[50], "oak"), None, "", " \n\t ", "one", "one", _prose(2, 300) + "\n" + "long " * 20_000, base + " " + _prose(3, 100), "é " * 30 + " x"]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 3}" if i % 4 else None) for i, t in enumerate(texts)]
    rows += [rows[0], (None, "a row without an id", None, None), (None, None, None, None)]
    return [(*r, None, 7, "x", 0.5, 1, 2, None if r[0] is None else r[0] % 2 == 0) for r in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3).cache()


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _labels(spark, rows=((0, 1), (1, 1), (9, 0), (None, 1), (2, None))):
    return spark.createDataFrame(list(rows), "doc_id long, quality int")


def _operators(spark):
    spec = token_files.tokenizer_spec()
    benchmark = spark.createDataFrame([(1, "cedar elm fir ivy oak hazel"), (2, None), (3, "")], "item_id int, text string")
    return {
        "score_texts": language_model.score_texts,
        "token_ids": lambda d: token_files.read_token_ids(token_files.write_token_ids(d, spec), spec),
        "repeated_passages": repeated_passages.find_repeated_passages,
        "near_duplicates": near_duplicates.group_near_duplicates,
        "benchmark_items": lambda d: decontamination.find_benchmark_items(d, benchmark),
        "licences": licences.find_licences,
        "mixture": mixture.mix_sources,
        "personal_data": personal_data.find_personal_data,
        "quality_scores": lambda d: quality_classifier.score_quality(d, _labels(spark)),
        "quality_rules": quality_rules.judge_documents,
    }


ONE_ROW_EACH = {"score_texts", "token_ids", "near_duplicates", "personal_data", "quality_scores", "quality_rules"}


@pytest.mark.parametrize("name", ["score_texts", "token_ids", "repeated_passages", "near_duplicates", "benchmark_items", "licences", "mixture",
                                  "personal_data", "quality_scores", "quality_rules"])
def test_odd_rows_and_empty_tables(spark, docs, name):
    operator = _operators(spark)[name]
    assert operator(docs.limit(0)).count() == 0
    n = len(operator(docs).collect())
    assert n == len(_rows()) if name in ONE_ROW_EACH else n <= len(_rows())


def test_language_model_counts_and_sums_to_one(spark):
    train = ["a b a", "a b c", "", "B c"]
    vocabulary = ["a", "b", "c", "unseen"]
    rows = [(i, t, True) for i, t in enumerate(train)] + [(10 + i, w, False) for i, w in enumerate([*vocabulary, None])]
    got = {r.doc_id: r for r in language_model.score_texts(spark.createDataFrame(rows, "doc_id int, text string, train boolean")).collect()}
    seen = collections.Counter(w for t in train for w in [*t.lower().split(), None])
    size, types = sum(seen.values()), len(seen)
    for i, text, _ in rows:
        tokens = [*(text or "").lower().split(), None]
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(tokens), sum(t in seen for t in tokens), size)
        assert math.isclose(got[i].base_score, sum(math.log10((seen[t] + 1) / (size + types + 1)) for t in tokens))
    # Chances of all first words, the end included, add up to one; a second end follows each word in these texts.
    weights = language_model.mixture_weights(np.array([65536 * 2 + 256 + 1]), np.array([5.0]), size, types)
    assert np.allclose(weights.sum(0), 1) and (weights[:, 1:] > 0).all()


def test_language_model_beats_word_frequencies_on_unseen_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").withColumn("train", F.col("doc_id") % 5 != 0)
    total = language_model.score_texts(docs).where("not train").agg(F.sum("score"), F.sum("base_score")).first()
    assert total[0] > total[1]


@pytest.mark.parametrize("n, block", [(0, 8), (1, 8), (8, 8), (9, 8), (5000, 700)])
def test_range_coder_round_trip(n, block):
    draw = np.random.default_rng(n)
    ids = np.minimum(draw.zipf(1.3, n), 999)
    data = token_files.encode(ids, 1000, block)
    assert (token_files.decode(data, 1000) == ids).all()
    if n == 5000:
        assert len(data) < 2 * n
        damaged = bytearray(data)
        damaged[40] ^= 1
        with pytest.raises(ValueError):
            token_files.decode(bytes(damaged), 1000)


def test_token_ids_equal_the_tokenizer(spark, docs):
    from tokenizers import Tokenizer

    spec = token_files.tokenizer_spec()
    plain = Tokenizer.from_str(spec)
    rows = sorted(((r[0], r[1]) for r in _rows() if r[0]), key=lambda r: r[0])
    rows += [(100, "a  b \n c\n\n d <|endoftext|> e"), (101, " x "), (102, "foo \0"), (103, "\0bar \0bar"), (104, "\0")]
    read = token_files.read_token_ids(token_files.write_token_ids(spark.createDataFrame(rows, "doc_id int, text string"), spec), spec)
    got, start = {r.id: r for r in read.collect()}, 0
    for i, text in rows:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        assert got[i].start == start and got[i].ids == np.array(ids, "<u4").tobytes()
        start += len(ids)


def test_new_words_are_tokenized_together():
    """A call of the tokenizer for each new word costs more than the word."""
    encoder, asked = token_files.Encoder(token_files.tokenizer_spec()), []
    plain = encoder.tokenizer
    encoder.tokenizer = SimpleNamespace(encode_batch_fast=lambda texts, **options: asked.extend(texts) or plain.encode_batch_fast(texts, **options))
    texts = ["one two, three <|endoftext|> four", "", "x  y\n", "\0 \0é \u0120 it's", "five one two, six", "six"]
    ids, counts = encoder(texts)
    wanted = [x.ids for x in plain.encode_batch_fast(texts, add_special_tokens=False)]
    assert ids.tolist() == sum(wanted, []) and counts.tolist() == [*map(len, wanted)]
    assert len(asked) < len(encoder.pieces)


def test_repeated_passages_equal_all_windows(spark):
    shared, own = _prose(5, 90), [_prose(10 + i, 60 + 7 * i) for i in range(8)]
    texts = [f"{t} {shared}" if i % 2 else f"{' '.join(shared.split()[i:i + 46 + i])} {t}" for i, t in enumerate(own)] + ["same " * 200]
    windows, wanted = collections.defaultdict(set), set()
    for i, t in enumerate(texts):
        w = t.split()
        for k in range(len(w) - 49):
            windows[tuple(w[k:k + 50])].add(i)
    for i, t in enumerate(texts):
        w = t.split()
        inside = sorted({j for k in range(len(w) - 49) if len(windows[tuple(w[k:k + 50])]) > 1 for j in range(k, k + 50)})
        for j in inside:
            if j - 1 not in inside:
                end = j
                while end in inside:
                    end += 1
                wanted.add((i, j, end))
    found = repeated_passages.find_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(4))
    assert {(r.doc_id, r.start_word, r.end_word) for r in found.collect()} == wanted and wanted


def _similarity(a, b):
    bags = [collections.Counter(tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))) for w in (_words(a), _words(b))]
    return sum((bags[0] & bags[1]).values()) / sum((bags[0] | bags[1]).values())


def test_near_duplicates_equal_all_pairs(spark):
    draw = random.Random(4)
    texts = []
    for seed in range(6):
        base = _prose(20 + seed, 150).split()
        for _ in range(8):
            words = list(base)
            for _ in range(draw.randrange(0, 7)):
                words[draw.randrange(len(words))] = "edit" + str(draw.randrange(10**6))
            texts.append(" ".join(words))
    left, right = zip(*[(a, b) for a in texts[:12] for b in texts[:12]])
    assert np.allclose(near_duplicates.similarities(pa.array(left), pa.array(right)), [_similarity(a, b) for a, b in zip(left, right)])
    group = list(range(len(texts)))
    for i, a in enumerate(texts):
        for j in range(i):
            if group[i] != group[j] and _similarity(a, texts[j]) >= 0.8:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    assert {r.doc_id: r.group for r in found.collect()} == dict(enumerate(group))


def test_benchmark_items_are_found_and_others_left(spark):
    items = [_prose(40 + i, n) for i, n in enumerate((6, 20, 45))]
    edited = items[2].split()
    edited[44] = "changed"
    texts = [f"{_prose(50, 30)} {items[0]} {_prose(51, 10)}", items[1].upper(), " ".join(edited), _prose(52, 500), " ".join(items[2].split()[:20])]
    found = decontamination.find_benchmark_items(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"),
                                                 spark.createDataFrame(list(enumerate(items)), "item_id int, text string"))
    assert {(r.doc_id, r.item_id, r.start_word) for r in found.collect()} == {(0, 0, 30), (1, 1, 0), (2, 2, 0)}


def test_licences_are_told_apart(spark):
    notices = {"apache": "Licensed under the Apache License, Version 2.0", "mit": "This code is released under the MIT license.",
               "gpl": "This work is licensed under the GNU General Public License, version 2."}
    texts = [*(_prose(60, 20) + "\n" + n for n in notices.values()), "He renewed his driving license under a general rule.", _prose(61, 50)]
    found = licences.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    assert {(r.doc_id, r.family, r.line_no) for r in found.collect()} == {(i, f, 1) for i, f in enumerate(notices)}


def test_licences_of_no_listed_family_are_unknown(spark):
    # Made-up notices, and sentences that only sound like one.
    notices = ["All rights reserved.", "Licensed under the Frobnitz Public License, Version 2.0.", "Released under the ISC license."]
    others = ["The clinic was licensed under the health act.", "Copyright 2020 Foo. All rights reserved. Released under the MIT License."]
    rows = list(enumerate(notices + others)) + [(9, "\n".join(["All rights reserved."] * 300))]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert {(r.doc_id, r.family) for r in found} == {(0, "unknown"), (1, "unknown"), (2, "unknown"), (4, "mit"), (9, "unknown")}
    assert len(found) == 304


def test_common_notices_are_found_and_mentions_are_not(spark):
    notices = {
        "MIT License": "mit", "SPDX-License-Identifier: Apache-2.0": "apache", "GNU GENERAL PUBLIC LICENSE": "gpl", "SPDX-License-Identifier: ISC": "unknown",
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY.': "unknown",
        "Neither the name of Foo nor the names of its contributors may be used to endorse or promote products derived from this software.": "bsd",
        "To the extent possible under law, Jane Roe has waived all copyright and related or neighboring rights to this work.": "creative_commons",
        "Text is available under the Creative Commons Attribution-ShareAlike License 4.0": "creative_commons",
    }
    # Made-up sentences that speak of the same things.
    mentions = ["In his lecture the professor praised the MIT License for being short.", "The name of the author may be used in products.",
                "The history of the GNU General Public License begins in 1989.", "We studied at MIT under a license from the city."]
    rows = list(enumerate([*notices, *mentions])) + [(99, _prose(80, 400))]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert {(r.doc_id, r.family) for r in found} == set(enumerate(notices.values())) and len(found) == len(notices)


@pytest.mark.parametrize("width", [30, 72, 80, 400])
def test_wrapped_licences_are_found_whole(spark, width):
    notices = {
        "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "mit": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software")',
        "unknown": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted",
    }
    texts = [_prose(70, 8) + "\n\n" + textwrap.fill(n, width, initial_indent="# ", subsequent_indent="# ") + "\n\n" + _prose(71, 8) for n in notices.values()]
    apart = ["Redistribution and use in source and binary forms,", "with or without modification, are permitted provided that the following"]
    rows = list(enumerate(texts)) + [(10 + i, t) for i, t in enumerate(apart)] + [(20, "\n\n".join(apart))]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id int, text string").coalesce(1)).collect()
    assert {(r.doc_id, r.family, r.line_no) for r in found} == {(i, f, 2) for i, f in enumerate(notices)} and len(found) == 3
    assert all(re.findall(r"\w+", r.line)[:12] == re.findall(r"\w+", notices[r.family])[:12] for r in found)


def test_mixture_meets_its_targets(spark):
    draw = random.Random(7)
    rows = [(i, "w " * draw.randrange(0, 40), draw.choice("aaaaaab") if i % 50 else None) for i in range(6000)]
    mixed = mixture.mix_sources(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()
    sizes = collections.Counter()
    for _, text, source in rows:
        sizes[source] += len(text.split())
    weights, budget = dict(zip(["a", "b", None], (5, 2, 1))), 1.5 * sum(sizes.values())
    targets, open_sources = {}, dict(weights)
    while open_sources:  # deal by weight; whoever exceeds twice its size stops there
        share = (budget - sum(targets.values())) / sum(open_sources.values())
        full = [s for s, w in open_sources.items() if share * w > 2 * sizes[s]]
        for s in full or list(open_sources):
            targets[s] = 2.0 * sizes[s] if full else share * open_sources[s]
            del open_sources[s]
    taken = collections.Counter()
    for r in mixed:
        taken[r.source] += r["copies"] * r["size"]
        assert math.isclose(r.target, targets[r.source]) and 0 <= r["copies"] <= 2
    assert all(abs(taken[s] - targets[s]) <= 20 for s in targets)


def test_personal_data_checks():
    text = "é a@b.example, ip 10.0.0.300 10.0.0.3; card 4111 1111 1111 1111 not 4111 1111 1111 1112, +1 (234) 555-0199"
    kinds = [(k, text[a:b]) for k, a, b in personal_data.find_spans(text)]
    assert kinds == [("email", "a@b.example"), ("ip", "10.0.0.3"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (234) 555-0199")]
    assert [k for k, *_ in personal_data.find_spans("IBAN GB82 WEST 1234 5698 7654 32")] == ["iban"]
    assert personal_data.find_spans("IBAN GB83 WEST 1234 5698 7654 32") == []
    assert [k for k, *_ in personal_data.find_spans("Phone: (030) 123 4567")] == ["local_phone"]
    assert personal_data.find_spans("serial (030) 123 4567") == []
    assert personal_data.find_spans("a" * 1_000_000 + "1" * 1_000_000) == []


@pytest.mark.parametrize("text, numbers", [
    # Published example numbers and made-up ones, not real accounts.
    ("IBAN DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX", ["DE89 3704 0044 0532 0130 00"]),
    ("GB82WEST12345698765432 EUR 500", ["GB82WEST12345698765432"]),
    ("REF NR12 3456 GB82 WEST 1234 5698 7654 32 DE89370400440532013000 X", ["GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"]),
    ("Konto NO93 8601 1117 947 NOK", ["NO93 8601 1117 947"]),
    ("IBAN ZZ33 1234 5678 9012 345 EUR", ["ZZ33 1234 5678 9012 345"]),
    ("IBAN DE88 3704 0044 0532 0130 00 BIC COBADEFFXXX", []),
    ("GB82WEST12345698765432EUR", []),
])
def test_account_numbers_end_before_the_next_word(text, numbers):
    assert [text[a:b] for kind, a, b in personal_data.find_spans(text) if kind == "iban"] == numbers


def test_quality_scores_on_held_out_labels(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = quality_classifier.score_quality(spark.read.parquet(f"{folder}/documents.parquet"), labels.where(~held_out))
    right = scored.join(labels.where(held_out), "doc_id").select(((F.col("score") >= 0.7) == (F.col("quality") == 1)).cast("int").alias("r"))
    assert right.agg(F.avg("r")).first()[0] > 0.9


def test_quality_rules_counts_and_verdicts(spark):
    draw = random.Random(3)
    rows = [(i, ". ".join(_prose(i * 7 + k, draw.randrange(8, 20)) for k in range(3)), "en", "s") for i in range(100, 400)]
    texts = ["a b c d e f a b c d e f\nx\n\nx\n", "# $x <y> " * 2 + _prose(5, 30), " ".join(w + "###$$$" for w in _prose(6, 80).split()), None]
    rows += [(i, t, "en", "s") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")).collect()}
    for i, text, *_ in rows:
        words = _words(text)
        windows = collections.Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        inside = {j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(k, k + 5)}
        lines = [x for x in (text or "").split("\n") if _words(x)]
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
        assert (got[i].n_symbols, got[i].n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)))
        assert got[i].base_failed == (len(words) < 10 or 100 * len(inside) > 20 * len(words))
    assert not got[0].kept and not got[2].kept and not got[3].kept
    assert sum(not got[i].kept for i in range(100, 400)) <= 3


def test_pipeline_on_the_odd_tables(spark, data_dir):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, f"{data_dir}/odd").cache()
        assert docs.columns == columns, name
        assert docs.count() > before / 3, name
    assert stage(spark, docs.limit(0), f"{data_dir}/odd").count() == 0


def test_pipeline_decides_by_row_where_ids_are_null_or_repeated(spark, tmp_path):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    item = _prose(90, 20)
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    good = [(i, _prose(100 + k, 60), "en", "s") for k, i in enumerate((1, 1, None, None))]
    stages = dict(corpus_pipeline.STAGES)
    kept = lambda name, rows: sorted(map(tuple, stages[name](spark, spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), str(tmp_path)).collect()), key=repr)
    wanted = sorted(good, key=repr)
    assert kept("quality rules", good + [(1, "too short", "en", "s"), (None, None, "en", "s")]) == wanted
    assert kept("near duplicates", good + [good[0], good[2], (7, good[0][1], "en", "s"), (8, good[1][1], None, "s")]) == wanted
    assert kept("benchmark decontamination", good + [(1, f"a {item} b", "en", "s"), (None, item, "en", "s")]) == wanted
    assert set(kept("source mixture", good)) == set(good)


def test_outlines_never_differ_by_more_than_the_texts():
    rng = random.Random(5)
    base = [f"w{rng.randrange(400)}" for _ in range(300)]
    texts = ["", "one", " ".join(base)]
    for edits in (1, 5, 20, 300):
        other = list(base)
        for at in rng.sample(range(300), edits):
            other[at] = f"new{rng.randrange(50)}"
        texts.append(" ".join(other))
    elements, docs, weights = near_duplicates.weighted_shingles(pa.array(texts))
    bits = near_duplicates.outlines(elements, docs, len(texts))
    own = [set(elements[docs == k].tolist()) for k in range(len(texts))]
    for a in range(len(texts)):
        for b in range(len(texts)):
            apart = sum(int(x).bit_count() for x in (bits[a] ^ bits[b]).view("uint64"))
            assert apart <= len(own[a] ^ own[b]) and (a != b or apart == 0)


def test_pipeline_keeps_columns_with_names_of_its_own(spark, tmp_path):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    names = ["copies", "group", "row_key", "_row_key", "times", "copy", "row", "kept"]
    rows = [(i, _prose(i, 80), "en", f"s{i % 2}", *range(len(names))) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, " + ", ".join(f"`{n}` int" for n in names))
    spark.createDataFrame([(1, "none of these words")], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, docs, str(tmp_path)).collect()
        assert got and {tuple(r) for r in got} <= set(rows), name
