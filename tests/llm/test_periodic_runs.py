"""Periodic runs against a comparison of every distance."""

import random

import pytest

from pitchside.llm.periodic_runs import find_periodic_runs


def every_run(words, least_words=6, least_periods=4):
    """All runs of a list of words, by trying each period at each place."""
    found = {}
    for period in range(1, len(words) // least_periods + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(least_words, least_periods * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def _texts():
    draw = random.Random(5)
    for _ in range(1500):
        words = []
        for _ in range(draw.randrange(1, 6)):
            words += [draw.choice("abcdefgh"[:draw.choice([1, 2, 3, 8])]) for _ in range(draw.randrange(1, 7))] * draw.randrange(1, 9)
        yield " ".join(words)


def _collapsed(words, runs):
    repeats = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in repeats)


@pytest.mark.parametrize("least_words, least_periods", [(6, 4), (2, 3), (12, 5)])
def test_runs_equal_those_found_by_trying_all(spark, least_words, least_periods):
    # Made-up texts of few words, and odd rows: null, empty, white space, a repeated row, a long text.
    rows = list(enumerate(_texts())) + [(-1, None), (-2, ""), (-3, " \n\t"), (-4, "é\x0bü " * 9), (-4, "é\x0bü " * 9), (None, "a " * 9), (-5, "x y " * 9000 + "end")]
    docs = spark.createDataFrame([(*r, 3, None) for r in rows], "doc_id long, text string, n_words int, runs string").repartition(3)
    got = find_periodic_runs(docs, least_words=least_words, least_periods=least_periods).collect()
    assert len(got) == len(rows)
    texts = dict(rows)
    for row in got:
        if row.doc_id == -5:
            assert [tuple(r) for r in row.runs] == [(0, 18000, 2)] and row.collapsed == "x y end"
            continue
        words = (texts[row.doc_id] or "").replace("\x0b", " ").split()
        want = every_run(words, least_words, least_periods)
        assert [tuple(r) for r in row.runs] == sorted(want, key=lambda r: (r[0], r[2]))
        assert (row.n_words, row.collapsed) == (len(words), _collapsed(words, want))


def test_no_rows(spark):
    assert find_periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
