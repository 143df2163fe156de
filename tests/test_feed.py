"""Feed parsing, quarantine, delivery changes and ingestion against a plain-Python reading.

The deliveries below are made up for the test.  They hold the awkward cases of
real match files: quoted commas, doubled quotes, a byte-order mark, ``NA``,
``2.0`` goals, short and all-empty lines, a changed layout, a repeated fixture
and a file whose header lacks a required field.
"""

import csv
import datetime as dt
import re

import pytest

from pyspark.sql import functions as F

from pitchside.functions.csv import split_fields
from pitchside.sources import feed, store

LINES_SCHEMA = "delivery_id bigint, feed_path string, received_at timestamp, line_no int, line string"

T0 = dt.datetime(2000, 1, 1, 12, 0)

DELIVERIES = [
    (1, "archive/9900/E0.csv", T0, [
        "﻿Div,Date,HomeTeam,AwayTeam,FTHG,FTAG,FTR,Referee",
        'E0,14/08/99,Arsenal,Leicester,2,1,H,"Smith, J"',
        "E0,14/08/99,Chelsea,Sunderland,4.0,0,H,NA",
        ",,,,,,,",
        "E0,31/02/99,Leeds,Derby,1,1,A,X",
        'E0,15/08/99,"Man ""U""",Everton,x,1,D,',
        "E0,16/08/99,Spurs",
        "E0, 7-8-1999 , Wimbledon ,Watford,0,0,D,Y",
    ]),
    (2, "archive/9900/E0.csv", T0 + dt.timedelta(days=7), [
        "Date,HomeTeam,AwayTeam,FTHG,FTAG,FTR",
        "14/08/1999,Arsenal,Leicester,2,2,D",
        "21/08/99,Derby,Leeds,0,0,D",
        '15/08/99,"Man ""U""",Everton,,1,D',
        "21/08/99,Derby,Leeds,3,0,H",
        "7/8/99,Wimbledon,Watford,0,0,D",
        "09/09/99,,Watford,1,0,H",
    ]),
    (3, "archive/0001/D1.csv", T0, [
        "Date,HomeTeam,AwayTeam,FTHG,FTAG",
        "12/08/00,Bayern,Hertha,4,1",
    ]),
    (4, "archive/0001/E1.csv", T0 + dt.timedelta(days=1), [
        "Div,Date,HomeTeam,AwayTeam,FTHG,FTAG,FTR",
        "E1,12/08/00,Bolton,Burnley,1,1,D",
        "E1,12/08/00,Bolton,Burnley,1,1,D",
    ]),
    # Same arrival time as delivery 4: the greater delivery id is the later one.
    (5, "archive/0001/E1.csv", T0 + dt.timedelta(days=1), [
        "Div,Date,HomeTeam,AwayTeam,FTHG,FTAG,FTR",
        "E1,12/08/00,Bolton,Burnley,1,2,A",
    ]),
]

REQUIRED = ("Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "FTR")


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(d, path, at, i, text) for d, path, at, texts in DELIVERIES for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, LINES_SCHEMA).repartition(3)


def _clean(text):
    if text is None:
        return None
    v = text.strip()
    return None if v in ("", "NA") else v


def _goals(text):
    return int(text.split(".")[0]) if text is not None and re.fullmatch(r"[0-9]+(\.0*)?", text) else None


def _date(text):
    if text is None:
        return None
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4})", text.strip().replace("-", "/"))
    if not m:
        return None
    day, month, year = int(m.group(1)), int(m.group(2)), m.group(3)
    y = int(year) if len(year) == 4 else (1900 + int(year) if int(year) >= 69 else 2000 + int(year))
    try:
        return dt.date(y, month, day)
    except ValueError:
        return None


def _records():
    """Plain-Python binding of every data line by its delivery's header."""
    out = []
    for d, path, at, texts in DELIVERIES:
        names = [n.strip() for n in next(csv.reader([texts[0].lstrip("﻿")]))]
        league, code = path.split("/")[2][:-4], path.split("/")[1]
        for i, text in enumerate(texts[1:], start=1):
            fields = next(csv.reader([text])) if text else [""]

            def get(name):
                if name not in names:
                    return None
                j = names.index(name)
                return _clean(fields[j]) if j < len(fields) else None

            out.append({
                "delivery_id": d, "feed_path": path, "received_at": at, "line_no": i, "line": text,
                "league": league, "season_code": code, "date_text": get("Date"),
                "home_team": get("HomeTeam"), "away_team": get("AwayTeam"),
                "home_goals": _goals(get("FTHG")), "away_goals": _goals(get("FTAG")), "result": get("FTR"),
                "complete": all(n in names for n in REQUIRED),
            })
    return out


def _latest_ids():
    best = {}
    for d, path, at, _ in DELIVERIES:
        if path not in best or (at, d) > best[path]:
            best[path] = (at, d)
    return {d for _, d in best.values()}


VALUES = ("date_text", "home_team", "away_team", "home_goals", "away_goals", "result")


def _current():
    latest = _latest_ids()
    return [r for r in _records() if r["delivery_id"] in latest and any(r[c] is not None for c in VALUES)]


def test_scan_binds_fields_by_each_header(lines):
    cols = ["delivery_id", "line_no", "league", "season_code", *VALUES]
    got = sorted(tuple(r[c] for c in cols) for r in feed.match_csv_scan(lines).select(*cols).collect())
    want = sorted(tuple(r[c] for c in cols) for r in _records())
    assert got == want


def test_dates_are_read_day_first(lines):
    got = {(r.delivery_id, r.line_no): r.match_date for r in feed.normalize_dates(feed.match_csv_scan(lines)).collect()}
    want = {(r["delivery_id"], r["line_no"]): _date(r["date_text"]) for r in _records()}
    assert got == want
    assert want[(1, 7)] == dt.date(1999, 8, 7) and want[(1, 4)] is None


def test_archive_rows_and_ids(lines):
    got = feed.typed_archive(lines).collect()
    want = _current()
    season = {"9900": "1999/00", "0001": "2000/01"}

    def key(league, seas, date, home, away, hg, ag, res):
        return (league, seas, date, home, away, hg, ag, res)

    assert sorted(map(repr, (key(r.league, r.season, r.match_date, r.home_team, r.away_team,
                                 r.home_goals, r.away_goals, r.result) for r in got))) == sorted(
        map(repr, (key(r["league"], season[r["season_code"]], _date(r["date_text"]), r["home_team"],
                       r["away_team"], r["home_goals"], r["away_goals"], r["result"]) for r in want)))
    ids = {}
    for r in got:
        ids.setdefault(r.match_id, set()).add((r.league, r.season, r.home_team, r.away_team, r.match_date, r.result))
    assert all(len(v) == 1 for v in ids.values())


def test_quarantine_reasons(lines):
    got = sorted((r.delivery_id, r.line_no, r.reason) for r in feed.quarantine_feed_rows(lines).collect())
    want = []
    for r in _current():
        res = r["result"].strip() if r["result"] is not None else None
        hg, ag = r["home_goals"], r["away_goals"]
        checks = {
            "bad_date": _date(r["date_text"]) is None,
            "missing_team": r["home_team"] is None or r["away_team"] is None,
            "bad_goals": hg is None or ag is None,
            "bad_result": res not in ("H", "D", "A"),
            "score_mismatch": res in ("H", "D", "A") and hg is not None and ag is not None
            and res != ("H" if hg > ag else "A" if ag > hg else "D"),
        }
        want += [(r["delivery_id"], r["line_no"], k) for k, failed in checks.items() if failed]
    assert got == sorted(want)


def test_delivery_changes(lines):
    got = {r.delivery_id: (r.records, r.inserted, r.updated, r.deleted) for r in feed.delivery_changes(lines.where("line_no = 0"), feed.dated_records(lines)).collect()}
    fixtures = {}
    for r in _records():
        if r["home_team"] is None or r["away_team"] is None:
            continue
        value = (_date(r["date_text"]), r["home_goals"], r["away_goals"], r["result"])
        fixtures.setdefault(r["delivery_id"], {})[(r["home_team"], r["away_team"])] = value
    order = sorted(DELIVERIES, key=lambda d: (d[1], d[2], d[0]))
    want, previous = {}, {}
    for d, path, _, _ in order:
        cur, prev = fixtures.get(d, {}), previous.get(path, {})
        want[d] = (
            len(cur),
            sum(k not in prev for k in cur),
            sum(k in prev and prev[k] != cur[k] for k in cur),
            sum(k not in cur for k in prev),
        )
        previous[path] = cur
    assert got == want
    assert want[2] == (4, 1, 1, 2)


def test_ingest_writes_complete_files_and_reruns_the_same(spark, lines, tmp_path):
    roots = [str(tmp_path / n) for n in ("archive", "quarantine", "failed")]
    first = feed.ingest_match_feed(lines, *roots)
    expected = feed.typed_archive(lines.where("delivery_id != 3"))
    assert first.exceptAll(expected.select(*first.columns)).count() == 0
    assert expected.select(*first.columns).exceptAll(first).count() == 0
    failed = store.read_current(spark, roots[2], feed.incomplete_files(lines).schema)
    assert [r.delivery_id for r in failed.collect()] == [3]
    second = feed.ingest_match_feed(lines, *roots)
    assert second.exceptAll(first).count() == 0 and first.exceptAll(second).count() == 0
    assert len(store.completed_runs(spark, roots[0])) == 2


def test_an_empty_first_field_keeps_its_place(spark):
    # Made-up lines; one has a quoted field with a comma.
    text = [(1, ",OL1,Home,Away,H"), (2, ',"a, ""b""",,x'), (3, ",,"), (4, "one")]
    df = spark.createDataFrame(text, "id int, line string")
    got = {r.id: r.f for r in df.select("id", split_fields(F.col("line")).alias("f")).collect()}
    assert got == {1: ["", "OL1", "Home", "Away", "H"], 2: ["", '"a, ""b"""', "", "x"], 3: ["", "", ""], 4: ["one"]}


def test_delivery_lag_is_that_of_the_first_delivery(spark):
    # Made-up deliveries: the second corrects a result and adds a match; another path has no result.
    at = lambda day, hour: dt.datetime(2020, 1, day, hour, tzinfo=dt.timezone.utc)
    header = "Date,HomeTeam,AwayTeam,FTHG,FTAG,FTR"
    files = [(1, "archive/1920/E0.csv", at(3, 0), [header, "01/01/2020,A,B,1,0,H", "02/01/2020,A,B,1,0,H", "02/01/2020,C,D,,,"]),
             (2, "archive/1920/E0.csv", at(5, 12), [header, "01/01/2020,A,B,1,1,D", "02/01/2020,C,D,0,0,D"]),
             (3, "archive/1920/E1.csv", at(5, 12), [header])]
    rows = [(d, path, received, n, line) for d, path, received, lines in files for n, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, "delivery_id bigint, feed_path string, received_at timestamp, line_no int, line string")
    lags = {r["feed_path"]: tuple(r)[1:] for r in feed.feed_delivery_lag(lines).collect()}
    assert lags == {"archive/1920/E0.csv": (2, 54.0, 84.0), "archive/1920/E1.csv": (0, None, None)}


def test_parsing_code_is_short_enough_to_be_compiled(spark, data_dir, capsys):
    """The JVM only interprets methods of more than 8,000 bytes, which makes parsing slower."""
    lines = spark.read.parquet(f"{data_dir}/sf0.001/feed_lines.parquet")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # only a final plan shows its code
    try:
        feed.match_columns(feed.current_records(lines)).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
