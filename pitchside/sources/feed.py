"""Raw match-file deliveries: parsing, the typed archive, quarantine and change reports.

``feed_lines`` holds one row per text line of a delivered file.  Each delivery
carries its own header (line 0), and layouts differ by file, so every data line is
bound to its delivery's header by name.  Each data line is split into its fields
once, before the join; each header row yields the position of every required
field once per delivery; the two meet on ``delivery_id`` (one header row per
delivery; adaptive skew handling splits a very large delivery across tasks).
Splitting before the join keeps filters on the bound values, which Catalyst
pushes into the join condition, from re-running the split per field.

Of the deliveries of one path, the latest (greatest ``received_at``, then greatest
``delivery_id``) replaces all earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions import codes
from pitchside.functions.csv import BYTE_ORDER_MARK, field_at, header_names, split_fields, whole_number
from pitchside.functions.dates import day_first_date, season_label_from_code
from pitchside.sources import store

# Header names the standings jobs read.  Every other column is ignored.
REQUIRED_FIELDS = ("Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "FTR")

_PATH = r"^archive/([^/]+)/([^/]+)\.csv$"

SCAN_COLUMNS = [
    "delivery_id", "feed_path", "line_no", "league", "season_code", "date_text",
    "home_team", "away_team", "home_goals", "away_goals", "result",
]

ARCHIVE_COLUMNS = [
    "league", "season", "match_id", "match_date", "home_team", "away_team",
    "home_goals", "away_goals", "result",
]

_VALUES = ["date_text", "home_team", "away_team", "home_goals", "away_goals", "result"]


def headers(lines: DataFrame) -> DataFrame:
    """One row per delivery: its path, arrival time and header names."""
    return lines.where(F.col("line_no") == 0).select(
        "delivery_id",
        F.col("feed_path").alias("_path"),
        F.col("received_at").alias("_received"),
        header_names(F.col("line")).alias("names"),
    )


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """``delivery_id`` of the latest delivery of each path."""
    hdr = lines.where(F.col("line_no") == 0)
    latest = hdr.groupBy("feed_path").agg(F.max(F.struct("received_at", "delivery_id")).alias("_l"))
    return latest.select(F.col("_l.delivery_id").alias("delivery_id"))


def has_required_fields(names: Column) -> Column:
    cond = F.lit(True)
    for name in REQUIRED_FIELDS:
        cond = cond & F.array_contains(names, name)
    return cond


def _position(name: str) -> str:
    return f"_at_{name}"


def match_csv_scan(lines: DataFrame) -> DataFrame:
    """Every data line of every delivery, bound by its own header into text-level fields."""
    data = lines.where(F.col("line_no") >= 1).select(
        "delivery_id", "feed_path", "received_at", "line_no", "line", split_fields(F.col("line")).alias("_f")
    )
    names = F.col("names")
    hdr = headers(lines).select(
        "delivery_id",
        has_required_fields(names).alias("complete_header"),
        *(F.array_position(names, n).cast("int").alias(_position(n)) for n in REQUIRED_FIELDS),
    )
    # All values are taken by one small function: written out field by field, the generated code is
    # longer than the JVM compiles, and takes about twice the time.
    positions = F.array(*(F.col(_position(n)) for n in REQUIRED_FIELDS))
    values = F.transform(positions, lambda position: field_at(F.col("_f"), position)).alias("_values")
    bound = data.join(hdr, "delivery_id", "inner").select("*", values)

    def field(name: str) -> Column:
        return F.col("_values")[REQUIRED_FIELDS.index(name)]

    return bound.select(
        "delivery_id",
        "feed_path",
        "line_no",
        F.regexp_extract("feed_path", _PATH, 2).alias("league"),
        F.regexp_extract("feed_path", _PATH, 1).alias("season_code"),
        field("Date").alias("date_text"),
        field("HomeTeam").alias("home_team"),
        field("AwayTeam").alias("away_team"),
        whole_number(field("FTHG")).alias("home_goals"),
        whole_number(field("FTAG")).alias("away_goals"),
        field("FTR").alias("result"),
        "line",
        "complete_header",
        "received_at",
    )


def normalize_dates(records: DataFrame) -> DataFrame:
    """The day-first date text of each record as a date; unreadable text gives null."""
    return records.select(
        "delivery_id", "line_no", "date_text", day_first_date("date_text").alias("match_date")
    )


def not_empty() -> Column:
    """Whether a record has any value."""
    cond = F.lit(False)
    for c in _VALUES:
        cond = cond | F.col(c).isNotNull()
    return cond


def dated_records(lines: DataFrame) -> DataFrame:
    """Every record of every delivery, with the parsed date."""
    return match_csv_scan(lines).withColumn("match_date", day_first_date("date_text"))


def current_records(lines: DataFrame) -> DataFrame:
    """Non-empty records of the latest delivery of each path, with the parsed date."""
    current = lines.join(latest_deliveries(lines), "delivery_id", "left_semi")
    return dated_records(current).where(not_empty())


def record_id(league: Column, season: Column) -> Column:
    """A 64-bit id equal for records equal in league, season and the six source fields.

    Each value is hashed beside a null flag, so a null never collides with text.
    """
    parts: list[Column] = [league, season]
    for c in _VALUES:
        v = F.col(c).cast("string")
        parts += [F.coalesce(v, F.lit("")), v.isNull()]
    return F.xxhash64(*parts)


def match_columns(records: DataFrame, *carry: str) -> DataFrame:
    """Narrow parsed records to the fixed match schema of the archive (and the columns ``carry``)."""
    season = season_label_from_code(F.col("season_code"))
    staged = records.withColumn("season", season)
    return staged.select(
        "league",
        "season",
        record_id(F.col("league"), F.col("season")).alias("match_id"),
        "match_date",
        "home_team",
        "away_team",
        "home_goals",
        "away_goals",
        "result",
        *carry,
    )


def typed_archive(lines: DataFrame) -> DataFrame:
    """The typed archive: every non-empty record of the latest delivery of each path."""
    return match_columns(current_records(lines))


def complete_archive(lines: DataFrame) -> DataFrame:
    """The typed archive without files whose header lacks a required field."""
    return match_columns(current_records(lines).where(F.col("complete_header")))


def incomplete_files(lines: DataFrame) -> DataFrame:
    """Deliveries whose header lacks one of the required match fields."""
    hdr = headers(lines)
    return hdr.where(~has_required_fields(F.col("names"))).select(
        "delivery_id", F.col("_path").alias("feed_path"), F.col("_received").alias("received_at")
    )


def failed_checks() -> Column:
    """The names of the checks that a record fails."""
    r = F.trim(F.col("result"))
    implied = codes.score_result("home_goals", "away_goals")
    known = r.isin(*codes.RESULT_CODES)
    checks = [
        ("bad_date", F.col("match_date").isNull()),
        ("missing_team", F.col("home_team").isNull() | F.col("away_team").isNull()),
        ("bad_goals", F.col("home_goals").isNull() | F.col("away_goals").isNull()),
        ("bad_result", F.coalesce(~known, F.lit(True))),
        (
            "score_mismatch",
            F.coalesce(
                known & F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull() & (r != implied),
                F.lit(False),
            ),
        ),
    ]
    return F.filter(
        F.array(*(F.when(cond, F.lit(name)) for name, cond in checks)), lambda x: x.isNotNull()
    )


def quarantine_feed_rows(lines: DataFrame) -> DataFrame:
    """Records of the current deliveries that fail validation, one row per failed check."""
    return current_records(lines).select(
        "delivery_id", "feed_path", "line_no", F.explode(failed_checks()).alias("reason"), "line"
    )


def feed_layouts(lines: DataFrame) -> DataFrame:
    """The distinct header layouts, with how many files and deliveries use each."""
    hdr = lines.where(F.col("line_no") == 0)
    mark = F.col("line").startswith(BYTE_ORDER_MARK)
    layout = F.regexp_replace("line", rf"^{BYTE_ORDER_MARK}?\s+|^{BYTE_ORDER_MARK}|\s+$", "")
    return hdr.groupBy(layout.alias("layout")).agg(
        F.count_distinct("feed_path").alias("files"),
        F.count_distinct("delivery_id").alias("deliveries"),
        F.count_distinct(F.when(mark, F.col("delivery_id"))).alias("with_mark"),
    )


def keyed_fixtures(records: DataFrame) -> DataFrame:
    """Each delivery's fixtures keyed by path and trimmed team names, latest line winning."""
    keyed = records.select(
        "delivery_id", "feed_path", "line_no",
        F.trim("home_team").alias("home_key"), F.trim("away_team").alias("away_key"),
        "match_date", "home_goals", "away_goals", "result",
    ).where(F.col("home_key").isNotNull() & F.col("away_key").isNotNull())
    return keyed.groupBy("delivery_id", "feed_path", "home_key", "away_key").agg(
        F.max_by(F.struct("match_date", "home_goals", "away_goals", "result"), "line_no").alias("value")
    )


def delivery_changes(deliveries: DataFrame, records: DataFrame) -> DataFrame:
    """What each delivery inserted, updated and deleted against the previous one of its path.

    ``deliveries`` has ``delivery_id``, ``feed_path`` and ``received_at``, and ``records``
    is their :func:`dated_records`.  Each fixture of a delivery meets the same fixture of
    the path's previous delivery in one full outer join; no delivery is compared with more
    than its predecessor.
    """
    dels = deliveries.select("delivery_id", "feed_path", "received_at")
    order = Window.partitionBy("feed_path").orderBy("received_at", "delivery_id")
    seq = dels.select("delivery_id", F.lead("delivery_id").over(order).alias("next_id"))
    fixtures = keyed_fixtures(records)
    key = ["feed_path", "home_key", "away_key"]
    cur = fixtures.select(*key, F.col("delivery_id").alias("at"), F.col("value").alias("cur"))
    prev = (
        fixtures.join(seq, "delivery_id", "inner")
        .where(F.col("next_id").isNotNull())
        .select(*key, F.col("next_id").alias("at"), F.col("value").alias("prev"))
    )
    both = cur.join(prev, [*key, "at"], "full_outer")
    has_cur, has_prev = F.col("cur").isNotNull(), F.col("prev").isNotNull()
    changes = both.groupBy(F.col("at").alias("delivery_id")).agg(
        F.count_if(has_cur).alias("records"),
        F.count_if(has_cur & ~has_prev).alias("inserted"),
        F.count_if(has_cur & has_prev & ~F.col("cur").eqNullSafe(F.col("prev"))).alias("updated"),
        F.count_if(~has_cur & has_prev).alias("deleted"),
    )
    out = dels.join(changes, "delivery_id", "left")
    return out.select(
        "delivery_id", "feed_path", "received_at",
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("records", "inserted", "updated", "deleted")),
    )


def feed_delivery_lag(lines: DataFrame) -> DataFrame:
    """Hours from each match date (00:00 UTC) to the delivery that first carried the result, by path.

    Later deliveries and corrections change nothing.  If the first delivery repeats a match,
    its last line counts.  A path without any result has 0 matches and null lags.
    """
    scan = match_csv_scan(lines).withColumn("match_date", day_first_date("date_text"))
    carried = scan.where(
        F.col("home_team").isNotNull() & F.col("away_team").isNotNull() & F.col("match_date").isNotNull()
        & F.col("result").isin(*codes.RESULT_CODES)
    )
    first = F.min(F.struct("received_at", "delivery_id", (-F.col("line_no")).alias("line"), "match_date"))
    matches = carried.groupBy("feed_path", "home_team", "away_team").agg(first.alias("first"))
    seconds = F.unix_micros("first.received_at") / 1e6 - F.unix_date("first.match_date").cast("long") * 86400
    lags = matches.select("feed_path", (seconds / 3600).alias("lag"))
    paths = lines.select("feed_path", F.lit(None).cast("double").alias("lag")).distinct()
    return lags.unionByName(paths).groupBy("feed_path").agg(
        F.count("lag").alias("matches"), F.avg("lag").alias("avg_lag_hours"), F.max("lag").alias("max_lag_hours")
    )


def ingest_match_feed(lines: DataFrame, archive_root: str, quarantine_root: str, failed_root: str) -> DataFrame:
    """Write the typed archive of the current deliveries, partitioned by league and season.

    Files whose header lacks a required field are failed: their records stay out of
    the archive and the files are listed under ``failed_root``.  Invalid records are
    written apart under ``quarantine_root``.  Each run writes a new version of all
    three (see :mod:`pitchside.sources.store`), so a rerun gives the same archive
    and a stopped run leaves the previous one current.
    """
    archive = complete_archive(lines)
    store.write_version(archive, archive_root)
    store.write_version(quarantine_feed_rows(lines), quarantine_root, partition_by=[])
    store.write_version(incomplete_files(lines), failed_root, partition_by=[])
    return store.read_current(lines.sparkSession, archive_root, archive.schema)
