"""One entry point per named query: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` is the folder holding the stored tables (``results.parquet``,
``feed_lines.parquet``, ``result_updates.parquet``, ``cutoffs.parquet``).  Jobs that
write (exports, the archive, streams) write under the session's shared work folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions.dates import parse_cutoff, season_code
from pitchside.operators import form, rates, sides, tallies
from pitchside.plans import clean, fixtures, forecasts, history, names, profiles, ratings, refresh, reports, timelines
from pitchside.plans import standings as plan
from pitchside.rules import CONVENTIONAL_RULES, GOAL_DIFFERENCE_RULES
from pitchside.sources import deliveries, feed, store, versions
from pitchside.sources.archive import FEED_LINES, RESULT_UPDATES, read_cutoffs, read_results, read_table, table_path
from pitchside.streaming import live

# The flagship table: the hot amateur division's first season, in mid-season.
FLAGSHIP_LEAGUE = "AM1"
FLAGSHIP_SEASON = "1993/94"
FLAGSHIP_CUTOFF = "01/15/1994"

# Cutoff of the matches_as_of job and season of the season_select job.
AS_OF_CUTOFF = _dt.date(2000, 6, 30)
SELECTED_SEASON = "1999/00"

# The last run that the standings_refresh job assumes.
REFRESHED_SINCE = _dt.datetime(2019, 1, 1, tzinfo=_dt.timezone.utc)


def _sides(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sides.team_matches(read_results(spark, tables_dir))


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FEED_LINES)


# --- the archive, per match ---------------------------------------------------

def season_select(spark: SparkSession, tables_dir: str, season: str = SELECTED_SEASON, league: str | None = None) -> DataFrame:
    """Matches of one season (optionally one league), with the season's path code."""
    rows = plan.select_competition(read_results(spark, tables_dir), season, league)
    return rows.withColumn("season_code", season_code(F.lit(season)))


def matches_as_of(spark: SparkSession, tables_dir: str, as_of=AS_OF_CUTOFF) -> DataFrame:
    """Archived matches played on or before a cutoff date."""
    cutoff = parse_cutoff(as_of)
    return read_results(spark, tables_dir).where(F.col("match_date") <= F.lit(cutoff))


def match_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sides.match_points(read_results(spark, tables_dir))


def outcome_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sides.outcome_flags(read_results(spark, tables_dir))


def team_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sides(spark, tables_dir).select(*sides.TEAM_MATCH_COLUMNS)


def result_score_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.result_score_conflicts(read_results(spark, tables_dir))


def duplicate_fixtures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.duplicate_fixtures(read_results(spark, tables_dir))


def same_day_clashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.same_day_clashes(read_results(spark, tables_dir))


def team_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.team_name_variants(read_results(spark, tables_dir))


def results_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.results_quality_report(read_results(spark, tables_dir))


def competition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.competition_summary(read_results(spark, tables_dir))


def approx_goal_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_goal_quantiles(read_results(spark, tables_dir))


def goal_profile_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a goal sketch for each league and season, and compare all eras from these alone."""
    folder = store.fresh_folder(spark, "goal_sketches")
    profiles.store_sketches(read_results(spark, tables_dir), folder)
    return profiles.era_profiles(spark, folder)


def results_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.results_rollup(read_results(spark, tables_dir))


def approx_distinct_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_distinct_teams(read_results(spark, tables_dir))


# --- per-team operators ---------------------------------------------------------

def home_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tallies.home_record(_sides(spark, tables_dir))


def away_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tallies.away_record(_sides(spark, tables_dir))


def overall_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tallies.overall_record(_sides(spark, tables_dir))


def team_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tallies.team_points(_sides(spark, tables_dir))


def team_goals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tallies.team_goals(_sides(spark, tables_dir))


def matches_played(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tallies.matches_played(_sides(spark, tables_dir))


def team_day_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tallies.team_day_results(_sides(spark, tables_dir))


def venue_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tallies.venue_join(_sides(spark, tables_dir))


def team_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tallies.team_timeline(_sides(spark, tables_dir))


def timeline_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tallies.timeline_flags(tallies.team_timeline(_sides(spark, tables_dir)))


def recent_matches(spark: SparkSession, tables_dir: str, n: int = form.RECENT_N) -> DataFrame:
    return form.recent_matches(_sides(spark, tables_dir), n)


def recent_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    return form.recent_record(_sides(spark, tables_dir))


def streak_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return form.streak_lengths(_sides(spark, tables_dir))


def streak_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return form.streak_label(form.streak_lengths(_sides(spark, tables_dir)))


def record_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _sides(spark, tables_dir)
    return tallies.record_strings(s, form.recent_record(s))


def per_match_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.per_match_rates(_sides(spark, tables_dir))


def points_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.points_pct_table(_sides(spark, tables_dir))


def rounded_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.rounded_rates(_sides(spark, tables_dir))


def standings_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.standings_order(read_results(spark, tables_dir))


def team_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.team_leaderboard(read_results(spark, tables_dir))


def goals_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.goals_leaderboard(read_results(spark, tables_dir))


def standings_assemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.standings_assemble(read_results(spark, tables_dir))


# --- standings tables -------------------------------------------------------------

def standings(
    spark: SparkSession,
    tables_dir: str,
    league: str | None = FLAGSHIP_LEAGUE,
    season: str = FLAGSHIP_SEASON,
    as_of=FLAGSHIP_CUTOFF,
) -> DataFrame:
    """The ranked table of one competition as of an inclusive cutoff."""
    return plan.standings(read_results(spark, tables_dir), as_of, season, league)


def standings_all_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.standings_all_seasons(read_results(spark, tables_dir))


def standings_conventional(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.standings_all_seasons(read_results(spark, tables_dir), CONVENTIONAL_RULES)


def standings_goal_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.standings_all_seasons(read_results(spark, tables_dir), GOAL_DIFFERENCE_RULES)


def standings_refresh(spark: SparkSession, tables_dir: str, since: _dt.datetime = REFRESHED_SINCE, folder: str | None = None) -> DataFrame:
    """Bring the tables stored in ``folder`` (by default a new one) up to date; return the changed lines."""
    folder = folder or store.fresh_folder(spark, "standings_refresh")
    return refresh.standings_refresh(read_results(spark, tables_dir), since, folder)


def standings_at_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timelines.standings_at_dates(read_results(spark, tables_dir), read_cutoffs(spark, tables_dir))


def matchday_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timelines.matchday_standings(read_results(spark, tables_dir))


def leader_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timelines.leader_timeline(matchday_standings(spark, tables_dir))


def position_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timelines.position_moves(standings_at_dates(spark, tables_dir))


def running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timelines.running_totals_of_matches(read_results(spark, tables_dir))


def venue_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.venue_standings(read_results(spark, tables_dir))


def league_leader(spark: SparkSession, tables_dir: str, k: int = 1) -> DataFrame:
    return reports.league_leader(standings_all_seasons(spark, tables_dir), k)


def form_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    matches = read_results(spark, tables_dir)
    return reports.form_table(plan.standings_all_seasons(matches))


def team_season_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.team_season_history(standings_all_seasons(spark, tables_dir))


def streak_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.streak_leaders(standings_all_seasons(spark, tables_dir))


def standings_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every final table partitioned by league and season; return it read back."""
    root = f"{store.work_dir(spark)}/standings_export"
    return store.standings_export(standings_all_seasons(spark, tables_dir), root)


# --- the clean archive -----------------------------------------------------------------

def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean archive, derived once: the jobs below read it several times."""
    return store.saved(clean.clean_matches(read_results(spark, tables_dir)), "clean-matches")


def clean_match_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one trusted row per played fixture, and the unusable rows apart; return the archive."""
    root = store.work_dir(spark)
    return clean.write_clean_archive(read_results(spark, tables_dir), f"{root}/clean_archive", f"{root}/unusable_matches")


def relegation_zone(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    return history.relegation_zone(_clean(spark, tables_dir), k)


def streak_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.streak_records(_clean(spark, tables_dir))


def match_previews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.match_previews(_clean(spark, tables_dir))


def title_decided(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each title was decided, in all seasons before the archive's latest."""
    latest = read_results(spark, tables_dir).select(F.max("season")).scalar()
    return history.title_decided(_clean(spark, tables_dir).where(F.col("season") < latest))


def opponent_adjusted_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.opponent_adjusted_ratings(_clean(spark, tables_dir))


def attack_defence_strengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.attack_defence_strengths(_clean(spark, tables_dir))


def missing_fixtures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fixtures.missing_fixtures(_clean(spark, tables_dir), read_results(spark, tables_dir))


def match_outcome_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecasts.match_outcome_forecasts(_clean(spark, tables_dir))


def head_to_head_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.head_to_head_record(read_results(spark, tables_dir))


# --- raw deliveries -----------------------------------------------------------------

def feed_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_layouts(_lines(spark, tables_dir))


def feed_delivery_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_delivery_lag(_lines(spark, tables_dir))


def match_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.match_csv_scan(_lines(spark, tables_dir)).select(*feed.SCAN_COLUMNS)


def team_name_links(spark: SparkSession, tables_dir: str, max_distance: int = 2) -> DataFrame:
    return names.team_name_links(feed.match_csv_scan(_lines(spark, tables_dir)), read_results(spark, tables_dir), max_distance)


def normalize_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.normalize_dates(feed.match_csv_scan(_lines(spark, tables_dir)))


def match_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.typed_archive(_lines(spark, tables_dir))


def quarantine_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the records that fail validation apart from the archive, and read them back."""
    rows = feed.quarantine_feed_rows(_lines(spark, tables_dir))
    root = f"{store.work_dir(spark)}/quarantine"
    store.write_version(rows, root, partition_by=[])
    return store.read_current(spark, root, rows.schema)


def merge_feed_deliveries(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Upsert new deliveries into the archive in ``folder`` (by default a new one); return what each delivery changed."""
    folder = folder or store.fresh_folder(spark, "merged_deliveries")
    return deliveries.apply_deliveries(_lines(spark, tables_dir), folder)


def fixture_versions(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Bring the fixture history in ``folder`` (by default a new one) up to date; return all of it."""
    folder = folder or store.fresh_folder(spark, "fixture_versions")
    return versions.update_history(_lines(spark, tables_dir), folder)


def ingest_match_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the typed archive from the deliveries, write it and its quarantine, read it back."""
    lines = _lines(spark, tables_dir)
    root = store.work_dir(spark)
    written = feed.ingest_match_feed(lines, f"{root}/archive", f"{root}/quarantine", f"{root}/failed_files")
    return written


# --- streams --------------------------------------------------------------------------

def stream_final_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = store.fresh_folder(spark, "stream_final_results")
    return live.stream_final_results(spark, table_path(tables_dir, RESULT_UPDATES), folder)


def live_standings_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = store.fresh_folder(spark, "live_standings")
    return live.live_standings_stream(spark, table_path(tables_dir, RESULT_UPDATES), folder)


def overdue_live_results(spark: SparkSession, tables_dir: str, hours: float = 3) -> DataFrame:
    folder = store.fresh_folder(spark, "overdue_results")
    return live.overdue_live_results(spark, table_path(tables_dir, RESULT_UPDATES), folder, hours)


def live_league_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return live.live_league_leaders(live_standings_stream(spark, tables_dir))


def streaming_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = store.fresh_folder(spark, "feed_ingest")
    return live.streaming_feed_ingest(spark, table_path(tables_dir, FEED_LINES), folder)
