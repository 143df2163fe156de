"""Chances of a home win, a draw and an away win for every match, from earlier dates only."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions import codes
from pitchside.operators.dealt import MOST_ROWS, numbered_ends, on_whole_groups
from pitchside.sources.store import saved

#: Days after which a match counts half for a team's strength, and matches of an average team added to its own.
HALF_LIFE, AVERAGE_MATCHES = 500, 4
#: Width in goals of the classes of strength difference, the largest class, and earlier matches of all classes added to each.
CLASS_WIDTH, LAST_CLASS, COMMON_MATCHES = 0.25, 8, 15
_START = "1970-01-01"
_MATCH = ["match_id", "league", "season", "match_date", "home_team", "away_team"]
_CLASSED = "match_id long, league string, season string, match_date date, home_team string, away_team string, result string, class int"


def _strengths(sides: DataFrame) -> DataFrame:
    """Each team's mean margin before each of its match dates, where later matches weigh more.

    Weights grow with the date instead of shrinking with age, so running sums give every
    date's mean at once.
    """
    growth = F.exp(F.date_diff("match_date", F.lit(_START).cast("date")) * (math.log(2) / HALF_LIFE))
    days = sides.groupBy("league", "team", "match_date").agg(F.sum("margin").alias("margin"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("league", "team").orderBy("match_date").rowsBetween(Window.unboundedPreceding, -1)
    total = lambda value: F.coalesce(F.sum(F.col(value) * growth).over(earlier), F.lit(0.0))
    return days.select("league", "team", "match_date", (total("margin") / (total("n") + AVERAGE_MATCHES * growth)).alias("strength"))


def _with_strengths(matches: DataFrame, strengths: DataFrame) -> DataFrame:
    for side in ("home", "away"):
        own = strengths.select("league", F.col("team").alias(f"{side}_team"), "match_date", F.col("strength").alias(f"{side}_strength"))
        matches = matches.join(own, ["league", f"{side}_team", "match_date"])
    return matches


def _sides(matches: DataFrame, home, away) -> DataFrame:
    return matches.select("league", "match_date", F.inline(F.array(
        F.struct(F.col("home_team").alias("team"), home.alias("margin")), F.struct(F.col("away_team").alias("team"), away.alias("margin")))))


def _means_before(team: np.ndarray, day: np.ndarray, margin: np.ndarray) -> np.ndarray:
    """What :func:`_strengths` gives, for numbered teams and days."""
    order = np.lexsort((day, team))
    team, day, margin = team[order], day[order], margin[order]
    other_team = np.r_[True, team[1:] != team[:-1]]
    other_day = other_team | np.r_[True, day[1:] != day[:-1]]
    first_of_day = np.maximum.accumulate(np.where(other_day, np.arange(len(day)), 0))
    growth = np.exp2(day / HALF_LIFE)

    def total(values: np.ndarray) -> np.ndarray:
        teams = np.split(values, np.flatnonzero(other_team)[1:])
        return np.concatenate([np.cumsum(np.r_[0.0, own[:-1]]) for own in teams])[first_of_day]

    strength = np.empty(len(day))
    strength[order] = total(margin * growth) / (total(growth) + AVERAGE_MATCHES * growth)
    return strength


def _classed_in_task(matches: pa.Table) -> pa.Table:
    """What :func:`_classed_over_tables` gives, for whole leagues in one task."""
    home, away, _, _ = numbered_ends(matches, ["league"], ("home_team", "away_team"), "team")
    team, day = np.r_[home, away], np.tile(matches["match_date"].cast(pa.int32()).to_numpy(), 2)
    margin = matches["margin"].to_numpy()
    margin = np.r_[margin, -margin]
    opponent = np.roll(_means_before(team, day, margin), len(matches))
    at_home, away_from_home = np.split(_means_before(team, day, margin + opponent), 2)
    level = (at_home - away_from_home) / CLASS_WIDTH
    level = np.clip(np.copysign(np.floor(np.abs(level) + 0.5), level), -LAST_CLASS, LAST_CLASS)
    return matches.append_column("class", pa.array(level.astype(np.int32))).select([*_MATCH, "result", "class"])


def _classed_over_tables(matches: DataFrame) -> DataFrame:
    """Matches with the ``class`` of their teams' difference in strength."""
    margin = F.col("margin")
    first = _with_strengths(matches, _strengths(_sides(matches, margin, -margin)))
    second = _strengths(_sides(first, margin + F.col("away_strength"), F.col("home_strength") - margin))
    level = F.round((F.col("home_strength") - F.col("away_strength")) / CLASS_WIDTH)
    level = F.greatest(F.least(level, F.lit(LAST_CLASS)), F.lit(-LAST_CLASS)).cast("int")
    return _with_strengths(matches, second).select(*_MATCH, "result", level.alias("class"))


def match_outcome_forecasts(clean: DataFrame, most_rows: int = MOST_ROWS) -> DataFrame:
    """``home_chance``, ``draw_chance`` and ``away_chance`` of each clean match.

    A team's strength is its mean goal margin in the league so far, then once more with each
    opponent's strength at the time added.  Matches are classed by the difference of both
    strengths.  The chances are the shares of the results in earlier matches of the class,
    with some weight on all earlier matches.  Without any, all three are equal.  Matches
    without goals count as won by one goal.

    Leagues with more than ``most_rows`` matches are spread over tasks by team.
    """
    result = F.col("result")
    by_code = F.when(result == codes.HOME_WIN, 1).when(result == codes.AWAY_WIN, -1).otherwise(0)
    margin = F.coalesce(F.col("home_goals") - F.col("away_goals"), by_code).cast("double")
    matches = clean.select(*_MATCH, "result", margin.alias("margin"))
    classed, large = on_whole_groups(matches, ["league"], _classed_in_task, _CLASSED, most_rows)
    if large is not None:
        classed = classed.unionByName(_classed_over_tables(large))
    classed = saved(classed, "classed-matches")

    kinds = {"home": codes.HOME_WIN, "draw": codes.DRAW, "away": codes.AWAY_WIN}
    days = classed.groupBy("class", "match_date").agg(*(F.count_if(result == code).alias(kind) for kind, code in kinds.items()))
    # At most one row for each class and calendar day is left, whatever the number of matches.
    before = lambda w: w.orderBy("match_date").rangeBetween(Window.unboundedPreceding, -1)
    day = days.withColumn("match_date", F.unix_date("match_date"))
    everywhere, own = before(Window.partitionBy()), before(Window.partitionBy("class"))
    earlier = lambda kind, w: F.coalesce(F.sum(kind).over(w), F.lit(0))
    counts = day.select("class", F.date_from_unix_date("match_date").alias("match_date"),
                        *(earlier(k, own).alias(k) for k in kinds), *(earlier(k, everywhere).alias(f"all_{k}") for k in kinds))
    of_all = F.col("all_home") + F.col("all_draw") + F.col("all_away") + 3
    of_class = F.col("home") + F.col("draw") + F.col("away") + COMMON_MATCHES
    chances = counts.select("class", "match_date", *(
        ((F.col(k) + COMMON_MATCHES * (F.col(f"all_{k}") + 1) / of_all) / of_class).alias(f"{k}_chance") for k in kinds))
    return classed.join(F.broadcast(chances), ["class", "match_date"]).select(*_MATCH, *(f"{k}_chance" for k in kinds))
