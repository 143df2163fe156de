"""Team strengths that allow for the opponents met: ratings by goal margin, and attack and defence.

Both take clean matches (see :mod:`pitchside.plans.clean`), one row per fixture.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.operators.dealt import MOST_ROWS, numbered_ends, on_whole_groups
from pitchside.operators.linear import conjugate_gradients, solve_groups
from pitchside.rules import COMPETITION
from pitchside.sources.store import saved


_SIDES = ("home_team", "away_team")
_KEYS = "league string, season string, team string, matches long"


def _scored(clean: DataFrame) -> DataFrame:
    scored = clean.where(F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull())
    return scored.select(*COMPETITION, *_SIDES, "home_goals", "away_goals")


def _goals(matches: pa.Table) -> list[np.ndarray]:
    return [matches[c].to_numpy().astype(float) for c in ("home_goals", "away_goals")]


def opponent_adjusted_ratings(clean: DataFrame, most_matches: int = MOST_ROWS) -> DataFrame:
    """Ratings, in goals, whose differences come closest to the margins of all matches.

    The competition's average home margin is taken off each margin first.  Only differences
    between teams linked by matches mean anything; in each linked set the ratings average 0.
    Competitions of up to ``most_matches`` matches are solved whole in one task each, and
    larger ones over all tasks.
    """
    ratings, large = on_whole_groups(_scored(clean), COMPETITION, _ratings, f"{_KEYS}, rating double", most_matches)
    return ratings if large is None else ratings.unionByName(_ratings_by_tables(large))


def _ratings(matches: pa.Table) -> pa.Table:
    home, away, teams, competition = numbered_ends(matches, COMPETITION, _SIDES, "team")
    home_goals, away_goals = _goals(matches)
    margin, of = home_goals - away_goals, competition[home]
    margin -= (np.bincount(of, margin) / np.bincount(of))[of]
    total = lambda value: np.bincount(home, value, len(teams)) - np.bincount(away, value, len(teams))
    rating = conjugate_gradients(lambda x: total(x[home] - x[away]), total(margin), competition)
    played = np.bincount(np.concatenate([home, away]))
    return teams.append_column("matches", pa.array(played)).append_column("rating", pa.array(rating))


def _ratings_by_tables(scored: DataFrame) -> DataFrame:
    """Ratings of competitions of any size."""
    matches = scored.select(*COMPETITION, *_SIDES, (F.col("home_goals") - F.col("away_goals")).alias("margin"))
    advantage = matches.groupBy(*COMPETITION).agg(F.avg("margin").alias("advantage"))
    fixed = matches.join(advantage, COMPETITION).withColumn("margin", F.col("margin") - F.col("advantage"))
    side = lambda team, other, margin: F.struct(F.col(team).alias("row"), F.col(other).alias("column"), margin.alias("margin"))
    sides = fixed.select(*COMPETITION, F.inline(F.array(
        side("home_team", "away_team", F.col("margin")), side("away_team", "home_team", -F.col("margin")))))
    pairs = sides.groupBy(*COMPETITION, "row", "column").agg(F.count(F.lit(1)).alias("n"), F.sum("margin").alias("margin"))
    pairs = saved(pairs, "team-pairs")
    teams = pairs.groupBy(*COMPETITION, "row").agg(F.sum("n").alias("matches"), F.sum("margin").alias("value"))
    matrix = pairs.select(*COMPETITION, "row", "column", (-F.col("n")).alias("value")).unionByName(
        teams.select(*COMPETITION, "row", F.col("row").alias("column"), F.col("matches").alias("value")))
    ratings = solve_groups(saved(matrix, "rating-equations"), teams, COMPETITION)
    return teams.join(ratings, [*COMPETITION, "row"]).select(*COMPETITION, F.col("row").alias("team"), "matches", F.col("x").alias("rating"))


#: Newton steps stop once no logarithm moves by more than this.  The error left is its square or less.
_SETTLED = 0.003


#: In one task, they stop once the slope is this small.  No logarithm is then further off, as the
#: normal distributions alone bend the function by 1 in every direction.
_SLOPE = 2e-5


def attack_defence_strengths(clean: DataFrame, most_steps: int = 60, most_matches: int = MOST_ROWS) -> DataFrame:
    """Each competition's goals explained by both teams' attack and defence and by home advantage.

    A side's expected goals are ``base`` times its ``attack`` times the opponent's ``defence``,
    and at home times ``home_factor``.  The numbers are the most likely ones if goals follow
    Poisson distributions and the logarithms of all numbers a standard normal one, which also
    settles teams with few matches.  They are found by Newton steps for many competitions at once:
    those of up to ``most_matches`` matches whole in one task each, and larger ones over all tasks.
    """
    schema = f"{_KEYS}, attack double, defence double, base double, home_factor double"
    strengths, large = on_whole_groups(_scored(clean), COMPETITION, lambda matches: _strengths(matches, most_steps), schema, most_matches)
    return strengths if large is None else strengths.unionByName(_strengths_by_tables(large, most_steps))


def _strengths(matches: pa.Table, most_steps: int) -> pa.Table:
    home, away, teams, competition = numbered_ends(matches, COMPETITION, _SIDES, "team")
    attacker, defender, goals = np.concatenate([home, away]), np.concatenate([away, home]), np.concatenate(_goals(matches))
    at_home, of = np.repeat([1.0, 0.0], len(matches)), competition[attacker]
    n, k = len(teams), competition.max() + 1
    # Unknown logarithms: each competition's base and home factor, each team's attack and defence.
    group = np.concatenate([np.arange(k), np.arange(k), competition, competition])
    cuts = [k, 2 * k, 2 * k + n]

    def level(x: np.ndarray) -> np.ndarray:
        base, factor, attack, defence = np.split(x, cuts)
        return base[of] + at_home * factor[of] + attack[attacker] + defence[defender]

    def totals(v: np.ndarray) -> np.ndarray:
        return np.concatenate([np.bincount(of, v, k), np.bincount(of, v * at_home, k), np.bincount(attacker, v, n), np.bincount(defender, v, n)])

    # Start from plain averages: of each venue, and of each team against these.
    ratio = lambda number, above, below, size: np.log((np.bincount(number, above, size) + 1) / (np.bincount(number, below, size) + 1))
    base, there = ratio(of, goals * (1 - at_home), 1 - at_home, k), ratio(of, goals * at_home, at_home, k)
    usual = np.exp(np.where(at_home > 0, there[of], base[of]))
    x = np.concatenate([base, there - base, ratio(attacker, goals, usual, n), ratio(defender, goals, usual, n)])
    for _ in range(most_steps):
        mean = np.exp(level(x))
        slope = totals(goals - mean) - x
        unsettled = np.bincount(group, slope * slope) > _SLOPE**2
        if not unsettled.any():
            break
        change = conjugate_gradients(lambda v: totals(mean * level(v)) + v, slope * unsettled[group], group, precision=0.001)
        largest = np.ones(k)
        np.maximum.at(largest, group, np.abs(change))
        x += change / largest[group]  # no logarithm moves by more than 1 at once
    else:
        raise ArithmeticError(f"some competitions are not settled after {most_steps} steps")
    base, factor, attack, defence = np.split(np.exp(x), cuts)
    columns = {"matches": np.bincount(attacker), "attack": attack, "defence": defence, "base": base[competition], "home_factor": factor[competition]}
    for name, values in columns.items():
        teams = teams.append_column(name, pa.array(values))
    return teams


def _strengths_by_tables(matches: DataFrame, most_steps: int) -> DataFrame:
    """Strengths in competitions of any size."""
    side = lambda attack, defence, goals, home: F.struct(
        F.col(attack).alias("attacker"), F.col(defence).alias("defender"), F.col(goals).alias("goals"), F.lit(home).alias("home"))
    scores = saved(matches.select(*COMPETITION, F.inline(F.array(
        side("home_team", "away_team", "home_goals", 1.0), side("away_team", "home_team", "away_goals", 0.0)))), "scores")
    attack, defence = (lambda c: F.concat(F.lit("attack "), c)), (lambda c: F.concat(F.lit("defence "), c))
    # Start from plain averages: of each venue, and of each team against these.
    ratio = lambda above, below: F.log((F.sum(above) + 1) / (F.sum(below) + 1))
    away = 1 - F.col("home")
    venues = saved(scores.groupBy(*COMPETITION).agg(ratio(F.col("goals") * away, away).alias("base"), ratio(F.col("goals") * F.col("home"), F.col("home")).alias("at_home")), "venues")
    level = scores.join(venues, COMPETITION).withColumn("level", F.exp(F.when(F.col("home") > 0, F.col("at_home")).otherwise(F.col("base"))))
    parts = [level.groupBy(*COMPETITION, name(F.col(column)).alias("row")).agg(ratio("goals", "level").alias("x"))
             for name, column in ((attack, "attacker"), (defence, "defender"))]
    parts += [venues.select(*COMPETITION, F.lit("base").alias("row"), F.col("base").alias("x")),
              venues.select(*COMPETITION, F.lit("home").alias("row"), (F.col("at_home") - F.col("base")).alias("x"))]
    known = reduce(DataFrame.unionByName, parts)
    known, settled = saved(known, "strengths"), []
    for _ in range(most_steps):
        now, right = _equations(scores, known, attack, defence)
        change = solve_groups(now, right, COMPETITION, precision=0.001)
        largest = change.groupBy(*COMPETITION).agg(F.max(F.abs("x")).alias("largest"))
        moved = known.join(change.withColumnRenamed("x", "by"), [*COMPETITION, "row"]).join(largest, COMPETITION)
        step = F.col("by") / F.greatest(F.col("largest"), F.lit(1.0))  # no logarithm moves by more than 1 at once
        known = saved(moved.select(*COMPETITION, "row", (F.col("x") + step).alias("x"), (F.col("largest") <= _SETTLED).alias("settled")), "strengths")
        settled.append(known.where("settled").drop("settled"))
        known = known.where("not settled").drop("settled")
        if known.isEmpty():
            break
        scores = scores.join(known.select(*COMPETITION).distinct(), COMPETITION, "left_semi")
    else:
        raise ArithmeticError(f"some competitions are not settled after {most_steps} steps")
    found = reduce(DataFrame.unionByName, settled).withColumn("x", F.exp("x"))
    common = found.where(F.col("row").isin("base", "home")).groupBy(*COMPETITION).agg(
        F.max(F.when(F.col("row") == "base", F.col("x"))).alias("base"), F.max(F.when(F.col("row") == "home", F.col("x"))).alias("home_factor"))
    of_team = lambda kind: F.max(F.when(F.col("row").startswith(kind), F.col("x")))
    teams = found.where(~F.col("row").isin("base", "home")).groupBy(*COMPETITION, F.regexp_replace("row", "^(attack|defence) ", "").alias("team")).agg(
        of_team("attack ").alias("attack"), of_team("defence ").alias("defence"))
    played = matches.select(*COMPETITION, F.explode(F.array("home_team", "away_team")).alias("team")).groupBy(*COMPETITION, "team").agg(F.count(F.lit(1)).alias("matches"))
    return played.join(teams, [*COMPETITION, "team"]).join(common, COMPETITION).select(*COMPETITION, "team", "matches", "attack", "defence", "base", "home_factor")


def _equations(scores: DataFrame, known: DataFrame, attack, defence) -> tuple[DataFrame, DataFrame]:
    """Matrix and right side of a Newton step: second and first derivatives at the ``known`` logarithms."""
    value = lambda name, column: known.select(*COMPETITION, F.col("row").alias(name), F.col("x").alias(column))
    common = known.where(F.col("row").isin("base", "home")).groupBy(*COMPETITION).agg(
        F.max(F.when(F.col("row") == "base", F.col("x"))).alias("x_base"), F.max(F.when(F.col("row") == "home", F.col("x"))).alias("x_home"))
    rows = scores.select("*", attack(F.col("attacker")).alias("attack"), defence(F.col("defender")).alias("defence"))
    rows = rows.join(common, COMPETITION).join(value("attack", "x_attack"), [*COMPETITION, "attack"]).join(value("defence", "x_defence"), [*COMPETITION, "defence"])
    mean = F.exp(F.col("x_base") + F.col("home") * F.col("x_home") + F.col("x_attack") + F.col("x_defence"))
    parts = F.array(F.lit("base"), F.col("attack"), F.col("defence"))
    parts = F.when(F.col("home") > 0, F.array_append(parts, F.lit("home"))).otherwise(parts)
    rows = rows.select(*COMPETITION, "goals", mean.alias("mean"), parts.alias("parts"))
    slopes = rows.select(*COMPETITION, F.explode("parts").alias("row"), (F.col("goals") - F.col("mean")).alias("value"))
    own = known.select(*COMPETITION, "row", (-F.col("x")).alias("value"))
    right = slopes.unionByName(own).groupBy(*COMPETITION, "row").agg(F.sum("value").alias("value"))
    pairs = rows.select(*COMPETITION, "mean", "parts", F.explode("parts").alias("row")).select(*COMPETITION, "row", F.explode("parts").alias("column"), F.col("mean").alias("value"))
    pairs = pairs.unionByName(known.select(*COMPETITION, "row", F.col("row").alias("column"), F.lit(1.0).alias("value")))
    matrix = pairs.groupBy(*COMPETITION, "row", "column").agg(F.sum("value").alias("value"))
    return saved(matrix, "strength-equations"), right
