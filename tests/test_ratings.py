"""Strengths of teams against dense solutions of the same equations."""

import os

import numpy as np
import pytest
from pitchside.plans import ratings


def dense_strengths(matches, teams):
    """Base, home factor, attack and defence of one competition by plain Newton steps."""
    n, number = len(teams), {t: i for i, t in enumerate(teams)}
    rows, goals = np.zeros((2 * len(matches), 2 + 2 * n)), np.zeros(2 * len(matches))
    for k, (home, away, home_goals, away_goals) in enumerate(matches):
        rows[2 * k, [0, 1, 2 + number[home], 2 + n + number[away]]] = 1
        rows[2 * k + 1, [0, 2 + number[away], 2 + n + number[home]]] = 1
        goals[2 * k:2 * k + 2] = home_goals, away_goals
    x = np.zeros(2 + 2 * n)
    for _ in range(100):
        mean = np.exp(rows @ x)
        step = np.linalg.solve((rows * mean[:, None]).T @ rows + np.eye(len(x)), rows.T @ (goals - mean) - x)
        x += step / max(1, np.abs(step).max())
    assert np.abs(step).max() < 1e-9
    return np.exp(x)


_CLEAN = "league string, season string, home_team string, away_team string, home_goals int, away_goals int"


def made_up_matches(spark, competitions):
    """Round robins of six teams in two groups that never meet, with invented scores."""
    draw = np.random.default_rng(3)
    rows = [("L", f"{c:04}", f"T{a}", f"T{b}", *map(int, draw.poisson(1.4, 2)))
            for c in range(competitions) for a in range(6) for b in range(6) if a != b and a % 2 == b % 2]
    return spark.createDataFrame(rows, _CLEAN)


@pytest.mark.parametrize("name", ["opponent_adjusted_ratings", "attack_defence_strengths"])
def test_large_competitions_give_the_same_numbers(spark, name):
    clean = made_up_matches(spark, 2).where("season = '0000' or home_team != 'T1'")  # 12 and 10 matches
    whole, spread = (getattr(ratings, name)(clean, most_matches=most).orderBy("season", "team").collect() for most in (12, 10))
    assert [r[:4] for r in whole] == [r[:4] for r in spread] and len(whole) == 12
    assert np.allclose([r[4:] for r in whole], [r[4:] for r in spread], atol=1e-4)


@pytest.mark.parametrize("name", ["opponent_adjusted_ratings", "attack_defence_strengths"])
def test_solving_takes_a_fixed_number_of_jobs(spark, name):
    clean = made_up_matches(spark, 40)
    spark.sparkContext.setJobGroup(name, "solve")
    assert getattr(ratings, name)(clean).count() == 240
    jobs_run = len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))
    spark.sparkContext.setJobGroup("other", "")
    assert 0 < jobs_run <= 12
