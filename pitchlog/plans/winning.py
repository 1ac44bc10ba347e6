"""How likely each result is at every minute of a stored match.

The goals still to come are taken as Poisson counts. Their means come from all
other matches: how many goals fall after a minute, and how much the two teams
score and concede. A match is taken out of every sum before it is judged, so
its later events and its result never reach its own chances.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlog.functions.qualifiers import has_key
from pitchlog.plans.stored import distinct_events, match_results
from pitchlog.schemas import GOAL_TYPE
from pitchlog.session import written
from pitchlog.sources import tables

#: Matches of average strength that every team is credited with beside its own.
AVERAGE_MATCHES = 8.0
COLUMNS = "match_id int, minuto int, team_a int, team_b int, goals_a long, goals_b long, p_a double, p_draw double, p_b double"


def result_chances(lead: np.ndarray, mean_a: np.ndarray, mean_b: np.ndarray) -> np.ndarray:
    """(p_a, p_draw, p_b) per row, when A leads by ``lead`` and both sides score Poisson counts with these means."""
    means = np.maximum(np.stack([mean_a, mean_b]), 1e-12)[:, :, None]
    top = means.max(initial=0)
    counts = np.arange(int(top + 12 * top**0.5) + 20)
    log_factorial = np.concatenate([[0], np.log(counts[1:]).cumsum()])
    a, b = np.exp(counts * np.log(means) - means - log_factorial)
    # B draws level with k goals of A when it scores k + lead.
    level = counts + lead[:, None]
    inside = np.clip(level, 0, len(counts) - 1)
    draw = (a * np.take_along_axis(b, inside, 1) * (inside == level)).sum(axis=1)
    fewer = np.concatenate([np.zeros((len(b), 1)), b.cumsum(axis=1)], axis=1)
    win = (a * np.take_along_axis(fewer, np.clip(level, 0, len(counts)), 1)).sum(axis=1)
    chances = np.stack([win, draw, np.maximum(1 - win - draw, 0)], axis=1)
    return chances / chances.sum(axis=1, keepdims=True)


def _with_chances(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        lead = (rows["goals_a"] - rows["goals_b"]).to_numpy(np.int64)
        chances = result_chances(lead, rows.pop("mean_a").to_numpy(float), rows.pop("mean_b").to_numpy(float))
        yield rows.assign(p_a=chances[:, 0], p_draw=chances[:, 1], p_b=chances[:, 2])


def scores_by_minute(distinct: DataFrame, matches: DataFrame) -> DataFrame:
    """``matches`` with one row per minute that occurs in them and the goals of both teams up to its end."""
    goal = F.col("event_type") == GOAL_TYPE
    own = F.when(goal, has_key(F.col("qualifiers"), "OwnGoal")).otherwise(F.lit(False))
    per_team = distinct.where(F.col("minuto").isNotNull()).groupBy("match_id", "minuto", "team_id").agg(
        F.count_if(goal & ~own).alias("scored"), F.count_if(goal & own).alias("own_goals")
    )

    def goals(side: str, other: str):
        by = F.when(F.col("team_id") == F.col(side), F.col("scored")).when(F.col("team_id") == F.col(other), F.col("own_goals"))
        return F.coalesce(F.sum(by), F.lit(0))

    per_minute = per_team.join(matches, "match_id").groupBy("minuto", *matches.columns).agg(
        goals("team_a", "team_b").alias("goals_a"), goals("team_b", "team_a").alias("goals_b")
    )
    so_far = Window.partitionBy("match_id").orderBy("minuto")
    return per_minute.withColumns({c: F.sum(c).over(so_far) for c in ("goals_a", "goals_b")})


def win_probability(distinct: DataFrame) -> DataFrame:
    """Score and chances of a win of A, a draw and a win of B for every minute of every two-team match.

    A is the team with the smaller id. Without other matches, one goal per team over 90 minutes is assumed.
    """
    results = written(match_results(distinct), "results")
    matches = results.where(F.col("team_id") < F.col("opponent_id")).select(
        "match_id",
        F.col("team_id").alias("team_a"),
        F.col("opponent_id").alias("team_b"),
        F.col("goals_for").alias("final_a"),
        F.col("goals_against").alias("final_b"),
    )
    scores = written(scores_by_minute(distinct, matches), "minute-scores")
    n, total = matches.agg(F.count("*"), F.coalesce(F.sum(F.col("final_a") + F.col("final_b")), F.lit(0))).first()

    # Goals of all matches up to each minute: one row per minute of the clock.
    before = F.col("goals_a") + F.col("goals_b")
    new_goals = before - F.lag(before, 1, 0).over(Window.partitionBy("match_id").orderBy("minuto"))
    clock = scores.select("minuto", new_goals.alias("goals")).groupBy("minuto").agg(F.sum("goals").alias("goals"))
    clock = clock.select("minuto", F.sum("goals").over(Window.orderBy("minuto")).alias("all_before"))

    teams = results.groupBy("team_id").agg(
        F.count("*").alias("played"), F.sum("goals_for").alias("goals_for"), F.sum("goals_against").alias("goals_against")
    )
    for side in "ab":
        names = {"team_id": f"team_{side}", "played": f"played_{side}", "goals_for": f"for_{side}", "goals_against": f"against_{side}"}
        matches = matches.join(teams.withColumnsRenamed(names), f"team_{side}")

    final = F.col("final_a") + F.col("final_b")
    usual = (F.lit(total) - final + 2) / F.lit(2.0 * n)

    def strength(goals: str, own: str, played: str):
        """Goals in the team's other matches against the usual number."""
        return ((F.col(goals) - F.col(own)) / usual + AVERAGE_MATCHES) / (F.col(played) - 1 + AVERAGE_MATCHES)

    rated = matches.select(
        "match_id",
        (strength("for_a", "final_a", "played_a") * strength("against_b", "final_a", "played_b")).alias("rate_a"),
        (strength("for_b", "final_b", "played_b") * strength("against_a", "final_b", "played_a")).alias("rate_b"),
    )
    imagined = 2 * F.greatest(F.lit(0.0), F.least(F.lit(1.0), 1 - F.col("minuto") / 90))
    to_come = (F.lit(total) - F.col("all_before") - (final - before) + imagined) / F.lit(2.0 * max(n, 1))
    rows = scores.join(clock, "minuto").join(rated, "match_id").select(
        "match_id", "minuto", "team_a", "team_b", "goals_a", "goals_b",
        (to_come * F.col("rate_a")).alias("mean_a"), (to_come * F.col("rate_b")).alias("mean_b"),
    )
    return rows.mapInPandas(_with_chances, COLUMNS)


def win_probability_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chances of each result at every minute of all stored matches."""
    return win_probability(distinct_events(tables.match_events(spark, tables_dir)))
