"""Forecasts from all stored results: coming fixtures, and how running seasons may end."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlog.operators.calendar import extract_fixtures
from pitchlog.plans.stored import distinct_events, league_table, match_results, season_of
from pitchlog.session import saved, temporary_tables, written
from pitchlog.sources import tables

FORECAST = (
    "match_id long, home_team_id int, away_team_id int, home_goals double, away_goals double, p_home double, p_draw double, p_away double"
)
OUTLOOK = "season string, team_id int, points long, n_open long, exp_points double, p_first double, exp_rank double"

# Simulated season ends; the error of a chance is then below 0.01 at four standard errors.
SEASON_ENDS = 50_000
ENDS_AT_ONCE = 2_000
# Stands for a missing team id in rows that describe a fixture, and the other way round.
NO_TEAM = -(2**31)


def latest_fixtures(calendar: DataFrame) -> DataFrame:
    """One fixture per match: from the page fetched last, then the largest page id, then the last place on it."""
    fixtures = extract_fixtures(calendar).where("match_id IS NOT NULL AND home_team_id IS NOT NULL AND away_team_id IS NOT NULL")
    dated = fixtures.join(calendar.select("page_id", "fetched_at"), "page_id")
    latest = dated.groupBy("match_id").agg(
        F.max_by(F.struct("start_time", "home_team_id", "away_team_id", "home_score", "away_score"), F.struct("fetched_at", "page_id", "pos")).alias("f")
    )
    return latest.select("match_id", "f.*")


def fit_strengths(team: np.ndarray, opponent: np.ndarray, home: np.ndarray, matches: np.ndarray, goals: np.ndarray) -> np.ndarray:
    """The level, the home advantage, and each team's attack and defence, by penalised maximum likelihood.

    Rows sum up the matches of ``team`` against ``opponent`` (numbered from 0) at
    home or not. A match's goals are Poisson with mean exp(level + home advantage
    + attack - defence of the opponent), and half the sum of the squares of all
    parameters is taken off the log-likelihood, which gives it one maximum.
    Newton steps are solved by conjugate gradients, so no matrix is built.
    """
    n = int(max(team.max(initial=-1), opponent.max(initial=-1))) + 1

    def rates(x: np.ndarray) -> np.ndarray:
        return x[0] + x[1] * home + x[2 : n + 2][team] - x[n + 2 :][opponent]

    def sums(weight: np.ndarray) -> np.ndarray:
        total = [weight.sum(), weight @ home]
        return np.concatenate([total, np.bincount(team, weight, n), -np.bincount(opponent, weight, n)])

    def loss(x: np.ndarray) -> float:
        return float((matches * np.exp(rates(x)) - goals * rates(x)).sum() + x @ x / 2)

    x = np.zeros(2 * n + 2)
    for _ in range(100):
        expected = matches * np.exp(rates(x))
        slope = sums(expected - goals) + x
        if np.abs(slope).max() < 1e-9 * (1 + goals.sum()) ** 0.5:
            break
        step, left = np.zeros_like(x), -slope
        way, size = left, left @ left
        for _ in range(4 * len(x)):
            curved = sums(expected * rates(way)) + way
            part = size / (way @ curved)
            step, left = step + part * way, left - part * curved
            size, before = left @ left, size
            if size <= 1e-24 * (slope @ slope):
                break
            way = left + size / before * way
        # A full step nearly always lowers the loss; a shorter one does otherwise.
        while loss(x + step) > loss(x) + 1e-12 * abs(loss(x)) and np.abs(step).max() > 1e-12:
            step /= 2
        x = x + step
    return x


def team_strengths(results: DataFrame, fixtures: DataFrame) -> tuple[float, float, DataFrame]:
    """(level, home advantage, strengths): the fit over all results, with (team_id, attack, defence) per team.

    Results reach the fit as one row per pair of teams that met, not per match.
    """
    at_home = F.coalesce(F.col("team_id") == F.col("home_team_id"), F.lit(False)).alias("home")
    met = results.join(fixtures.select(F.col("match_id").cast("int").alias("match_id"), "home_team_id"), "match_id", "left")
    pairs = met.groupBy("team_id", "opponent_id", at_home).agg(F.count("*").alias("matches"), F.sum("goals_for").alias("goals")).toPandas()
    teams = np.unique(pairs["team_id"].to_numpy(np.int64))
    place = lambda column: np.searchsorted(teams, pairs[column].to_numpy(np.int64))
    x = fit_strengths(place("team_id"), place("opponent_id"), *(pairs[c].to_numpy(float) for c in ("home", "matches", "goals")))
    rows = zip(teams.tolist(), x[2 : len(teams) + 2].tolist(), x[len(teams) + 2 :].tolist())
    strengths = results.sparkSession.createDataFrame(list(rows), "team_id int, attack double, defence double")
    return float(x[0]), float(x[1]), strengths


def outcome_chances(home_goals: np.ndarray, away_goals: np.ndarray) -> np.ndarray:
    """(p_home, p_draw, p_away) per row for two independent Poisson counts with these means."""
    top = max(home_goals.max(initial=0), away_goals.max(initial=0))
    counts = np.arange(int(top + 12 * top**0.5) + 30)
    log_factorial = np.concatenate([[0], np.log(counts[1:]).cumsum()])
    home, away = (np.exp(counts * np.log(m)[:, None] - m[:, None] - log_factorial) for m in (home_goals, away_goals))
    p_home = (home[:, 1:] * away.cumsum(axis=1)[:, :-1]).sum(axis=1)
    p_draw = (home * away).sum(axis=1)
    return np.stack([p_home, p_draw, 1 - p_home - p_draw], axis=1)


def _with_chances(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        chances = outcome_chances(batch["home_goals"].to_numpy(float), batch["away_goals"].to_numpy(float))
        yield batch.assign(p_home=chances[:, 0], p_draw=chances[:, 1], p_away=chances[:, 2])


def fixture_forecast(fixtures: DataFrame, results: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Expected goals and chances of each unplayed fixture whose match is not stored.

    ``fixtures`` has one row per match; teams without results count as average.
    """
    level, advantage, strengths = team_strengths(results, fixtures)
    stored = stored_ids.select(F.col("match_id").cast("bigint").alias("match_id")).distinct()
    coming = fixtures.where("home_score IS NULL AND away_score IS NULL").join(stored, "match_id", "left_anti")
    side = lambda name: strengths.select(*[F.col(c).alias(f"{name}_{c}") for c in strengths.columns])
    known = coming.join(side("home"), "home_team_id", "left").join(side("away"), "away_team_id", "left")
    value = lambda name: F.coalesce(name, F.lit(0.0))
    goals = known.select(
        "match_id",
        "home_team_id",
        "away_team_id",
        F.exp(F.lit(level + advantage) + value("home_attack") - value("away_defence")).alias("home_goals"),
        F.exp(F.lit(level) + value("away_attack") - value("home_defence")).alias("away_goals"),
    )
    return goals.mapInPandas(_with_chances, FORECAST)


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    stored = tables.match_events(spark, tables_dir)
    fixtures = saved(latest_fixtures(tables.calendar_pages(spark, tables_dir)), "fixtures")
    return fixtures, saved(match_results(distinct_events(stored)), "match-results"), stored.select("match_id")


def fixture_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected goals and chances of win, draw and loss for the coming fixtures of the saved calendars."""
    with temporary_tables(spark):
        return written(fixture_forecast(*_inputs(spark, tables_dir)), "forecast")


def _match_date(start_time: str = "start_time") -> Column:
    return F.try_to_date(F.substring(start_time, 1, 10), "yyyy-MM-dd")


def reported_results(fixtures: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Results that only the calendars know, as rows like those of ``match_results``: two per scored fixture."""
    score = lambda side: F.when(F.regexp_like(f"{side}_score", F.lit("^[0-9]+$")), F.col(f"{side}_score").try_cast("bigint"))
    stored = stored_ids.select(F.col("match_id").cast("bigint").alias("match_id")).distinct()
    scored = fixtures.join(stored, "match_id", "left_anti").select("*", score("home").alias("home"), score("away").alias("away"))
    row = lambda me, other: F.struct(
        F.col(f"{me}_team_id").alias("team_id"), F.lit(None).cast("string").alias("team_name"), F.col(me).alias("goals_for"), F.col(other).alias("goals_against")
    )
    rows = scored.where("home IS NOT NULL AND away IS NOT NULL")
    return rows.select("match_id", _match_date().alias("match_date"), F.inline(F.array(row("home", "away"), row("away", "home"))))


def _season_ends(group: pd.DataFrame) -> pd.DataFrame:
    """Play the open fixtures of one season many times over and rank its teams each time.

    Rows are teams (with their standing) and open fixtures; both are few in a season.
    """
    table, coming = group[group["match_id"].isna()], group[group["match_id"].notna()].sort_values("match_id")
    ids = np.unique(np.concatenate([table["team_id"], coming["home_team_id"], coming["away_team_id"]])).astype(np.int64)
    ids = ids[ids != NO_TEAM]
    home, away = (np.searchsorted(ids, coming[c].to_numpy(np.int64)) for c in ("home_team_id", "away_team_id"))
    standing = np.zeros((3, len(ids)), np.int64)
    standing[:, np.searchsorted(ids, table["team_id"].to_numpy(np.int64))] = table[["points", "goal_difference", "goals_for"]].to_numpy(np.int64).T
    means = coming[["home_goals", "away_goals"]].to_numpy(float)
    chances = outcome_chances(means[:, 0], means[:, 1])
    gained = np.bincount(home, 3 * chances[:, 0] + chances[:, 1], len(ids)) + np.bincount(away, 3 * chances[:, 2] + chances[:, 1], len(ids))

    draws = np.random.default_rng(zlib.crc32(group["season"].iloc[0].encode()))
    first, ranks = np.zeros(len(ids)), np.zeros(len(ids))
    for _ in range(SEASON_ENDS // ENDS_AT_ONCE):
        ends = np.repeat(standing[:, None, :], ENDS_AT_ONCE, axis=1)
        for match in range(len(home)):
            h, a = (draws.poisson(means[match, side], ENDS_AT_ONCE) for side in (0, 1))
            for team, own, other in ((home[match], h, a), (away[match], a, h)):
                ends[0, :, team] += 3 * (own > other) + (own == other)
                ends[1, :, team] += own - other
                ends[2, :, team] += own
        # Stable sorts from the last criterion to the first; equal teams stay in the order of their ids.
        order = np.argsort(-ends[2], axis=1, kind="stable")
        for criterion in (ends[1], ends[0]):
            order = np.take_along_axis(order, np.argsort(-np.take_along_axis(criterion, order, axis=1), axis=1, kind="stable"), axis=1)
        first += np.bincount(order[:, 0], minlength=len(ids))
        ranks += (np.argsort(order, axis=1) + 1).sum(axis=0)
    return pd.DataFrame(
        {
            "season": group["season"].iloc[0],
            "team_id": ids.astype(np.int32),
            "points": standing[0],
            "n_open": np.bincount(home, minlength=len(ids)) + np.bincount(away, minlength=len(ids)),
            "exp_points": standing[0] + gained,
            "p_first": first / SEASON_ENDS,
            "exp_rank": ranks / SEASON_ENDS,
        }
    )


def season_outlook(fixtures: DataFrame, results: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """For each season with open fixtures, every team's points, expected points and rank, and chance of finishing first."""
    season = season_of(_match_date()).alias("season")
    coming = fixture_forecast(fixtures, results, stored_ids).join(fixtures.select("match_id", season), "match_id").where("season IS NOT NULL")
    coming = saved(coming.select("season", "match_id", "home_team_id", "away_team_id", "home_goals", "away_goals"), "open-fixtures")
    columns = ["match_id", "match_date", "team_id", "team_name", "goals_for", "goals_against"]
    known = results.withColumn("match_id", F.col("match_id").cast("bigint")).select(*columns)
    table = league_table(known.unionByName(reported_results(fixtures, stored_ids).select(*columns)))
    table = table.select("season", "team_id", "points", (F.col("goals_for") - F.col("goals_against")).alias("goal_difference"), "goals_for")
    running = table.join(coming.select("season").distinct(), "season", "left_semi")
    rows = running.unionByName(coming, allowMissingColumns=True)
    return rows.fillna(NO_TEAM, ["team_id", "home_team_id", "away_team_id"]).groupBy("season").applyInPandas(_season_ends, OUTLOOK)


def season_outlook_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each running season may end, from its standings and the forecast of its open fixtures."""
    with temporary_tables(spark):
        return written(season_outlook(*_inputs(spark, tables_dir)), "season-outlook")
