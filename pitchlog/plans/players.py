"""What players did over whole matches: minutes on the pitch, and the danger their passes created."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlog.functions.qualifiers import has_key, object_map
from pitchlog.plans.stored import distinct_events, grid_cell, is_shot
from pitchlog.schemas import GOAL_TYPE, PASS_TYPE, SUCCESSFUL
from pitchlog.session import saved
from pitchlog.sources import tables

LINE_UP_SIZE = 11
SENT_OFF = ("Red", "SecondYellow")


def player_minutes(events: DataFrame) -> DataFrame:
    """When each player entered and left each match, from line-ups, substitutions and dismissals.

    Only smallest and largest minutes are taken, so repeated loads change
    nothing. A return after leaving is ignored.
    """
    qualifiers = object_map(F.col("qualifiers"))
    line_up = F.split(F.replace(F.try_element_at(qualifiers, F.lit("InvolvedPlayers")), F.lit(" "), F.lit("")), ",")
    player, minute, none = F.col("player_id").cast("bigint"), F.col("minuto"), F.lit(None).cast("int")

    def mark(who: Column, started: bool, on: Column, off: Column) -> Column:
        return F.struct(who.alias("player_id"), F.lit(started).alias("started"), on.alias("on"), off.alias("off"))

    kind = F.col("event_type")
    dismissal = (kind == "Card") & F.try_element_at(qualifiers, F.lit("CardType")).isin(*SENT_OFF)
    starters = F.transform(F.slice(line_up, 1, LINE_UP_SIZE), lambda p: mark(p.try_cast("bigint"), True, F.lit(0), none))
    marks = (
        F.when(kind == "FormationSet", starters)
        .when(kind == "SubstitutionOn", F.array(mark(player, False, minute, none)))
        .when((kind == "SubstitutionOff") | dismissal, F.array(mark(player, False, none, minute)))
    )
    stays = (
        events.where(kind.isin("FormationSet", "SubstitutionOn", "SubstitutionOff", "Card"))
        .select("match_id", F.inline(marks))
        .where("player_id IS NOT NULL")
        .groupBy("match_id", "player_id")
        .agg(F.max("started").alias("started"), F.min("on").alias("first_on"), F.collect_set("off").alias("offs"))
        .withColumn("minute_on", F.when(F.col("started"), 0).otherwise(F.col("first_on")))
        .where("minute_on IS NOT NULL")
    )
    ends = events.groupBy("match_id").agg(F.max("minuto").alias("last_minute"))
    left = F.array_min(F.filter("offs", lambda m: m >= F.col("minute_on")))
    return (
        stays.join(ends, "match_id")
        .withColumn("minute_off", F.coalesce(left, "last_minute"))
        .select("match_id", "player_id", "started", "minute_on", "minute_off", (F.col("minute_off") - F.col("minute_on")).alias("minutes"))
    )


def player_minutes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes each player spent on the pitch in each stored match."""
    return player_minutes(tables.match_events(spark, tables_dir))


CELLS = 100


def cell_values(actions: np.ndarray, goals: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The chance that possession in each cell ends in a goal.

    ``actions`` counts shots and passes from each cell, ``goals`` its goals and
    ``moves[a, b]`` the successful passes from a to b. Cells from which no chain
    of passes leads to a goal are worth nothing; the others solve a linear system.
    """
    worth = goals > 0
    while (more := worth | (moves[:, worth].sum(axis=1) > 0)).sum() > worth.sum():
        worth = more
    values = np.zeros(len(goals))
    at = np.flatnonzero(worth)
    values[at] = np.linalg.solve(np.diag(actions[at]) - moves[np.ix_(at, at)], goals[at])
    return values


def expected_threat(distinct: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(players, cells): each player's successful passes and the value they gained, and the value of every cell.

    The pitch has ten by ten cells, so the counts brought together to value them are at most 10,000 rows.
    """
    cell = lambda x, y: (grid_cell(F.col(x)) * 10 + grid_cell(F.col(y))).cast("int")
    kind = F.col("event_type")
    passing = (kind == PASS_TYPE) & F.col("end_x").isNotNull() & F.col("end_y").isNotNull()
    shooting = is_shot(kind) & ~((kind == GOAL_TYPE) & has_key(F.col("qualifiers"), "OwnGoal"))
    placed = distinct.where(F.col("start_x").isNotNull() & F.col("start_y").isNotNull() & (passing | shooting))
    reached = F.when((kind == PASS_TYPE) & (F.col("outcome") == SUCCESSFUL), cell("end_x", "end_y"))
    counts = placed.groupBy(
        F.col("player_id").cast("bigint").alias("player_id"),
        cell("start_x", "start_y").alias("start"),
        reached.alias("end"),
        (kind == GOAL_TYPE).alias("goal"),
    ).agg(F.count(F.lit(1)).alias("n"))
    counts = saved(counts, "pass-and-shot-cells")

    actions, goals, moves = np.zeros(CELLS), np.zeros(CELLS), np.zeros((CELLS, CELLS))
    for start, end, goal, n in counts.groupBy("start", "end", "goal").agg(F.sum("n")).collect():
        actions[start] += n
        if goal:
            goals[start] += n
        elif end is not None:
            moves[start, end] += n
    values = cell_values(actions, goals, moves).tolist()
    cells = distinct.sparkSession.createDataFrame(
        [(k // 10, k % 10, v) for k, v in enumerate(values)], "cell_x int, cell_y int, value double"
    )

    value = F.array(*map(F.lit, values))
    gain = F.greatest(F.get(value, F.col("end")) - F.get(value, F.col("start")), F.lit(0.0))
    players = counts.where("end IS NOT NULL AND player_id IS NOT NULL").groupBy("player_id").agg(
        F.sum("n").alias("n_passes"), F.sum(F.col("n") * gain).alias("threat")
    )
    return players, cells


def expected_threat_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players by the danger their passes created; the value of every pitch cell is written too."""
    players, cells = expected_threat(distinct_events(tables.match_events(spark, tables_dir)))
    saved(cells, "cell-values")
    return players
