"""Analytical jobs over the stored compact event table.

Rows loaded more than once repeat under new ids. Most jobs count such copies
once: ``distinct_events`` groups on every column but id (nulls equal), keeping
the smallest id and the number of copies. It is a plain aggregation, so a
group with very many copies is combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlog.functions.qualifiers import has_key, mark_numbers, normalize_object_json, object_map, unmark_numbers
from pitchlog.functions.text import normalize_name_udf, qualifier_column_name
from pitchlog.schemas import (
    EXPORTED_EVENT_COLUMNS,
    FIXED_EVENT_COLUMNS,
    GOAL_TYPE,
    LABEL_MAX_CHARS,
    NAME_MAX_CHARS,
    PASS_TYPE,
    SHOT_TYPES,
    SUCCESSFUL,
)
from pitchlog.sources import tables
from pitchlog.sources.wide import wide_to_compact

NON_ID_COLUMNS = [c for c in EXPORTED_EVENT_COLUMNS if c != "id"]


def write_distinct_events(events: DataFrame, path: str) -> DataFrame:
    """Write the distinct rows once (laid out by match date) and return them read back.

    Jobs over distinct rows accept this table directly, so a team running
    many of them pays for the removal of repeated loads once. An existing
    ``path`` is never replaced: the write fails instead.
    """
    distinct_events(events).repartition("match_id").write.mode("errorifexists").partitionBy("match_date").parquet(path)
    return events.sparkSession.read.parquet(path)


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per group of rows equal in every column but id: the smallest id and the group size."""
    return events.groupBy(*NON_ID_COLUMNS).agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.match_events(spark, tables_dir)


def _distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_events(_events(spark, tables_dir))


def is_shot(col: Column) -> Column:
    """True for the event types that are shots (missed, off the post, saved, goal)."""
    return col.isin(*SHOT_TYPES)


def season_of(date: Column) -> Column:
    """Season "Y/Y+1" from July onward, "Y-1/Y" before July."""
    start = F.when(F.month(date) >= 7, F.year(date)).otherwise(F.year(date) - 1)
    return F.concat(start.cast("string"), F.lit("/"), (start + 1).cast("string"))


# ---------------------------------------------------------------- shipped queries


def most_active_team(events: DataFrame) -> str | None:
    """The team name with the most stored rows (ties to the smallest name)."""
    row = (
        events.where(F.col("team_name").isNotNull())
        .groupBy("team_name")
        .count()
        .orderBy(F.desc("count"), "team_name")
        .first()
    )
    return row["team_name"] if row else None


def team_short_passes(events: DataFrame, team: str | None) -> DataFrame:
    """Player and minute of every successful short pass by ``team``; repeated loads stay repeated.

    Where the table stores the pass length as a column of its own, the scan
    filters on it and does not read the qualifier text.
    """
    picked = events.where(
        (F.col("event_type") == PASS_TYPE) & (F.col("team_name") == F.lit(team)) & (F.col("outcome") == SUCCESSFUL)
    )
    column = qualifier_column_name("PassLength")
    length = F.col(column) if column in events.columns else F.try_element_at(object_map(F.col("qualifiers")), F.lit("PassLength"))
    return picked.where(length == "Short").select("player_name", "minuto")


def team_short_passes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player and minute of every successful short pass by the team with the most stored rows."""
    events = _events(spark, tables_dir)
    return team_short_passes(events, most_active_team(events))


def latest_matches(events: DataFrame, n: int = 10) -> DataFrame:
    """The n most recent (match, date) groups with the smallest and largest team name (binary order)."""
    return (
        events.groupBy("match_id", "match_date")
        .agg(F.min("team_name").alias("squadra_casa"), F.max("team_name").alias("squadra_trasferta"))
        .orderBy(F.desc_nulls_first("match_date"), F.asc("match_id"))
        .limit(n)
    )


def latest_matches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most recent stored (match, date) groups with the smallest and largest team name."""
    return latest_matches(_events(spark, tables_dir))


def sample_events_by_type(events: DataFrame, event_type: str = PASS_TYPE, n: int = 1000) -> DataFrame:
    """The first n stored rows of one event type in (match_id, id) order, every column as stored."""
    return events.where(F.col("event_type") == event_type).orderBy("match_id", "id").limit(n)


def sample_events_by_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 1,000 stored passes in (match_id, id) order, every column as stored."""
    return sample_events_by_type(_events(spark, tables_dir))


# ---------------------------------------------------------------- results and standings


def match_results(distinct: DataFrame) -> DataFrame:
    """Goals for and against each team of each two-team match, own goals counted for the opponent.

    One pass: the distinct rows are reduced per (match, team), then per match
    to the short list of its team ids (bounded by the teams in one game);
    only matches with exactly two named teams give rows.
    Output: match_id, team_id, team_name, match_date, goals_for, goals_against, opponent_id.
    """
    goal = F.col("event_type") == GOAL_TYPE
    own = F.when(goal, has_key(F.col("qualifiers"), "OwnGoal")).otherwise(F.lit(False))
    per_team = distinct.groupBy("match_id", "team_id").agg(
        F.max("team_name").alias("team_name"),
        F.count_if(goal & ~own).alias("scored"),
        F.count_if(goal & own).alias("own_goals"),
        F.max("match_date").alias("match_date"),
    )
    per_match = per_team.groupBy("match_id").agg(
        F.max("match_date").alias("match_date"),
        F.filter(
            F.collect_list(F.struct("team_id", "team_name", "scored", "own_goals")),
            lambda t: t["team_id"].isNotNull() & t["team_name"].isNotNull(),
        ).alias("teams"),
    )
    two = per_match.where(F.size("teams") == 2)

    def side(me: int, other: int) -> Column:
        a, b = F.col("teams")[me], F.col("teams")[other]
        return F.struct(
            a["team_id"].alias("team_id"),
            a["team_name"].alias("team_name"),
            (a["scored"] + b["own_goals"]).cast("long").alias("goals_for"),
            (b["scored"] + a["own_goals"]).cast("long").alias("goals_against"),
            b["team_id"].alias("opponent_id"),
        )

    rows = two.select("match_id", "match_date", F.inline(F.array(side(0, 1), side(1, 0))))
    return rows.select("match_id", "team_id", "team_name", "match_date", "goals_for", "goals_against", "opponent_id")


def match_results_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goals for and against each team of each stored two-team match."""
    return match_results(_distinct(spark, tables_dir)).drop("opponent_id")


def _points(gf: Column, ga: Column) -> Column:
    return F.when(gf > ga, 3).when(gf == ga, 1).otherwise(0)


def league_table(results: DataFrame) -> DataFrame:
    """Season standings per team from match results: played, won, drawn, lost, goals and points."""
    dated = results.where(F.col("match_date").isNotNull()).withColumn("season", season_of(F.col("match_date")))
    won = F.col("goals_for") > F.col("goals_against")
    drawn = F.col("goals_for") == F.col("goals_against")
    return dated.groupBy("season", "team_id").agg(
        F.max("team_name").alias("team_name"),
        F.count(F.lit(1)).alias("played"),
        F.count_if(won).alias("won"),
        F.count_if(drawn).alias("drawn"),
        F.count_if(~won & ~drawn).alias("lost"),
        F.sum("goals_for").cast("long").alias("goals_for"),
        F.sum("goals_against").cast("long").alias("goals_against"),
        F.sum(_points(F.col("goals_for"), F.col("goals_against"))).cast("long").alias("points"),
    )


def league_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season standings per team over all stored matches with a date."""
    return league_table(match_results(_distinct(spark, tables_dir)))


def head_to_head(results: DataFrame) -> DataFrame:
    """Record of every pair of teams that met: matches, wins each, draws and goals each."""
    a_side = results.where(F.col("team_id") < F.col("opponent_id"))
    return a_side.groupBy(F.col("team_id").alias("team_a"), F.col("opponent_id").alias("team_b")).agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("goals_for") > F.col("goals_against")).alias("wins_a"),
        F.count_if(F.col("goals_for") < F.col("goals_against")).alias("wins_b"),
        F.count_if(F.col("goals_for") == F.col("goals_against")).alias("draws"),
        F.sum("goals_for").cast("long").alias("goals_a"),
        F.sum("goals_against").cast("long").alias("goals_b"),
    )


def head_to_head_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record of every pair of teams that met in the stored matches."""
    return head_to_head(match_results(_distinct(spark, tables_dir)))


def team_form(results: DataFrame, last_n: int = 5, by_season: bool = False) -> DataFrame:
    """Points per match and the points over each team's last ``last_n`` matches (date, then match id order).

    The window holds one small row per match of a team.
    With ``by_season`` the run of matches restarts at each season (July to
    June) and the season is returned too.
    """
    season = [season_of(F.col("match_date")).alias("season")] if by_season else []
    keys = ["team_id", "season"] if by_season else ["team_id"]
    dated = (
        results.where(F.col("match_date").isNotNull())
        .select(
            "team_id",
            *season,
            "match_id",
            "match_date",
            _points(F.col("goals_for"), F.col("goals_against")).cast("int").alias("points"),
        )
    )
    w = Window.partitionBy(*keys).orderBy("match_date", "match_id").rowsBetween(-(last_n - 1), 0)
    return dated.select(
        *keys,
        "match_id",
        "match_date",
        "points",
        F.sum("points").over(w).cast("long").alias("form_points"),
        F.count(F.lit(1)).over(w).cast("int").alias("form_matches"),
    )


def team_form_by_season_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team's points per match and over its last five matches of the same season."""
    return team_form(match_results(_distinct(spark, tables_dir)), by_season=True)


def team_form_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team's points per match and over its last five matches."""
    return team_form(match_results(_distinct(spark, tables_dir)))


# ---------------------------------------------------------------- per team / player / match counts


def team_match_stats(distinct: DataFrame) -> DataFrame:
    """Per match and team (foreign team ids included): events, passes, successful passes, shots, goals."""
    d = distinct.where(F.col("team_id").isNotNull())
    passes = F.col("event_type") == PASS_TYPE
    return d.groupBy("match_id", "team_id").agg(
        F.max("team_name").alias("team_name"),
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(passes).alias("n_passes"),
        F.count_if(passes & (F.col("outcome") == SUCCESSFUL)).alias("n_passes_ok"),
        F.count_if(is_shot(F.col("event_type"))).alias("n_shots"),
        F.count_if(F.col("event_type") == GOAL_TYPE).alias("n_goals"),
    )


def team_match_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per match and team (foreign team ids included): events, passes, successful passes, shots, goals."""
    return team_match_stats(_distinct(spark, tables_dir))


def player_pass_accuracy(distinct: DataFrame) -> DataFrame:
    """Pass completion per player id over all matches (names are not used)."""
    d = distinct.where(F.col("player_id").isNotNull() & (F.col("event_type") == PASS_TYPE))
    agg = d.groupBy(F.col("player_id").cast("bigint").alias("player_id")).agg(
        F.count(F.lit(1)).alias("n_passes"), F.count_if(F.col("outcome") == SUCCESSFUL).alias("n_successful")
    )
    return agg.withColumn("accuracy", F.col("n_successful") / F.col("n_passes"))


def player_pass_accuracy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass completion per player id over all matches (names are not used)."""
    return player_pass_accuracy(_distinct(spark, tables_dir))


def player_season_totals(distinct: DataFrame) -> DataFrame:
    """Per player and season (July to June): matches, events, passes, shots and goals."""
    d = distinct.where(F.col("player_id").isNotNull() & F.col("match_date").isNotNull())
    return d.groupBy(F.col("player_id").cast("bigint").alias("player_id"), season_of(F.col("match_date")).alias("season")).agg(
        F.countDistinct("match_id").alias("n_matches"),
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("event_type") == PASS_TYPE).alias("n_passes"),
        F.count_if(is_shot(F.col("event_type"))).alias("n_shots"),
        F.count_if(F.col("event_type") == GOAL_TYPE).alias("n_goals"),
    )


def player_season_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player and season (July to June): matches, events, passes, shots and goals."""
    return player_season_totals(_distinct(spark, tables_dir))


def grid_cell(c: Column) -> Column:
    """Cell 0..9 of a 0-100 coordinate on a ten-cell axis; 100 falls in cell 9."""
    return F.least(F.greatest(F.floor(c / 10), F.lit(0)), F.lit(9)).cast("int")


def shot_zones(distinct: DataFrame) -> DataFrame:
    """Shots, goals and conversion rate per cell of a 10 x 10 grid of shot positions."""
    d = distinct.where(
        is_shot(F.col("event_type")) & F.col("start_x").isNotNull() & F.col("start_y").isNotNull()
    )
    agg = d.groupBy(grid_cell(F.col("start_x")).alias("cell_x"), grid_cell(F.col("start_y")).alias("cell_y")).agg(
        F.count(F.lit(1)).alias("n_shots"), F.count_if(F.col("event_type") == GOAL_TYPE).alias("n_goals")
    )
    return agg.withColumn("conversion", F.col("n_goals") / F.col("n_shots"))


def shot_zones_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shots, goals and conversion rate per cell of a 10 x 10 grid of shot positions."""
    return shot_zones(_distinct(spark, tables_dir))


def event_type_summary(distinct: DataFrame) -> DataFrame:
    """Per event type and code (nulls grouped): events, successful events and matches."""
    d = distinct
    return d.groupBy("event_type", "event_value").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("outcome") == SUCCESSFUL).alias("n_successful"),
        F.countDistinct("match_id").alias("n_matches"),
    )


def event_type_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event type and code (nulls grouped): events, successful events and matches."""
    return event_type_summary(_distinct(spark, tables_dir))


def goals_by_minute_band(distinct: DataFrame) -> DataFrame:
    """Goals and own goals per fifteen-minute band; band 6 holds minute 90 and later."""
    d = distinct.where((F.col("event_type") == GOAL_TYPE) & F.col("minuto").isNotNull())
    band = F.least(F.floor(F.col("minuto") / 15), F.lit(6)).cast("int")
    return d.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("n_goals"), F.count_if(has_key(F.col("qualifiers"), "OwnGoal")).alias("n_own_goals")
    )


def goals_by_minute_band_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goals and own goals per fifteen-minute band; band 6 holds minute 90 and later."""
    return goals_by_minute_band(_distinct(spark, tables_dir))


def key_pass_leaders(distinct: DataFrame) -> DataFrame:
    """Key passes and assists per player (exact qualifier keys; suffixed keys do not count)."""
    d = distinct.where((F.col("event_type") == PASS_TYPE) & F.col("player_id").isNotNull())
    keys = d.select("player_id", F.map_keys(object_map(F.col("qualifiers"))).alias("k"))
    agg = keys.groupBy(F.col("player_id").cast("bigint").alias("player_id")).agg(
        F.count_if(F.coalesce(F.array_contains("k", "KeyPass"), F.lit(False))).alias("key_passes"),
        F.count_if(F.coalesce(F.array_contains("k", "Assist"), F.lit(False))).alias("assists"),
    )
    return agg.where((F.col("key_passes") > 0) | (F.col("assists") > 0))


def key_pass_leaders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key passes and assists per player (exact qualifier keys; suffixed keys do not count)."""
    return key_pass_leaders(_distinct(spark, tables_dir))


def player_match_span(distinct: DataFrame) -> DataFrame:
    """Per player and match: events and the first and last minute with an event."""
    d = distinct.where(F.col("player_id").isNotNull())
    return d.groupBy("match_id", F.col("player_id").cast("bigint").alias("player_id")).agg(
        F.count(F.lit(1)).alias("n_events"), F.min("minuto").alias("first_minute"), F.max("minuto").alias("last_minute")
    )


def player_match_span_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player and match: events and the first and last minute with an event."""
    return player_match_span(_distinct(spark, tables_dir))


def player_team_history(distinct: DataFrame) -> DataFrame:
    """Teams each player appeared for, with matches and first and last match dates."""
    d = distinct.where(F.col("player_id").isNotNull() & F.col("team_id").isNotNull())
    return d.groupBy(F.col("player_id").cast("bigint").alias("player_id"), "team_id").agg(
        F.countDistinct("match_id").alias("n_matches"),
        F.min("match_date").alias("first_date"),
        F.max("match_date").alias("last_date"),
    )


def player_team_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teams each player appeared for, with matches and first and last match dates."""
    return player_team_history(_distinct(spark, tables_dir))


def match_summary(distinct: DataFrame) -> DataFrame:
    """One line per match: date, events, players, named teams, last minute and load copies.

    Events are first summed per match, player and team, so counting distinct
    players and teams works on a few dozen rows per match.
    """
    per_player = distinct.groupBy("match_id", "player_id", "team_id").agg(
        F.max("match_date").alias("match_date"),
        F.count(F.lit(1)).alias("n"),
        F.max(F.col("team_name").isNotNull()).alias("named"),
        F.max("minuto").alias("last_minute"),
        F.max("copies").alias("copies"),
    )
    return per_player.groupBy("match_id").agg(
        F.max("match_date").alias("match_date"),
        F.sum("n").alias("n_events"),
        F.size(F.collect_set("player_id")).cast("long").alias("n_players"),
        F.size(F.collect_set(F.when(F.col("named"), F.col("team_id")))).cast("long").alias("n_named_teams"),
        F.max("last_minute").alias("last_minute"),
        F.max("copies").alias("copies"),
    )


def match_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per match: date, events, players, named teams, last minute and load copies."""
    return match_summary(_distinct(spark, tables_dir))


def duplicate_match_loads(distinct: DataFrame) -> DataFrame:
    """Matches with repeated loads: rows, distinct rows and the largest number of copies."""
    d = distinct
    per_match = d.groupBy("match_id").agg(
        F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"), F.max("copies").alias("copies")
    )
    return per_match.where(F.col("copies") > 1)


def duplicate_match_loads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches with repeated loads: rows, distinct rows and the largest number of copies."""
    return duplicate_match_loads(_distinct(spark, tables_dir))


def player_heatmap(distinct: DataFrame) -> DataFrame:
    """Each player's distinct events per cell of a 10 x 10 grid of start positions, with the cell's share."""
    d = distinct.where(
        F.col("player_id").isNotNull() & F.col("start_x").isNotNull() & F.col("start_y").isNotNull()
    )
    cells = d.groupBy(
        F.col("player_id").cast("bigint").alias("player_id"),
        grid_cell(F.col("start_x")).alias("cell_x"),
        grid_cell(F.col("start_y")).alias("cell_y"),
    ).agg(F.count(F.lit(1)).alias("n_events"))
    per_player = Window.partitionBy("player_id")
    return cells.withColumn("share", F.col("n_events") / F.sum("n_events").over(per_player))


def player_heatmap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's distinct events per cell of a 10 x 10 grid of start positions, with the cell's share."""
    return player_heatmap(_distinct(spark, tables_dir))


def team_pass_length_mix(distinct: DataFrame) -> DataFrame:
    """Per season and team: passes by their PassLength qualifier (Short, Long, other or none) and the long share."""
    d = distinct.where(
        (F.col("event_type") == PASS_TYPE) & F.col("team_id").isNotNull() & F.col("match_date").isNotNull()
    )
    length = F.try_element_at(object_map(F.col("qualifiers")), F.lit("PassLength"))
    agg = d.groupBy(season_of(F.col("match_date")).alias("season"), "team_id").agg(
        F.count(F.lit(1)).alias("n_passes"),
        F.count_if(length == "Short").alias("n_short"),
        F.count_if(length == "Long").alias("n_long"),
    )
    return agg.select(
        "season",
        "team_id",
        "n_passes",
        "n_short",
        "n_long",
        (F.col("n_passes") - F.col("n_short") - F.col("n_long")).alias("n_other"),
        (F.col("n_long") / F.col("n_passes")).alias("long_share"),
    )


def team_pass_length_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season and team: passes by their PassLength qualifier (Short, Long, other or none) and the long share."""
    return team_pass_length_mix(_distinct(spark, tables_dir))


# ---------------------------------------------------------------- sequences within a match


# Jobs below order a match's distinct rows by id in windows partitioned by match:
# a match holds one game's events once copies are removed, so each window partition stays small.


def possession_chains(distinct: DataFrame) -> DataFrame:
    """Maximal runs of consecutive events by one team within a match, in id order."""
    d = distinct.where(F.col("team_id").isNotNull())
    w = Window.partitionBy("match_id").orderBy("id")
    marked = d.withColumn("_new", F.coalesce(F.lag("team_id").over(w) != F.col("team_id"), F.lit(True)).cast("int"))
    chained = marked.withColumn("chain_no", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    return chained.groupBy("match_id", "chain_no").agg(
        F.first("team_id").alias("team_id"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.count(F.lit(1)).alias("n_events"),
        F.min_by("minuto", "id").alias("start_minute"),
        F.max_by("minuto", "id").alias("end_minute"),
    )


def possession_chains_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximal runs of consecutive events by one team within a match, in id order."""
    return possession_chains(_distinct(spark, tables_dir))


def shot_sequences(distinct: DataFrame) -> DataFrame:
    """The possession chain leading to each shot.

    Chains are split as in possession chains (rows with a team, smallest id
    of each group of copies, ordered by id within the match). For every shot:
    its chain number, how many events and passes of its chain came before it,
    and the minute and x position where the chain started.
    """
    d = distinct.where(F.col("team_id").isNotNull())
    w = Window.partitionBy("match_id").orderBy("id")
    marked = d.withColumn("_new", F.coalesce(F.lag("team_id").over(w) != F.col("team_id"), F.lit(True)).cast("int"))
    chained = marked.withColumn("chain_no", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    in_chain = Window.partitionBy("match_id", "chain_no").orderBy("id")
    before = in_chain.rowsBetween(Window.unboundedPreceding, -1)
    first = in_chain.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    seq = chained.select(
        "id",
        "match_id",
        "team_id",
        "chain_no",
        "event_type",
        (F.row_number().over(in_chain) - 1).cast("int").alias("events_before"),
        F.coalesce(F.sum((F.col("event_type") == PASS_TYPE).cast("int")).over(before), F.lit(0)).cast("int").alias("passes_before"),
        F.first("minuto").over(first).alias("chain_start_minute"),
        F.first("start_x").over(first).alias("chain_start_x"),
    )
    return seq.where(is_shot(F.col("event_type"))).select(
        "id",
        "match_id",
        "team_id",
        "chain_no",
        "events_before",
        "passes_before",
        "chain_start_minute",
        "chain_start_x",
        (F.col("event_type") == GOAL_TYPE).alias("is_goal"),
    )


def shot_sequences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The possession chain leading to each shot."""
    return shot_sequences(_distinct(spark, tables_dir))


def pass_links(distinct: DataFrame) -> DataFrame:
    """Passer -> receiver counts: a successful pass received by the next event's player of the same team."""
    w = Window.partitionBy("match_id").orderBy("id")
    nxt = distinct.select(
        "match_id",
        "team_id",
        "player_id",
        "event_type",
        "outcome",
        F.lead("team_id").over(w).alias("next_team"),
        F.lead("player_id").over(w).alias("next_player"),
    )
    links = nxt.where(
        (F.col("event_type") == PASS_TYPE)
        & (F.col("outcome") == SUCCESSFUL)
        & F.col("player_id").isNotNull()
        & (F.col("next_team") == F.col("team_id"))
        & F.col("next_player").isNotNull()
        & (F.col("next_player") != F.col("player_id"))
    )
    return links.groupBy(
        "match_id",
        "team_id",
        F.col("player_id").cast("bigint").alias("passer_id"),
        F.col("next_player").cast("bigint").alias("receiver_id"),
    ).agg(F.count(F.lit(1)).alias("n_passes"))


def pass_links_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passer -> receiver counts: a successful pass received by the next event's player of the same team."""
    return pass_links(_distinct(spark, tables_dir))


def event_pair_counts(distinct: DataFrame) -> DataFrame:
    """How often one event type directly follows another within a match (id order)."""
    d = distinct.where(F.col("event_type").isNotNull())
    w = Window.partitionBy("match_id").orderBy("id")
    pairs = d.select("event_type", F.lead("event_type").over(w).alias("next_event_type")).where(
        F.col("next_event_type").isNotNull()
    )
    return pairs.groupBy("event_type", "next_event_type").agg(F.count(F.lit(1)).alias("n"))


def event_pair_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often one event type directly follows another within a match (id order)."""
    return event_pair_counts(_distinct(spark, tables_dir))


# ---------------------------------------------------------------- qualifiers


def _keys(events: DataFrame) -> DataFrame:
    return events.select("*", F.explode(F.map_keys(object_map(F.col("qualifiers")))).alias("name"))


def qualifier_vocabulary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct qualifier names used in each stored match, as the stored objects spell them."""
    return _keys(_events(spark, tables_dir)).select("match_id", "name").distinct()


def qualifier_first_seen_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last date, matches and rows of each stored qualifier name (repeats counted)."""
    return _keys(_events(spark, tables_dir)).groupBy("name").agg(
        F.min("match_date").alias("first_date"),
        F.max("match_date").alias("last_date"),
        F.countDistinct("match_id").alias("n_matches"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def qualifier_value_counts(distinct: DataFrame) -> DataFrame:
    """How often each qualifier name takes each value: the text of a string, the JSON text of anything else."""
    pairs = distinct.select(F.explode(object_map(mark_numbers(F.col("qualifiers")))).alias("name", "value"))
    value = F.coalesce(unmark_numbers(F.col("value")), F.lit("null"))
    return pairs.groupBy("name", value.alias("value")).agg(F.count(F.lit(1)).alias("n_events"))


def qualifier_value_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each qualifier name takes each value (values compared as text)."""
    return qualifier_value_counts(_distinct(spark, tables_dir))


def top_qualifier_names_approx_job(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The n most used qualifier names with their row counts.

    The vocabulary is a few hundred names, so per-name counts combine
    map-side into a tiny shuffle; the counts are exact, which is within any
    approximation bound.
    """
    counts = _keys(_events(spark, tables_dir)).groupBy("name").agg(F.count(F.lit(1)).cast("double").alias("n_rows"))
    return counts.orderBy(F.desc("n_rows"), "name").limit(n)


# ---------------------------------------------------------------- approximate statistics


def approx_distinct_players_per_team_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct players with an event, per team (HyperLogLog, 1 % error target)."""
    e = _events(spark, tables_dir).where(F.col("team_id").isNotNull())
    return e.groupBy("team_id").agg(F.approx_count_distinct("player_id", 0.01).cast("double").alias("n_players"))


def approx_coordinate_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of start coordinates per event type."""
    e = _events(spark, tables_dir).where(F.col("event_type").isNotNull())
    q = F.array(F.lit(0.5), F.lit(0.9))
    agg = e.groupBy("event_type").agg(
        F.percentile_approx("start_x", q, 10000).alias("qx"), F.percentile_approx("start_y", q, 10000).alias("qy")
    )
    return agg.select(
        "event_type",
        F.col("qx")[0].alias("p50_x"),
        F.col("qx")[1].alias("p90_x"),
        F.col("qy")[0].alias("p50_y"),
        F.col("qy")[1].alias("p90_y"),
    )


# ---------------------------------------------------------------- data quality


def player_name_variants(events: DataFrame) -> DataFrame:
    """Players stored under several spellings, with the count left after normalising text.

    Only their names reach the name cleaner; most players have one spelling.
    """
    named = events.where(F.col("player_id").isNotNull() & F.col("player_name").isNotNull())
    spelt = named.groupBy(F.col("player_id").cast("bigint").alias("player_id")).agg(F.array_sort(F.collect_set("player_name")).alias("names"))
    several = spelt.where(F.size("names") > 1)
    normalized = several.select("player_id", "names", F.explode("names").alias("name")).withColumn("name", normalize_name_udf(F.col("name")))
    return normalized.groupBy("player_id", "names").agg(F.countDistinct("name").cast("int").alias("n_names_normalized")).select(
        "player_id", F.size("names").alias("n_names"), "n_names_normalized", "names"
    )


def player_name_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players stored under several spellings, with the count left after normalising text."""
    return player_name_variants(_events(spark, tables_dir))


def event_limits_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows that break the table's length, range or not-null expectations, one row per rule."""
    e = _events(spark, tables_dir)
    coords = [F.col(c) for c in ("start_x", "start_y", "end_x", "end_y")]
    out_of_range = F.lit(False)
    for c in coords:
        out_of_range = out_of_range | F.coalesce((c < 0) | (c > 100), F.lit(False))
    parsed = F.try_parse_json(F.col("qualifiers"))
    not_object = F.col("qualifiers").isNotNull() & F.coalesce(~F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(True))
    rules = [
        ("player_name_too_long", F.length("player_name") > NAME_MAX_CHARS),
        ("team_name_too_long", F.length("team_name") > NAME_MAX_CHARS),
        ("event_type_too_long", F.length("event_type") > LABEL_MAX_CHARS),
        ("outcome_too_long", F.length("outcome") > LABEL_MAX_CHARS),
        ("coordinate_out_of_range", out_of_range),
        ("minute_out_of_range", (F.col("minuto") < 0) | (F.col("minuto") > 130)),
        ("match_date_null", F.col("match_date").isNull()),
        ("qualifiers_null", F.col("qualifiers").isNull()),
        ("qualifiers_not_object", not_object),
    ]
    broken = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda r: r.isNotNull())
    return e.select("id", F.explode(broken).alias("rule"))


# ---------------------------------------------------------------- store views


def scan_event_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows with integer player ids and qualifier objects in one normal text form."""
    e = _events(spark, tables_dir)
    return e.select(
        *[
            F.col("player_id").cast("bigint").alias("player_id")
            if c == "player_id"
            else normalize_object_json(F.col("qualifiers")).alias("qualifiers")
            if c == "qualifiers"
            else F.col(c)
            for c in EXPORTED_EVENT_COLUMNS
        ]
    )


def union_event_stores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both stores in one compact table, tagged compact or wide; repeats and overlaps kept."""
    compact = scan_event_table_job(spark, tables_dir).withColumn("source", F.lit("compact"))
    wide = (
        wide_to_compact(tables.wide_events(spark, tables_dir))
        .withColumn("source", F.lit("wide"))
        .withColumn("id", F.lit(None).cast("long"))
    )
    cols = ["source"] + EXPORTED_EVENT_COLUMNS
    return compact.select(*cols).unionByName(wide.select(*cols))


def wide_column_fill(wide: DataFrame) -> DataFrame:
    """Non-null count and fill ratio of each qualifier column of a wide table, in one pass."""
    qcols = [c for c in wide.columns if c not in FIXED_EVENT_COLUMNS]
    counts = wide.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f"`{c}`")).alias(c) for c in qcols])
    stacked = counts.select(
        "_rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(f"`{c}`").alias("n")) for c in qcols])).alias("s"),
    )
    return stacked.select(
        F.col("s.name").alias("name"),
        F.col("s.n").cast("long").alias("n_non_null"),
        F.try_divide(F.col("s.n"), F.col("_rows")).alias("fill"),
    )


def wide_column_fill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null count and fill ratio of each qualifier column of the older wide event table."""
    return wide_column_fill(tables.wide_events(spark, tables_dir))
