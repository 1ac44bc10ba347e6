"""Network and model jobs over stored events: pass-network centrality, expected goals,
playing-style clusters and similar players."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlog.functions.qualifiers import object_map
from pitchlog.operators.vocabulary import collect_vocabulary
from pitchlog.plans.stored import distinct_events, is_shot, pass_links, season_of
from pitchlog.schemas import GOAL_TYPE
from pitchlog.session import saved
from pitchlog.sources import tables

# ---------------------------------------------------------------- pass-network PageRank

DAMPING = 0.85


def pagerank_of_edges(src: np.ndarray, dst: np.ndarray, weight: np.ndarray, n: int, tol: float = 1e-15, max_iter: int = 10_000) -> np.ndarray:
    """Stationary weighted PageRank with uniform teleport; nodes without out-edges spread evenly."""
    out_weight = np.bincount(src, weights=weight, minlength=n)
    share = weight / out_weight[src]
    dangling = out_weight == 0
    rank = np.full(n, 1.0 / n)
    for _ in range(max_iter):
        inflow = np.bincount(dst, weights=rank[src] * share, minlength=n)
        new = (1 - DAMPING) / n + DAMPING * (inflow + rank[dangling].sum() / n)
        if np.abs(new - rank).sum() < tol:
            return new
        rank = new
    return rank


def _team_pagerank(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
    players = np.unique(np.concatenate([pdf["passer_id"].to_numpy(), pdf["receiver_id"].to_numpy()]))
    index = {p: i for i, p in enumerate(players)}
    src = pdf["passer_id"].map(index).to_numpy()
    dst = pdf["receiver_id"].map(index).to_numpy()
    rank = pagerank_of_edges(src, dst, pdf["n_passes"].to_numpy(dtype=float), len(players))
    return pd.DataFrame({"season": key[1] if len(key) > 1 else None, "team_id": key[0], "player_id": players, "rank": rank})


def pass_network_rank(links: DataFrame, by_season: bool = False) -> DataFrame:
    """PageRank of each team's players in its pass network summed over all matches, or over those of each ``season``.

    Edges are aggregated per (team, passer, receiver) first, so each team's
    group holds at most one row per pair of its players: bounded by squad
    sizes, not by the number of matches stored.
    """
    keys = ["team_id", "season"] if by_season else ["team_id"]
    edges = links.groupBy(*keys, "passer_id", "receiver_id").agg(F.sum("n_passes").alias("n_passes"))
    ranks = edges.groupBy(*keys).applyInPandas(_team_pagerank, "season STRING, team_id INT, player_id BIGINT, rank DOUBLE")
    return ranks if by_season else ranks.drop("season")


def pass_network_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of each team's players in its pass network over all stored matches."""
    return pass_network_rank(pass_links(distinct_events(tables.match_events(spark, tables_dir))))


def pass_network_rank_by_season_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of each team's players in its pass network, season by season; undated matches are left out."""
    events = tables.match_events(spark, tables_dir)
    dates = events.groupBy("match_id").agg(F.max("match_date").alias("match_date")).where("match_date IS NOT NULL")
    seasons = dates.select("match_id", season_of(F.col("match_date")).alias("season"))
    return pass_network_rank(pass_links(distinct_events(events)).join(seasons, "match_id"), by_season=True)


# ---------------------------------------------------------------- expected goals

# Qualifiers describing how a chance arose (never how the shot ended), used as 0/1 features.
SHOT_CONTEXT_QUALIFIERS = [
    "BigChance",
    "Penalty",
    "FromCorner",
    "SetPiece",
    "FastBreak",
    "RegularPlay",
    "Volley",
    "FirstTouch",
    "IndividualPlay",
    "Assisted",
    "DirectFreekick",
]
PITCH_LENGTH_M, PITCH_WIDTH_M, GOAL_WIDTH_M = 105.0, 68.0, 7.32


def shot_features(shots: DataFrame) -> DataFrame:
    """Distance and opening angle to goal (metres, radians), position, body part and chance context."""
    dx = (F.lit(100.0) - F.col("start_x")) * (PITCH_LENGTH_M / 100)
    dy = (F.col("start_y") - F.lit(50.0)) * (PITCH_WIDTH_M / 100)
    q = object_map(F.col("qualifiers"))
    half = GOAL_WIDTH_M / 2
    angle = F.atan2(F.lit(GOAL_WIDTH_M) * F.abs(dx), dx * dx + dy * dy - F.lit(half * half))
    angle = F.when(angle < 0, angle + F.lit(math.pi)).otherwise(angle)
    cols = [
        F.sqrt(dx * dx + dy * dy).alias("f_distance"),
        angle.alias("f_angle"),
        F.col("start_x").alias("f_x"),
        F.abs(F.col("start_y") - 50).alias("f_off_centre"),
        (F.coalesce(F.try_element_at(q, F.lit("BodyPart")), F.lit("")) == "Head").cast("double").alias("f_head"),
    ] + [
        F.coalesce(F.map_contains_key(q, F.lit(name)), F.lit(False)).cast("double").alias(f"f_{name}")
        for name in SHOT_CONTEXT_QUALIFIERS
    ]
    return shots.select("*", *cols)


def expected_goals(events: DataFrame) -> DataFrame:
    """Fit a logistic model of goal probability on all distinct shots and score each one."""
    return expected_goals_of_distinct(distinct_events(events))


def expected_goals_of_distinct(distinct: DataFrame) -> DataFrame:
    """expected_goals over rows that are already distinct (one per group of copies, smallest id)."""
    d = distinct
    shots = d.where(is_shot(F.col("event_type")) & F.col("start_x").isNotNull() & F.col("start_y").isNotNull())
    shots = shot_features(shots).withColumn("label", (F.col("event_type") == GOAL_TYPE).cast("double"))
    shots = saved(shots, "shots")
    feature_cols = [c for c in shots.columns if c.startswith("f_")]
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=feature_cols, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.0, maxIter=200, tol=1e-10),
        ]
    ).fit(shots)
    scored = model.transform(shots)
    return scored.select("id", vector_to_array("probability")[1].alias("xg"))


def expected_goals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goal probability of every distinct stored shot from a model fitted on all of them."""
    return expected_goals(tables.match_events(spark, tables_dir))


# ---------------------------------------------------------------- playing styles


def event_mix(events: DataFrame, min_rows: int = 1) -> DataFrame:
    """Per player: row count, mean start position and share of each event type (one column per type).

    Distinct rows are reduced once to (player, event type) counts, a table
    bounded by players times the event-type vocabulary; shares and the type
    list come from that small table.
    """
    return event_mix_of_distinct(distinct_events(events), min_rows)


def event_mix_of_distinct(distinct: DataFrame, min_rows: int = 1) -> DataFrame:
    """event_mix over rows that are already distinct."""
    d = distinct.where(F.col("player_id").isNotNull() & F.col("event_type").isNotNull())
    per_type = saved(
        d.groupBy(F.col("player_id").cast("bigint").alias("player_id"), "event_type")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("start_x").alias("sx"),
            F.count("start_x").alias("nx"),
            F.sum("start_y").alias("sy"),
            F.count("start_y").alias("ny"),
        ),
        "event-mix",
    )
    types = collect_vocabulary(per_type.select("event_type"))
    totals = per_type.groupBy("player_id").agg(
        F.sum("n").alias("n_events"),
        (F.sum("sx") / F.sum("nx")).alias("avg_x"),
        (F.sum("sy") / F.sum("ny")).alias("avg_y"),
        F.map_from_entries(F.collect_list(F.struct("event_type", "n"))).alias("_counts"),
    )
    totals = totals.where(F.col("n_events") >= min_rows)
    shares = [
        (F.coalesce(F.try_element_at("_counts", F.lit(t)), F.lit(0)) / F.col("n_events")).alias(f"share_{t}") for t in types
    ]
    return totals.select("player_id", "n_events", "avg_x", "avg_y", *shares)


def player_style_clusters(events: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """k-means over every player's event-type shares and mean pitch position (standardised)."""
    mix = event_mix(events).na.fill(0.0)
    feature_cols = [c for c in mix.columns if c.startswith("share_")] + ["avg_x", "avg_y"]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=feature_cols, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
        ]
    )
    model = pipeline.fit(mix)
    return model.transform(mix).select(
        "player_id", F.col("cluster").cast("int").alias("cluster"), "n_events", "avg_x", "avg_y"
    )


def player_style_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Playing-style cluster of every player from event-type mix and position."""
    return player_style_clusters(tables.match_events(spark, tables_dir))


# ---------------------------------------------------------------- similar players

SIMILAR_TOP_K = 5
BLOCK_ROWS = 2_000


def _best_k(ids_from, ids_to, sims, k):
    """For each row, the k best columns by similarity then smaller id, skipping a row's own id."""
    out = []
    sims = np.where(ids_from[:, None] == ids_to[None, :], -np.inf, sims)
    for i, pid in enumerate(ids_from):
        order = np.lexsort((ids_to, -sims[i]))
        chosen = [j for j in order[: k + 1] if np.isfinite(sims[i, j])][:k]
        out.extend((int(pid), int(ids_to[j]), float(sims[i, j])) for j in chosen)
    return out


def _top_k_block_pair(pdf_iter, k: int):
    """Candidates of one unordered pair of blocks: each side's k best in the other (both ways)."""
    for pdf in pdf_iter:
        out = []
        for _, row in pdf.iterrows():
            a_ids, b_ids = np.asarray(row["a_ids"]), np.asarray(row["b_ids"])
            sims = np.vstack(row["a_vecs"]) @ np.vstack(row["b_vecs"]).T
            out.extend(_best_k(a_ids, b_ids, sims, k))
            if row["a_block"] != row["b_block"]:
                out.extend(_best_k(b_ids, a_ids, sims.T, k))
        yield pd.DataFrame(out, columns=["player_id", "other_player_id", "similarity"])


def similar_players(events: DataFrame, min_rows: int = 200, k: int = SIMILAR_TOP_K) -> DataFrame:
    """For each player with at least ``min_rows`` distinct rows, the k most similar others by
    cosine similarity of event-type shares (ties to the smaller id).

    Exact: players are split into blocks of about BLOCK_ROWS; every unordered
    pair of blocks meets once in one task, which multiplies the two
    unit-vector blocks and keeps only each player's k best in the other
    block, both ways. No per-pair rows are ever materialised, and the final
    merge sees at most k candidates per block.
    """
    mix = event_mix(events, min_rows)
    share_cols = [c for c in mix.columns if c.startswith("share_")]
    vec = F.array(*[F.col(c).cast("double") for c in share_cols])
    norm = F.sqrt(F.aggregate(vec, F.lit(0.0), lambda acc, x: acc + x * x))
    unit = mix.select("player_id", F.transform(vec, lambda x: x / norm).alias("v"))
    n = unit.count()
    n_blocks = max(1, math.ceil(n / BLOCK_ROWS))
    blocks = (
        unit.withColumn("block", F.pmod(F.xxhash64("player_id"), F.lit(n_blocks)))
        .groupBy("block")
        .agg(F.collect_list("player_id").alias("ids"), F.collect_list("v").alias("vecs"))
    )
    partners = F.explode(F.sequence(F.col("block"), F.lit(n_blocks - 1).cast("bigint")))
    left = blocks.select(F.col("block").alias("a_block"), F.col("ids").alias("a_ids"), F.col("vecs").alias("a_vecs"), partners.alias("b_block"))
    right = blocks.select(F.col("block").alias("b_block"), F.col("ids").alias("b_ids"), F.col("vecs").alias("b_vecs"))
    pairs = left.join(right, "b_block").repartition(max(1, n_blocks * (n_blocks + 1) // 2))
    candidates = pairs.mapInPandas(
        lambda it: _top_k_block_pair(it, k), "player_id BIGINT, other_player_id BIGINT, similarity DOUBLE"
    )
    w = Window.partitionBy("player_id").orderBy(F.desc("similarity"), "other_player_id")
    ranked = candidates.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("player_id", "rank", "other_player_id", "similarity")


def similar_players_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each player with at least 200 distinct rows, the five most similar by event-type mix."""
    return similar_players(tables.match_events(spark, tables_dir))
