import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pitchlog.plans import models, stored
from pitchlog.plans.models import pagerank_of_edges
from pitchlog.sources import tables


def _dense_pagerank(src, dst, w, n, d=0.85):
    m = np.zeros((n, n))
    for s, t, x in zip(src, dst, w):
        m[s, t] += x
    out = m.sum(axis=1)
    p = np.where(out[:, None] > 0, m / np.where(out[:, None] > 0, out[:, None], 1), 1.0 / n)
    a = np.eye(n) - d * p.T
    return np.linalg.solve(a, np.full(n, (1 - d) / n))


def test_pagerank_matches_exact_solution():
    rng = np.random.default_rng(3)
    n = 12
    src = rng.integers(0, n - 2, 40)
    dst = rng.integers(0, n, 40)
    keep = src != dst
    src, dst, w = src[keep], dst[keep], rng.integers(1, 9, keep.sum()).astype(float)
    got = pagerank_of_edges(src, dst, w, n)
    assert np.allclose(got, _dense_pagerank(src, dst, w, n), atol=1e-12)
    assert abs(got.sum() - 1) < 1e-12


def test_pass_network_rank_sums_to_one_per_team(spark, data_root):
    ranks = models.pass_network_rank_job(spark, os.path.join(data_root, "sf0.01")).toPandas()
    sums = ranks.groupby("team_id")["rank"].sum()
    assert np.allclose(sums.to_numpy(), 1.0)


def _auc(scores, labels):
    order = np.argsort(scores, kind="mergesort")
    ranks = pd.Series(scores[order]).rank().to_numpy()
    pos = labels[order] == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_expected_goals_quality(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    xg = models.expected_goals_job(spark, tables_dir)
    events = tables.match_events(spark, tables_dir)
    labels = stored.distinct_events(events).select("id", (F.col("event_type") == "Goal").cast("int").alias("goal"))
    joined = xg.join(labels, "id").toPandas()
    assert joined["id"].is_unique and joined["xg"].between(0, 1).all()
    assert _auc(joined["xg"].to_numpy(), joined["goal"].to_numpy()) >= 0.70
    assert abs(joined["xg"].mean() - joined["goal"].mean()) <= 0.02


def _brute_similar(mix: pd.DataFrame, k=5):
    share = mix[[c for c in mix.columns if c.startswith("share_")]].to_numpy()
    unit = share / np.linalg.norm(share, axis=1, keepdims=True)
    ids = mix["player_id"].to_numpy()
    sims = unit @ unit.T
    out = {}
    for i, pid in enumerate(ids):
        cand = sorted(((-sims[i, j], ids[j]) for j in range(len(ids)) if j != i))[:k]
        out[pid] = [(int(o), -s) for s, o in cand]
    return out


def test_similar_players_match_brute_force(spark, data_root, monkeypatch):
    tables_dir = os.path.join(data_root, "sf0.1")
    events = tables.match_events(spark, tables_dir)
    monkeypatch.setattr(models, "BLOCK_ROWS", 7)
    got = models.similar_players(events, min_rows=200).toPandas()
    mix = models.event_mix(events, 200).na.fill(0.0).toPandas()
    want = _brute_similar(mix)
    assert set(got["player_id"]) == set(want)
    for pid, grp in got.sort_values("rank").groupby("player_id"):
        pairs = list(zip(grp["other_player_id"], grp["similarity"]))
        assert [p for p, _ in pairs] == [p for p, _ in want[pid]]
        assert np.allclose([s for _, s in pairs], [s for _, s in want[pid]])


def test_style_clusters_cover_every_player(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    clusters = models.player_style_clusters_job(spark, tables_dir).toPandas()
    assert clusters["player_id"].is_unique and clusters["cluster"].between(0, 5).all()
    events = tables.match_events(spark, tables_dir).where("player_id IS NOT NULL AND event_type IS NOT NULL")
    assert len(clusters) == events.select("player_id").distinct().count()


def test_approximate_counts_within_bounds(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.1")
    events = tables.match_events(spark, tables_dir)
    approx = stored.approx_distinct_players_per_team_job(spark, tables_dir).toPandas().set_index("team_id")["n_players"]
    exact = (
        events.where("team_id IS NOT NULL").groupBy("team_id").agg(F.countDistinct("player_id").alias("n")).toPandas()
    ).set_index("team_id")["n"]
    assert set(approx.index) == set(exact.index)
    approx = approx.reindex(exact.index)
    assert ((approx - exact).abs() <= 0.05 * exact).all()


def test_approximate_quantiles_within_bounds(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    q = stored.approx_coordinate_quantiles_job(spark, tables_dir).toPandas().set_index("event_type")
    values = tables.match_events(spark, tables_dir).select("event_type", "start_x").toPandas()
    for etype, grp in values.dropna().groupby("event_type"):
        xs = np.sort(grp["start_x"].to_numpy())
        for target, col in ((0.5, "p50_x"), (0.9, "p90_x")):
            v = q.loc[etype, col]
            at_most, below = np.mean(xs <= v), np.mean(xs < v)
            assert below - 0.01 <= target <= at_most + 0.01
