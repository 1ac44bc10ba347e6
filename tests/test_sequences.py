"""Shot sequences against a brute-force walk over each match's rows."""

import os

import pandas as pd

from pitchlog.plans import stored
from pitchlog.sources import tables

SHOTS = {"MissedShots", "ShotOnPost", "SavedShot", "Goal"}


def _brute(rows: pd.DataFrame) -> dict:
    out = {}
    for _, m in rows[rows["team_id"].notna()].sort_values("id").groupby("match_id"):
        chain, prev, start, n, passes = 0, None, None, 0, 0
        for r in m.itertuples():
            if r.team_id != prev:
                chain, prev, start, n, passes = chain + 1, r.team_id, r, 0, 0
            if r.event_type in SHOTS:
                out[r.id] = (chain, n, passes, start.minuto, start.start_x, r.event_type == "Goal")
            n += 1
            passes += r.event_type == "Pass"
    return out


def test_shot_sequences_match_brute_force(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    distinct = stored.distinct_events(tables.match_events(spark, tables_dir))
    want = _brute(distinct.toPandas())
    got = {
        r["id"]: (r["chain_no"], r["events_before"], r["passes_before"], r["chain_start_minute"], r["chain_start_x"], r["is_goal"])
        for r in stored.shot_sequences(distinct).collect()
    }
    assert _normalized(got) == _normalized(want) and len(got) > 0


def _normalized(d: dict) -> dict:
    return {k: tuple(None if pd.isna(x) else x for x in v) for k, v in d.items()}
