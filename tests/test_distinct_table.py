import os

from pitchlog.plans import stored
from pitchlog.sources import tables
from tests.compare import assert_same_rows


def test_jobs_give_the_same_rows_on_a_written_distinct_table(spark, data_root, tmp_path):
    tables_dir = os.path.join(data_root, "odd")
    written = stored.write_distinct_events(tables.match_events(spark, tables_dir), str(tmp_path / "distinct"))
    for name in ("team_match_stats", "possession_chains", "match_summary", "qualifier_value_counts"):
        direct = getattr(stored, f"{name}_job")(spark, tables_dir).toPandas()
        reused = getattr(stored, name)(written).select(*direct.columns).toPandas()
        assert_same_rows(reused, direct)
