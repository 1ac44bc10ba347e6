import json

import pytest
from pyspark.sql import functions as F

from pitchlog.functions.text import qualifier_column_name, qualifier_name_of_column
from pitchlog.sources.wide import QualifierNameClash, wide_columns_for, wide_to_compact
from tests.pagekit import event, match_object, page_html


@pytest.mark.parametrize(
    "name, column",
    [("PassEndX", "q_pass_end_x"), ("Zone_1", "q_zone_1"), ("KeeperSaveInTheBox", "q_keeper_save_in_the_box"), ("Zone", "q_zone")],
)
def test_column_names_round_trip(name, column):
    assert qualifier_column_name(name) == column
    assert qualifier_name_of_column(column) == name


def test_names_differing_only_by_case_fail_clearly():
    with pytest.raises(QualifierNameClash):
        wide_columns_for(["LongBall", "Longball"])


def _page(mid, quals):
    return page_html(match_object(match_id=mid, events=[event(1, 0, qualifiers=quals), event(2, 1)]))


def test_wide_table_from_the_data_folds_back(spark, data_root):
    from pitchlog.sources import tables

    wide = tables.wide_events(spark, f"{data_root}/sf0.01").limit(500)
    compact = wide_to_compact(wide)
    back = compact.select("qualifiers").collect()
    for row, original in zip(back, wide.collect()):
        values = {qualifier_name_of_column(c): original[c] for c in wide.columns if c.startswith("q_") and original[c] is not None}
        assert json.loads(row["qualifiers"]) == values
    assert compact.where(F.col("qualifiers").isNull()).count() == 0
