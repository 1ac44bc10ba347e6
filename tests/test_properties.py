"""Property checks of the qualifier naming rule over generated name lists."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitchlog.functions.qualifiers import final_names_sql

NAMES = st.sampled_from(["A", "A_1", "A_2", "B", "B_1", "Zone", "Zone_1", "a"])


def _rule(names):
    used = []
    for n in names:
        final, k = n, 0
        while final in used:
            k += 1
            final = f"{n}_{k}"
        used.append(final)
    return used


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(NAMES, max_size=9), min_size=1, max_size=60))
def test_suffix_rule_is_a_left_fold_with_unique_results(spark, lists):
    df = spark.createDataFrame([(i, names) for i, names in enumerate(lists)], "i INT, names ARRAY<STRING>")
    got = {r["i"]: r["final"] for r in df.select("i", F.expr(final_names_sql("names")).alias("final")).collect()}
    for i, names in enumerate(lists):
        assert got[i] == _rule(names)
        assert len(set(got[i])) == len(names)
