from pyspark.sql import functions as F

from pitchlog.functions.text import clean_title, first_title, page_file_name

ORIGIN = "https://example.test"

CALENDAR = """<script type="application/json" data-hypernova-key="header">{"tournaments":[{"matches":[{"homeScore":9}]}]}</script>
<script data-hypernova-key='tournamentfixtures' type="application/json"><!--
{"tournaments":[{"matches":[{"id": 1001, "homeScore":0,"awayScore":0},{"id": 1002, "homeScore":null,"awayScore":null}]}, {"matches": []}]}
--></script>
<!-- <a id="scoresBtn-9" href="/matches/9/live">commented out</a> -->
<a id="scoresBtn-1" href="/matches/1001/live">0-0</a>
<a href='https://example.test/matches/1002/show?a=1&amp;b=2' id='scoresBtn-2'>-</a>
<a id="scoresBtn-3" href="https://example.test/matches/1001/live">repeat</a>
<a id="scoresBtn-4" href="/teams/1">wrong path</a>
<a data-id="scoresBtn-5" href="/matches/1003/live">wrong attribute</a>
<a id="teamLink-6" href="/matches/1004/live">not a score button</a>
"""


def _page(fixtures_json):
    return f'<script type="application/json" data-hypernova-key="tournamentfixtures">{fixtures_json}</script>'


def test_page_file_name_cleaning(spark):
    titles = [
        ("Rosso 1-0 Blu: League 2024/2025", "1001 - Rosso 1-0 Blu - League 2024 - 2025.html"),
        ("A &amp; B &lt;x&gt; &quot;q&quot; &#39;s&#39; &amp;lt;", "1001 - A & B - x - - q - 's' &lt;.html"),
        ("  spaced  out\ttitle  ", "1001 - spaced out title.html"),
    ]
    html = [(f"<html><head><title>{t}</title></head></html>", want) for t, want in titles]
    df = spark.createDataFrame([(h,) for h, _ in html], "html STRING")
    got = [r[0] for r in df.select(page_file_name(F.lit(1001), first_title(F.col("html")))).collect()]
    assert got == [want for _, want in html]


def test_title_cut_after_strip_keeps_trailing_space(spark):
    title = "x" * 179 + " y"
    got = spark.createDataFrame([(title,)], "t STRING").select(clean_title(F.col("t"))).first()[0]
    assert got == "x" * 179 + " " and len(got) == 180
