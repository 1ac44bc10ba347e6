import datetime as dt
import os

import pyarrow.parquet as pq
from pitchlog.session import saved, temporary_tables, written
from tests.pagekit import event, match_object, page_html, pages_df, qual


def _match(mid, n_events=3, **kw):
    return match_object(match_id=mid, events=[event(1, i, qualifiers=[qual("Zone", "Left")]) for i in range(n_events)], **kw)


def _pages(spark, mids, broken=()):
    pages = []
    for mid in mids:
        obj = _match(mid, n_events=2 + mid % 3)
        if mid in broken:
            obj["matchCentreData"]["events"][0].pop("x")
        pages.append((f"/in/{mid} - m.html", page_html(obj)))
    return pages_df(spark, pages)


def test_temporary_tables_end_with_their_block(spark):
    with temporary_tables(spark):
        gone = saved(spark.range(3), "gone")
        stays = written(gone, "stays")
    assert stays.count() == 3
    assert not os.path.exists(gone.inputFiles()[0].removeprefix("file://"))
    assert saved(spark.range(2), "outside").count() == 2


def _largest_row_group(table):
    files = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in table.inputFiles()]
    return max(m.row_group(i).num_rows for m in files for i in range(m.num_row_groups))
