import time

import pytest
from pyspark.sql import functions as F

from line_tables import make_lines, make_stops
from phrasestats import runs
from phrasestats.plans.incremental import STREAMED_SCHEMA, VersionedTable, merge_stream_batch
from phrasestats.session import fresh_dir
from phrasestats.sources.lines import read_line_tables


def _land(spark, small_dir, landing, parts):
    """Write the test tables into a landing folder as ``parts`` files, oldest first."""
    lines = read_line_tables(spark, small_dir)
    times = [r[0] for r in lines.select("landed_at").distinct().orderBy("landed_at").collect()]
    step = -(-len(times) // parts)
    drops = []
    for i in range(0, len(times), step):
        lo, hi = times[i], times[min(i + step, len(times)) - 1]
        drops.append(lines.where((F.col("landed_at") >= lo) & (F.col("landed_at") <= hi)))
    return drops


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_a_replayed_batch_adds_nothing_and_a_missing_one_is_an_error(spark):
    root, stops = fresh_dir(spark, "stream-test"), make_stops(spark, ["the"])
    table = VersionedTable(spark, root, STREAMED_SCHEMA)
    for batch_id, line in ((0, "a\t1990\t1"), (1, "b\t1990\t2"), (1, "b\t1990\t2")):
        merge_stream_batch(make_lines(spark, [line]), stops, table, batch_id)
    got = {(r.kind, r.w1, r.c, r.batch) for r in table.read().collect()}
    assert got == {("U", "a", 1, 0), ("U", "b", 2, 1), ("N", None, 3, 1)}
    with pytest.raises(ValueError, match="can't follow"):
        merge_stream_batch(make_lines(spark, ["c\t1990\t1"]), stops, table, 3)
