"""Taking files back out of standing counts, on made-up files."""

import itertools

import pytest
from pyspark.sql import functions as F

from line_tables import LINE_SCHEMA, make_stops
from phrasestats.plans import collocations as plan
from phrasestats.plans.incremental import (
    RANKING_SCHEMA,
    VersionedTable,
    merge_batch_counts,
    rank_again,
    read_merged_counts,
    withdraw_files,
    withdrawn_files,
)
from phrasestats.session import fresh_dir

FILES = {
    (1, "x"): ["a\t1990\t50", "b\t1990\t40", "c\t1990\t900", "b\t1985\t5"],
    (2, "x"): ["a b\t1990\t20", "a c\t1990\t3", "the b\t1990\t3", "broken"],
    (2, "y"): ["a b\t1990\t7", "a b\t1990\t7", "b c\t1990\t4"],
    (1, "y"): ["a\t1990\t6", "a\t1990\t-6", "d\t1990\t2", "e\t1970\t1"],
    (1, "z"): ["d\t1990\t-2", "d\t1990\t2"],
}


def lines_of(spark, keys):
    rows = [(name, i, "eng-us", None, line, arity) for arity, name in keys for i, line in enumerate(FILES[arity, name])]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("groups", [[[(2, "y"), (1, "y")]], [[(1, "y")], [(2, "y"), (1, "y")], [(2, "y")]]])
def test_what_remains_equals_counting_the_remaining_files(spark, groups):
    lines, stops, root = lines_of(spark, FILES), make_stops(spark, ["the"]), fresh_dir(spark, "withdrawal-test")
    tagged = merge_batch_counts(lines, stops, f"{root}/counts")
    ranking = rank_again(tagged, tagged.select("corpus", "decade").distinct(), f"{root}/ranking")
    assert rows(ranking) == rows(plan.extract_collocations(lines, stops))

    for files in groups:
        touched = withdraw_files(lines, spark.createDataFrame(files, "source_arity int, src_file string"), stops, f"{root}/counts")
        ranking = rank_again(read_merged_counts(spark, f"{root}/counts"), touched, f"{root}/ranking")
    gone = set(itertools.chain(*groups))
    left = lines_of(spark, [f for f in FILES if f not in gone])
    assert rows(read_merged_counts(spark, f"{root}/counts")) == rows(plan.count_lines(left, stops).tagged())
    assert rows(ranking) == rows(plan.extract_collocations(left, stops))
    assert set(map(tuple, withdrawn_files(spark, f"{root}/counts").collect())) == gone
    # Withdrawn files don't come back when they are offered again.
    again = merge_batch_counts(lines, stops, f"{root}/counts")
    assert rows(again) == rows(plan.count_lines(left, stops).tagged())


def test_zero_counts_stay_and_unknown_files_change_nothing(spark):
    stops, root = make_stops(spark, ["the"]), fresh_dir(spark, "withdrawal-test")
    merge_batch_counts(lines_of(spark, [(1, "y"), (1, "z")]), stops, root)
    unknown = spark.createDataFrame([(2, "z"), (2, "y")], "source_arity int, src_file string")
    before = rows(read_merged_counts(spark, root))
    assert withdraw_files(lines_of(spark, FILES), unknown, stops, root).count() == 0
    assert rows(read_merged_counts(spark, root)) == before

    withdraw_files(lines_of(spark, FILES), spark.createDataFrame([(1, "y")], unknown.schema), stops, root)
    # Only the two records of 'd' in the other file are left; they add up to 0.
    assert rows(read_merged_counts(spark, root)) == [("eng-us", 1990, "N", None, None, 0), ("eng-us", 1990, "U", "d", None, 0)]


def test_groups_without_pairs_leave_the_ranking(spark):
    root, by = fresh_dir(spark, "withdrawal-test"), "corpus string, decade int"
    VersionedTable(spark, root, RANKING_SCHEMA).commit(
        spark.createDataFrame([("eng", 1990, 1, "a", "b", 1, 1, 1, 1, 0.0), ("eng", 1980, 1, "a", "b", 1, 1, 1, 1, 0.0)], RANKING_SCHEMA)
    )
    nothing = spark.createDataFrame([], f"{by}, kind string, w1 string, w2 string, c bigint")
    left = rank_again(nothing, spark.createDataFrame([("eng", 1990)], by), root)
    assert [r.decade for r in left.select(F.col("decade")).collect()] == [1980]
