"""Each ready-made run against its DuckDB statement, on the smallest tables."""

import pytest

from phrasestats import expected_sql, runs

from frames import duckdb_rows, same_rows

NAMES = sorted(n for n in expected_sql.ALL if hasattr(runs, n))


@pytest.mark.parametrize("name", NAMES)
def test_run_matches_sql(spark, small_dir, name):
    got = getattr(runs, name)(spark, small_dir).toPandas()
    expected = duckdb_rows(expected_sql.ALL[name], small_dir)
    problem = same_rows(got, expected)
    assert problem is None, problem


def test_odd_tables(spark, data_root):
    odd = f"{data_root}/odd"
    for name in ("extract_collocations", "quarantine_bad_lines", "latest_judgements", "dedupe_rescanned_pages"):
        got = getattr(runs, name)(spark, odd).toPandas()
        problem = same_rows(got, duckdb_rows(expected_sql.ALL[name], odd))
        assert problem is None, (name, problem)
