"""Small line and stop-list tables for tests."""

LINE_SCHEMA = "src_file string, row_key bigint, corpus string, landed_at timestamp, line string, source_arity int"
STOP_SCHEMA = "list_name string, corpus string, line_no int, line string"


def make_lines(spark, rows, corpus="eng-us", source_arity=2):
    """A line table from raw line texts (made up for the test)."""
    data = [("t/2gram/f", i, corpus, None, line, source_arity) for i, line in enumerate(rows)]
    return spark.createDataFrame(data, LINE_SCHEMA)


def make_stops(spark, words, corpus="eng-us", list_name="list.txt"):
    data = [(list_name, corpus, i + 1, w) for i, w in enumerate(words)]
    return spark.createDataFrame(data, STOP_SCHEMA)
