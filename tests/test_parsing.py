from phrasestats.operators.records import (
    parse_ngram_lines,
    parsed_records,
    quarantine_bad_lines,
    route_by_arity,
    split_words,
)
from phrasestats.sources.lines import tag_source

from line_tables import make_lines

# Made-up raw lines covering every parsing rule, with what each becomes.
ACCEPTED = {
    "a\t1999\t5": (1990, ["a"], 5),
    "a b\t2000\t5\t4\t3": (2000, ["a", "b"], 5),
    "a\t+1990\t-5": (1990, ["a"], -5),
    "a\t-15\t5": (-10, ["a"], 5),
    "a\t-5\t5": (0, ["a"], 5),
    "a \t1990\t5": (1990, ["a"], 5),
    " a\t1990\t5": (1990, ["", "a"], 5),
    "\t1990\t5": (1990, [""], 5),
    '" a\t1990\t5': (1990, ['"', "a"], 5),
    "at 10:30\t1990\t5": (1990, ["at", "10:30"], 5),
    "N\t1990\t5": (1990, ["N"], 5),
    "word\x0b\t1990\t7": (1990, ["word"], 7),
    "a b\r\t1990\t7\t\t": (1990, ["a", "b"], 7),
    "שלום\t1990\t3000000000": (1990, ["שלום"], 3000000000),
}
REJECTED = {
    "": "too_few_fields",
    "\t": "too_few_fields",
    "a\t1990": "too_few_fields",
    "a\t1990\t\t": "too_few_fields",
    "a\t19x0\t5": "bad_year",
    "a\t 1990\t5": "bad_year",
    "a\t2147483648\t5": "bad_year",
    "a\t1990.0\t5": "bad_year",
    "a\t\t5": "bad_year",
    "a\t1990\t1.5": "bad_count",
    "a\t1990\t1e3": "bad_count",
    "a\t1990\t 7": "bad_count",
    "a\t1990\tNaN": "bad_count",
    "a\t1990\t9223372036854775808": "bad_count",
    "a\t1990\t١٢": "bad_count",
    "a  b\t1990\t5": "bad_word_count",
    "a b c\t1990\t5": "bad_word_count",
    " \t1990\t5": "bad_word_count",
}


def test_accepted_lines(spark):
    lines = make_lines(spark, list(ACCEPTED))
    got = {r.ngram: (r.decade, list(r.words), r.match_count) for r in parse_ngram_lines(lines).collect()}
    expected = {line.split("\t")[0]: v for line, v in ACCEPTED.items()}
    assert got == expected


def test_rejected_lines_with_first_failing_rule(spark):
    lines = make_lines(spark, list(REJECTED) + list(ACCEPTED))
    got = {r.line: r.reason for r in quarantine_bad_lines(lines).collect()}
    assert got == REJECTED


def test_accepted_plus_rejected_is_input(spark):
    lines = make_lines(spark, list(REJECTED) + list(ACCEPTED) + list(ACCEPTED))
    assert parse_ngram_lines(lines).count() + quarantine_bad_lines(lines).count() == lines.count()


def test_split_words_keeps_every_word_count(spark):
    lines = make_lines(spark, ["a  b\t1990\t5", " \t1990\t5", "a b c\t1990\t5"])
    got = {r.ngram: (list(r.words), r.n_words) for r in split_words(lines).collect()}
    assert got == {"a  b": (["a", "", "b"], 3), " ": ([], 0), "a b c": (["a", "b", "c"], 3)}


def test_routing_uses_the_records_own_word_count(spark):
    one = tag_source(make_lines(spark, ["a b\t1990\t2", "c\t1990\t3"]), 1)
    two = tag_source(make_lines(spark, ["d\t1990\t4", "x y z\t1990\t1"]), 2)
    got = {(r.source_arity, r.route): (r.n_records, r.sum_count) for r in route_by_arity(one.unionByName(two)).collect()}
    assert got == {(1, "bigram"): (1, 2), (1, "unigram"): (1, 3), (2, "unigram"): (1, 4), (2, "dropped"): (1, 1)}


def test_a_line_is_taken_apart_once(spark):
    records = parsed_records(make_lines(spark, list(ACCEPTED)).localCheckpoint())
    used_often = records.where("w1 != '' AND decade > 0 AND match_count > 0").groupBy("decade", "w1", "w2").count()
    plan = used_often._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("rtrim(line") == 1
