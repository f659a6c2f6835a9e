"""From raw count lines to typed n-gram records.

A line is ``ngram<TAB>year<TAB>match_count[<TAB>ignored...]``.  Parsing is
strict and never guesses:

* trailing empty fields are dropped and at least three fields must remain
  (``too_few_fields``);
* year and count must be an optional sign and ASCII digits that fit in 32 and
  64 bits (``bad_year``, ``bad_count``); zero and negative values are kept;
* the n-gram is split on single spaces, trailing empty pieces are dropped and
  each word is trimmed of characters U+0000..U+0020; only one- and two-word
  n-grams are kept (``bad_word_count``).

Every line either becomes one record or is rejected with the first rule it
fails, so accepted plus rejected rows always equal the input.

The optimizer copies a plain expression into every filter, join condition and
later column that uses it, so a line would be taken apart dozens of times.  A
generator's output isn't copied: :func:`once` makes columns with it that are
computed once a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasestats.functions.numbers import decade_of, is_signed_integer
from phrasestats.functions.text import ngram_arity, ngram_word, split_ngram

REJECT_REASONS = ("too_few_fields", "bad_year", "bad_count", "bad_word_count")


def once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once a row, however often later steps use them."""
    return df.select("*", F.inline(F.array(F.struct(*(c.alias(name) for name, c in columns.items())))))


class LineFields:
    """The parsed parts of a raw line, each an expression over ``line`` or over the columns of :func:`split_lines`."""

    def __init__(self, line: Column | str = "line", split: bool = False, trimmed: bool = False):
        if split:
            self.has_three_fields, self.ngram = F.col("_three"), F.col("_ngram")
            self.year_text, self.count_text = F.col("_year"), F.col("_count")
        else:
            line = F.col(line) if isinstance(line, str) else line
            # Dropping trailing tabs drops exactly the trailing empty fields.
            body = line if trimmed else F.rtrim(line, F.lit("\t"))
            upto_year = F.substring_index(body, "\t", 2)
            self.has_three_fields = F.length(upto_year) < F.length(body)
            self.ngram = F.substring_index(body, "\t", 1)
            self.year_text = F.substring_index(upto_year, "\t", -1)
            self.count_text = F.substring_index(F.substring_index(body, "\t", 3), "\t", -1)
        self.year_ok = is_signed_integer(self.year_text) & self.year_text.try_cast("int").isNotNull()
        self.count_ok = (
            is_signed_integer(self.count_text) & self.count_text.try_cast("bigint").isNotNull()
        )
        self.arity = F.col("_arity") if split else ngram_arity(self.ngram)
        self.year = self.year_text.try_cast("int")
        self.match_count = self.count_text.try_cast("bigint")

    def well_formed(self) -> Column:
        """Passes the field, year and count checks (any word count)."""
        return self.has_three_fields & self.year_ok & self.count_ok

    def accepted(self) -> Column:
        """Passes every check: becomes a record."""
        return self.well_formed() & self.arity.isin(1, 2)

    def reject_reason(self) -> Column:
        """The first failed check, or null for an accepted line."""
        return (
            F.when(~self.has_three_fields, F.lit("too_few_fields"))
            .when(~self.year_ok, F.lit("bad_year"))
            .when(~self.count_ok, F.lit("bad_count"))
            .when(~self.arity.isin(1, 2), F.lit("bad_word_count"))
        )


def _extra(lines: DataFrame, names: tuple[str, ...]) -> list[str]:
    return [n for n in names if n in lines.columns]


def split_lines(lines: DataFrame) -> DataFrame:
    """Lines with their fields as columns, for ``LineFields(split=True)``."""
    # Few lines end with a tab, and looking for one is much cheaper than trimming.
    line = F.col("line")
    bodies = once(lines, _body=F.when(F.endswith(line, F.lit("\t")), F.rtrim(line, F.lit("\t"))).otherwise(line))
    f = LineFields("_body", trimmed=True)
    fields = once(bodies, _three=f.has_three_fields, _ngram=f.ngram, _year=f.year_text, _count=f.count_text)
    return once(fields, _arity=ngram_arity("_ngram"))


def parsed_records(lines: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Accepted records with plain word columns, for the counting path.

    Columns: corpus, year, decade, arity, w1, w2 (null for one word),
    match_count, plus the line columns named in ``carry``.
    """
    f = LineFields(split=True)
    records = once(
        split_lines(lines).where(f.accepted()),
        year=f.year,
        decade=decade_of(f.year),
        arity=f.arity,
        w1=ngram_word(f.ngram, 0),
        w2=F.when(f.arity == 2, ngram_word(f.ngram, 1)),
        match_count=f.match_count,
    )
    return records.select(*_extra(lines, carry), "corpus", "year", "decade", "arity", "w1", "w2", "match_count")


def parse_ngram_lines(lines: DataFrame, keep_source: bool = False) -> DataFrame:
    """Typed n-gram records of every well-formed one- or two-word line.

    Columns: corpus, ngram, words, arity, year, decade, match_count (and
    src_file, row_key first when ``keep_source``).  Repeats are kept.
    """
    f = LineFields(split=True)
    lead = ["src_file", "row_key"] if keep_source else []
    return split_lines(lines).where(f.accepted()).select(
        *lead,
        "corpus",
        f.ngram.alias("ngram"),
        F.when(f.arity == 1, F.array(ngram_word(f.ngram, 0)))
        .otherwise(F.array(ngram_word(f.ngram, 0), ngram_word(f.ngram, 1)))
        .alias("words"),
        f.arity.alias("arity"),
        f.year.alias("year"),
        decade_of(f.year).alias("decade"),
        f.match_count.alias("match_count"),
    )


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Every rejected line, unchanged, with the first rule it fails."""
    f = LineFields(split=True)
    return split_lines(lines).where(~f.accepted()).select(
        "src_file", "row_key", "corpus", "line", f.reject_reason().alias("reason")
    )


def split_words(lines: DataFrame) -> DataFrame:
    """Lines that pass the field, year and count checks, with every word kept.

    Unlike the parser this keeps any number of words (including none), so
    the routing of odd n-grams can be inspected.
    """
    f = LineFields()
    return lines.where(f.well_formed()).select(
        "corpus",
        f.ngram.alias("ngram"),
        split_ngram(f.ngram).alias("words"),
        f.arity.alias("n_words"),
        f.year.alias("year"),
        f.match_count.alias("match_count"),
        *_extra(lines, ("source_arity",)),
    )


def route_by_arity(lines: DataFrame) -> DataFrame:
    """How the well-formed lines of each file set are routed by their own word count.

    One row per (source_arity, route) with route 'unigram', 'bigram' or
    'dropped', and the number of records and their summed count.
    """
    f = LineFields()
    route = (
        F.when(f.arity == 1, F.lit("unigram"))
        .when(f.arity == 2, F.lit("bigram"))
        .otherwise(F.lit("dropped"))
    )
    return (
        lines.where(f.well_formed())
        .select("source_arity", route.alias("route"), f.match_count.alias("match_count"))
        .groupBy("source_arity", "route")
        .agg(F.count(F.lit(1)).alias("n_records"), F.sum("match_count").alias("sum_count"))
    )


def decade_of_year(lines: DataFrame) -> DataFrame:
    """Each year seen in well-formed records with its decade, records and count."""
    return (
        parsed_records(lines)
        .groupBy("corpus", "year")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.sum("match_count").alias("sum_count"),
        )
        .select("corpus", "year", decade_of("year").alias("decade"), "n_records", "sum_count")
    )
