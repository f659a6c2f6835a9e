"""Column expressions for words and text.

Everything here is a plain ``pyspark.sql.Column`` built from Spark's own
string functions (no regular expression on the hot path), so it runs inside
whole-stage code generation on the JVM and stays cheap even when the
optimizer copies an expression into a pushed-down filter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what a line-oriented word list treats as
# padding (spaces, tabs, carriage returns and other control characters).
PADDING_CHARS = "".join(chr(i) for i in range(0x21))

# Characters that separate tokens in running text.
TOKEN_PATTERN = r"[^ \t\n\r]+"


def strip_padding(col: Column | str) -> Column:
    """Remove leading and trailing characters U+0000..U+0020 from a string."""
    return F.trim(_col(col), F.lit(PADDING_CHARS))


def fold_case(col: Column | str) -> Column:
    """Lower-case a string by Unicode rules, independent of the JVM's locale."""
    return F.lower(_col(col))


def strip_trailing_spaces(col: Column | str) -> Column:
    """Drop the spaces at the end of a string (the empty pieces a split would leave)."""
    return F.rtrim(_col(col))


def space_count(col: Column | str) -> Column:
    """Number of single spaces in a string."""
    c = _col(col)
    return F.length(c) - F.length(F.replace(c, F.lit(" "), F.lit("")))


def ngram_arity(ngram: Column | str) -> Column:
    """Number of words of an n-gram split on single spaces.

    Trailing empty pieces do not count, inner ones do: ``'a  b'`` has three
    words, ``' a'`` two and ``' '`` none.  An empty n-gram is one empty word.
    """
    c = _col(ngram)
    body = strip_trailing_spaces(c)
    return (
        F.when(c == "", F.lit(1))
        .when(body == "", F.lit(0))
        .otherwise(space_count(body) + 1)
        .cast("int")
    )


def ngram_word(ngram: Column | str, position: int) -> Column:
    """Word ``position`` (0 or 1) of a one- or two-word n-gram, trimmed of padding.

    Meaningful only where :func:`ngram_arity` is 1 or 2; for a one-word
    n-gram, position 1 returns null.
    """
    body = strip_trailing_spaces(ngram)
    if position == 0:
        return strip_padding(F.substring_index(body, " ", 1))
    if position == 1:
        return F.when(
            space_count(body) >= 1, strip_padding(F.substring_index(body, " ", -1))
        )
    raise ValueError("only the first two words of an n-gram are addressable")


def split_ngram(ngram: Column | str) -> Column:
    """All words of an n-gram as an array, each trimmed of padding.

    ``' a'`` gives ``['', 'a']``, ``'a  b'`` gives ``['a', '', 'b']``, ``' '``
    gives ``[]`` and ``''`` gives ``['']``.  This array form is for output and
    inspection; the counting path uses :func:`ngram_word` on plain columns.
    """
    c = _col(ngram)
    body = strip_trailing_spaces(c)
    pieces = F.when((body == "") & (c != ""), F.array().cast("array<string>")).otherwise(
        F.split(body, " ", -1)
    )
    return F.transform(pieces, lambda w: strip_padding(w))


def tokens(text: Column | str) -> Column:
    """Maximal runs of characters other than space, tab, newline and carriage return."""
    return F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), 0)


def token_count(text: Column | str) -> Column:
    """Number of :func:`tokens` in a text (0 for null text)."""
    return F.coalesce(F.size(tokens(text)), F.lit(0)).cast("long")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
