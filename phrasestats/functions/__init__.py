"""Column-level building blocks: text splitting, strict number parsing, scoring."""

from phrasestats.functions.numbers import (
    century_of,
    decade_of,
    is_signed_integer,
    parse_int32,
    parse_int64,
    truncate_to_multiple,
)
from phrasestats.functions.scoring import contingency_cells, counts_are_consistent, llr
from phrasestats.functions.text import (
    fold_case,
    ngram_arity,
    ngram_word,
    split_ngram,
    strip_padding,
    token_count,
    tokens,
)

__all__ = [
    "century_of",
    "contingency_cells",
    "counts_are_consistent",
    "decade_of",
    "fold_case",
    "is_signed_integer",
    "llr",
    "ngram_arity",
    "ngram_word",
    "parse_int32",
    "parse_int64",
    "split_ngram",
    "strip_padding",
    "token_count",
    "tokens",
    "truncate_to_multiple",
]
