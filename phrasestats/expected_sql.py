"""DuckDB SQL stating what each ready-made run in :mod:`phrasestats.runs` returns.

The statements read the same tables, registered as views under their table
names, and spell out every rule row by row in plain SQL.  The test suite
runs them next to the Spark jobs and compares the results.  Each constant is
named after the run whose output it states.
"""

from __future__ import annotations

# Lines of both file sets, parsed field by field.  Padding is characters
# U+0000..U+0020; numbers are an optional sign and ASCII digits.
_PARSE = r"""
lines AS (
    SELECT src_file, row_key, corpus, landed_at, line, 1 AS source_arity FROM onegram_lines
    UNION ALL
    SELECT src_file, row_key, corpus, landed_at, line, 2 AS source_arity FROM twogram_lines
),
fields AS (
    SELECT *, string_split(rtrim(line, chr(9)), chr(9)) AS parts FROM lines
),
typed AS (
    SELECT *,
        len(parts) >= 3 AS has3,
        parts[1] AS ngram,
        CASE WHEN len(parts) >= 3 AND regexp_full_match(parts[2], '[+-]?[0-9]+')
             THEN TRY_CAST(parts[2] AS INTEGER) END AS year,
        CASE WHEN len(parts) >= 3 AND regexp_full_match(parts[3], '[+-]?[0-9]+')
             THEN TRY_CAST(parts[3] AS BIGINT) END AS match_count,
        rtrim(parts[1], ' ') AS ng_body
    FROM fields
),
worded AS (
    SELECT *,
        CASE WHEN ngram = '' THEN 1 WHEN ng_body = '' THEN 0
             ELSE len(string_split(ng_body, ' ')) END AS arity
    FROM typed
),
classified AS (
    SELECT *,
        CASE WHEN NOT has3 THEN 'too_few_fields'
             WHEN year IS NULL THEN 'bad_year'
             WHEN match_count IS NULL THEN 'bad_count'
             WHEN arity NOT IN (1, 2) THEN 'bad_word_count' END AS reason
    FROM worded
),
recs AS (
    SELECT src_file, row_key, corpus, ngram, source_arity, arity, year,
        CAST(year - year % 10 AS INTEGER) AS decade,
        CAST(year - year % 100 AS INTEGER) AS century,
        match_count,
        regexp_replace(split_part(ng_body, ' ', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS w1,
        CASE WHEN arity = 2 THEN
            regexp_replace(split_part(ng_body, ' ', 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
        END AS w2
    FROM classified WHERE reason IS NULL
),
stop_norm AS (
    SELECT list_name, corpus, line_no, line,
        lower(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS word
    FROM stop_lists
),
stop AS (SELECT DISTINCT corpus, word FROM stop_norm),
kept AS (
    SELECT r.* FROM recs r
    WHERE NOT EXISTS (SELECT 1 FROM stop s WHERE s.corpus = r.corpus AND s.word = lower(r.w1))
      AND (r.arity = 1 OR (r.w2 <> '' AND NOT EXISTS (
            SELECT 1 FROM stop s WHERE s.corpus = r.corpus AND s.word = lower(r.w2))))
)"""


def _llr(c1: str, c2: str, c12: str, n: str) -> str:
    k11 = f"CAST({c12} AS DOUBLE)"
    k12 = f"CAST({c1} - {c12} AS DOUBLE)"
    k21 = f"CAST({c2} - {c12} AS DOUBLE)"
    k22 = f"CAST({n} - {c1} - {c2} + {c12} AS DOUBLE)"

    def h(*xs: str) -> str:
        total = " + ".join(f"({x})" for x in xs)
        return " + ".join(
            f"(CASE WHEN ({x}) > 0 THEN ({x}) * ln(({x}) / ({total})) ELSE 0.0 END)" for x in xs
        )

    score = (
        f"2.0 * (({h(k11, k12, k21, k22)}) - ({h(f'{k11} + {k12}', f'{k21} + {k22}')})"
        f" - ({h(f'{k11} + {k21}', f'{k12} + {k22}')}))"
    )
    valid = (
        f"{c1} > 0 AND {c2} > 0 AND {c12} > 0 AND {n} > 0"
        f" AND {c1} - {c12} >= 0 AND {c2} - {c12} >= 0 AND {n} - {c1} - {c2} + {c12} >= 0"
    )
    return f"CASE WHEN {valid} THEN {score} ELSE 0.0 END"


def _counting(periods: tuple[str, ...]) -> str:
    """Counts, lookups, scores and the top 100, grouped by corpus and ``periods``."""
    cols = "".join(f", {p}" for p in periods)

    def on(a: str, b: str) -> str:
        return "".join(f" AND {a}.{p} = {b}.{p}" for p in periods)

    return f""",
uni AS (
    SELECT corpus{cols}, w1 AS word, CAST(sum(match_count) AS BIGINT) AS c
    FROM kept WHERE arity = 1 GROUP BY ALL
),
bi AS (
    SELECT corpus{cols}, w1, w2, CAST(sum(match_count) AS BIGINT) AS c12
    FROM kept WHERE arity = 2 GROUP BY ALL
),
tot AS (SELECT corpus{cols}, CAST(sum(c) AS BIGINT) AS n FROM uni GROUP BY ALL),
p1 AS (
    SELECT b.*, u.c AS c1 FROM bi b JOIN uni u
    ON b.corpus = u.corpus{on('b', 'u')} AND b.w1 = u.word
),
p2 AS (
    SELECT p.*, u.c AS c2 FROM p1 p JOIN uni u
    ON p.corpus = u.corpus{on('p', 'u')} AND p.w2 = u.word
),
p3 AS (
    SELECT p.*, t.n FROM p2 p JOIN tot t ON p.corpus = t.corpus{on('p', 't')}
),
scored AS (SELECT *, {_llr('c1', 'c2', 'c12', 'n')} AS llr FROM p3),
ordered AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY corpus{cols}
        ORDER BY round(llr, 6) + 0.0 DESC, w1, w2) AS INTEGER) AS rank
    FROM scored
),
ranked AS (SELECT * FROM ordered WHERE rank <= 100)"""


def _with(*periods: str) -> str:
    return "WITH " + _PARSE + _counting(periods) + "\n"


_BASE = _with("decade")

READ_NGRAM_LINES_SQL = "WITH " + _PARSE + """
SELECT src_file, row_key, corpus, landed_at, line, source_arity FROM lines"""

PARSE_NGRAM_LINES_SQL = _BASE + """
SELECT corpus, ngram, CASE WHEN arity = 1 THEN [w1] ELSE [w1, w2] END AS words,
    arity, year, decade, match_count
FROM recs"""

QUARANTINE_BAD_LINES_SQL = _BASE + """
SELECT src_file, row_key, corpus, line, reason FROM classified WHERE reason IS NOT NULL"""

SPLIT_WORDS_SQL = _BASE + r"""
SELECT corpus, ngram,
    CASE WHEN ngram = '' THEN ['']
         WHEN ng_body = '' THEN CAST([] AS VARCHAR[])
         ELSE list_transform(string_split(ng_body, ' '),
              lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) END AS words,
    arity AS n_words, year, match_count
FROM classified WHERE reason IS NULL OR reason = 'bad_word_count'"""

ROUTE_BY_ARITY_SQL = _BASE + """
SELECT source_arity,
    CASE WHEN arity = 1 THEN 'unigram' WHEN arity = 2 THEN 'bigram' ELSE 'dropped' END AS route,
    count(*) AS n_records, CAST(sum(match_count) AS BIGINT) AS sum_count
FROM classified WHERE reason IS NULL OR reason = 'bad_word_count'
GROUP BY ALL"""

DECADE_OF_YEAR_SQL = _BASE + """
SELECT corpus, year, CAST(year - year % 10 AS INTEGER) AS decade,
    count(*) AS n_records, CAST(sum(match_count) AS BIGINT) AS sum_count
FROM recs GROUP BY corpus, year"""

LOAD_STOP_WORDS_SQL = _BASE + """
SELECT DISTINCT list_name, corpus, word FROM stop_norm"""

MERGE_STOP_WORDS_SQL = _BASE + """
SELECT corpus, word, CAST(count(DISTINCT list_name) AS INTEGER) AS n_lists
FROM stop_norm GROUP BY corpus, word"""

STOP_LIST_AUDIT_SQL = _BASE + """
, numbered AS (
    SELECT *, row_number() OVER (PARTITION BY list_name, word ORDER BY line_no) AS occurrence
    FROM stop_norm
)
SELECT list_name, any_value(corpus) AS corpus, count(*) AS n_lines,
    count(DISTINCT word) AS n_words,
    count(*) FILTER (WHERE word = '') AS n_blank,
    count(*) FILTER (WHERE occurrence > 1) AS n_repeated,
    count(*) FILTER (WHERE word <> '' AND word <> line) AS n_altered
FROM numbered GROUP BY list_name"""

FILTER_STOP_UNIGRAMS_SQL = _BASE + """
SELECT corpus, w1 AS word, year, decade, match_count FROM kept WHERE arity = 1"""

FILTER_STOP_BIGRAMS_SQL = _BASE + """
SELECT corpus, w1, w2, year, decade, match_count FROM kept WHERE arity = 2"""

UNIGRAM_COUNTS_SQL = _BASE + "SELECT corpus, decade, word, c FROM uni"

BIGRAM_COUNTS_SQL = _BASE + "SELECT corpus, decade, w1, w2, c12 FROM bi"

DECADE_TOTALS_SQL = _BASE + "SELECT corpus, decade, n FROM tot"

TAGGED_COUNTS_SQL = _BASE + """
SELECT corpus, decade, 'U' AS kind, word AS w1, CAST(NULL AS VARCHAR) AS w2, c FROM uni
UNION ALL SELECT corpus, decade, 'B', w1, w2, c12 FROM bi
UNION ALL SELECT corpus, decade, 'N', NULL, NULL, n FROM tot"""

SELECT_KIND_SQL = BIGRAM_COUNTS_SQL

TOTALS_SIDE_OUTPUT_SQL = DECADE_TOTALS_SQL

ATTACH_FIRST_COUNT_SQL = _BASE + "SELECT corpus, decade, w1, w2, c12, c1 FROM p1"

ATTACH_SECOND_COUNT_SQL = _BASE + "SELECT corpus, decade, w1, w2, c12, c1, c2 FROM p2"

ATTACH_TOTAL_SQL = _BASE + "SELECT corpus, decade, w1, w2, c12, c1, c2, n FROM p3"

CONTINGENCY_TABLE_SQL = _BASE + """
SELECT corpus, decade, w1, w2,
    CAST(c12 AS DOUBLE) AS k11, CAST(c1 - c12 AS DOUBLE) AS k12,
    CAST(c2 - c12 AS DOUBLE) AS k21, CAST(n - c1 - c2 + c12 AS DOUBLE) AS k22,
    (c1 > 0 AND c2 > 0 AND c12 > 0 AND n > 0 AND c1 - c12 >= 0 AND c2 - c12 >= 0
        AND n - c1 - c2 + c12 >= 0) AS valid
FROM p3"""

SCORE_LLR_SQL = _BASE + "SELECT corpus, decade, w1, w2, c1, c2, c12, n, llr FROM scored"

INCONSISTENT_PAIRS_SQL = _BASE + """
SELECT corpus, decade, w1, w2, c1, c2, c12, n,
    CASE WHEN c1 <= 0 OR c2 <= 0 OR c12 <= 0 OR n <= 0 THEN 'nonpositive_count'
         ELSE 'negative_cell' END AS reason
FROM p3
WHERE NOT (c1 > 0 AND c2 > 0 AND c12 > 0 AND n > 0 AND c1 - c12 >= 0 AND c2 - c12 >= 0
    AND n - c1 - c2 + c12 >= 0)"""

DROPPED_PAIRS_AUDIT_SQL = _BASE + """
SELECT b.corpus, b.decade, b.w1, b.w2, b.c12,
    CASE WHEN NOT EXISTS (SELECT 1 FROM uni u WHERE u.corpus = b.corpus AND u.decade = b.decade
        AND u.word = b.w1) THEN 'no_first_count' ELSE 'no_second_count' END AS reason
FROM bi b
WHERE NOT EXISTS (SELECT 1 FROM p3 p WHERE p.corpus = b.corpus AND p.decade = b.decade
    AND p.w1 = b.w1 AND p.w2 = b.w2)"""

_RESULT = "corpus, decade, rank, w1, w2, c1, c2, c12, n, llr"

EXTRACT_COLLOCATIONS_SQL = _BASE + f"SELECT {_RESULT} FROM ranked"

STAGED_COLLOCATION_JOB_SQL = EXTRACT_COLLOCATIONS_SQL
RESUME_COLLOCATION_JOB_SQL = EXTRACT_COLLOCATIONS_SQL
STREAMING_COLLOCATIONS_SQL = EXTRACT_COLLOCATIONS_SQL
REFRESH_COLLOCATIONS_INCREMENTAL_SQL = EXTRACT_COLLOCATIONS_SQL

TOP_K_PAIRS_SQL = _BASE + "SELECT corpus, decade, rank, w1, w2, llr FROM ranked"

ORDERED_REPORT_SQL = _BASE + """
SELECT corpus, decade, rank, w1 || ' ' || w2 AS phrase, llr FROM ranked"""

COLLOCATIONS_BY_CENTURY_SQL = _with("century") + """
SELECT corpus, century, rank, w1, w2, c1, c2, c12, n, llr FROM ranked"""

COLLOCATIONS_ALL_YEARS_SQL = _with() + """
SELECT corpus, rank, w1, w2, c1, c2, c12, n, llr FROM ranked"""

TOP_COLLOCATES_PER_WORD_SQL = _BASE + """
, per_word AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY corpus, decade, w1
        ORDER BY round(llr, 6) + 0.0 DESC, w2) AS INTEGER) AS wrank
    FROM scored
)
SELECT corpus, decade, w1, wrank AS rank, w2, c12, llr FROM per_word WHERE wrank <= 10"""

COLLOCATION_TRAJECTORY_SQL = _BASE + """
, ever AS (SELECT DISTINCT corpus, w1, w2 FROM ranked)
SELECT s.corpus, s.w1, s.w2, s.decade, s.c12, s.llr, r.rank
FROM scored s JOIN ever e ON s.corpus = e.corpus AND s.w1 = e.w1 AND s.w2 = e.w2
LEFT JOIN ranked r ON r.corpus = s.corpus AND r.decade = s.decade AND r.w1 = s.w1 AND r.w2 = s.w2"""

NEW_COLLOCATIONS_BY_DECADE_SQL = _BASE + """
SELECT r.corpus, r.decade, r.rank, r.w1, r.w2, r.llr FROM ranked r
WHERE NOT EXISTS (SELECT 1 FROM ranked q WHERE q.corpus = r.corpus AND q.decade = r.decade - 10
    AND q.w1 = r.w1 AND q.w2 = r.w2)"""

TOP_UNIGRAMS_BY_DECADE_SQL = _BASE + """
, ru AS (
    SELECT u.*, CAST(row_number() OVER (PARTITION BY corpus, decade ORDER BY c DESC, word)
        AS INTEGER) AS rank FROM uni u
)
SELECT ru.corpus, ru.decade, ru.rank, ru.word, ru.c, ru.c / t.n AS share
FROM ru LEFT JOIN tot t ON ru.corpus = t.corpus AND ru.decade = t.decade
WHERE ru.rank <= 100"""

TOP_BIGRAMS_BY_COUNT_SQL = _BASE + """
, rb AS (
    SELECT b.*, CAST(row_number() OVER (PARTITION BY corpus, decade ORDER BY c12 DESC, w1, w2)
        AS INTEGER) AS rank FROM bi b
)
SELECT rb.corpus, rb.decade, rb.rank, rb.w1, rb.w2, rb.c12,
    EXISTS (SELECT 1 FROM ranked r WHERE r.corpus = rb.corpus AND r.decade = rb.decade
        AND r.w1 = rb.w1 AND r.w2 = rb.w2) AS in_top_llr
FROM rb WHERE rb.rank <= 100"""

COUNT_FREQUENCY_SPECTRUM_SQL = _BASE + """
SELECT corpus, decade,
    CAST(CASE WHEN c12 >= 1 THEN len(bin(c12)) - 1 ELSE -1 END AS INTEGER) AS band,
    count(*) AS n_pairs, CAST(sum(c12) AS BIGINT) AS sum_c12
FROM bi GROUP BY ALL"""

SYMMETRIC_PAIRS_SQL = _BASE + """
SELECT f.corpus, f.decade, f.w1, f.w2, f.c12 AS c12_fwd, f.llr AS llr_fwd,
    b.c12 AS c12_back, b.llr AS llr_back
FROM scored f JOIN scored b
ON f.corpus = b.corpus AND f.decade = b.decade AND f.w1 = b.w2 AND f.w2 = b.w1
WHERE f.w1 < f.w2"""

STOP_WORD_IMPACT_SQL = _BASE + """
, before AS (
    SELECT corpus, decade,
        CAST(coalesce(sum(match_count) FILTER (WHERE arity = 1), 0) AS BIGINT) AS uni_before,
        CAST(coalesce(sum(match_count) FILTER (WHERE arity = 2), 0) AS BIGINT) AS bi_before
    FROM recs GROUP BY ALL
),
after AS (
    SELECT corpus, decade,
        CAST(coalesce(sum(match_count) FILTER (WHERE arity = 1), 0) AS BIGINT) AS uni_after,
        CAST(coalesce(sum(match_count) FILTER (WHERE arity = 2), 0) AS BIGINT) AS bi_after
    FROM kept GROUP BY ALL
)
SELECT b.corpus, b.decade, b.uni_before, coalesce(a.uni_after, 0) AS uni_after,
    b.bi_before, coalesce(a.bi_after, 0) AS bi_after,
    CASE WHEN b.uni_before <> 0 THEN 1.0 - coalesce(a.uni_after, 0) / b.uni_before END
        AS uni_removed_share,
    CASE WHEN b.bi_before <> 0 THEN 1.0 - coalesce(a.bi_after, 0) / b.bi_before END
        AS bi_removed_share
FROM before b LEFT JOIN after a ON a.corpus = b.corpus AND a.decade = b.decade"""

CORPUS_DECADE_PROFILE_SQL = _BASE + """
SELECT r.corpus, r.decade, count(*) AS n_records,
    (SELECT count(*) FROM uni u WHERE u.corpus = r.corpus AND u.decade = r.decade) AS n_words,
    (SELECT count(*) FROM bi b WHERE b.corpus = r.corpus AND b.decade = r.decade) AS n_pairs,
    (SELECT count(*) FROM p3 p WHERE p.corpus = r.corpus AND p.decade = r.decade) AS n_scored,
    (SELECT n FROM tot t WHERE t.corpus = r.corpus AND t.decade = r.decade) AS n
FROM recs r GROUP BY r.corpus, r.decade"""

DUPLICATE_LINES_AUDIT_SQL = "WITH " + _PARSE + """
SELECT source_arity, corpus, line, count(*) AS n_rows, count(DISTINCT src_file) AS n_files,
    count(DISTINCT (src_file, row_key)) = 1 AS same_key
FROM lines GROUP BY source_arity, corpus, line HAVING count(*) >= 2"""

_LATEST = r"""
WITH j AS (
    SELECT *, CASE lower(regexp_replace(verdict, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))
        WHEN 'good' THEN true WHEN 'bad' THEN false END AS good
    FROM judged_pairs
),
latest AS (
    SELECT corpus, w1, w2, arg_max({'g': good}, (judged_at, judgement_id)).g AS good,
        count(*) AS n_judgements,
        (bool_or(good) IS TRUE AND bool_or(NOT good) IS TRUE) AS disagree
    FROM j GROUP BY corpus, w1, w2
)"""

LATEST_JUDGEMENTS_SQL = _LATEST + "\nSELECT * FROM latest"

_RANKED_WITH_VERDICTS = (
    _BASE.replace("WITH ", "WITH " + _LATEST.replace("WITH ", "", 1) + ",", 1)
    + """, rv AS (
    SELECT r.*, l.good FROM ranked r LEFT JOIN latest l
    ON r.corpus = l.corpus AND r.w1 = l.w1 AND r.w2 = l.w2
)
"""
)

REVIEW_COLLOCATIONS_SQL = _RANKED_WITH_VERDICTS + """
SELECT corpus, decade, count(*) FILTER (WHERE good) AS n_good,
    count(*) FILTER (WHERE NOT good) AS n_bad, count(*) FILTER (WHERE good IS NULL) AS n_unjudged
FROM rv GROUP BY corpus, decade"""

JUDGED_PRECISION_AT_K_SQL = _RANKED_WITH_VERDICTS + """
, ks AS (SELECT unnest([10, 50, 100]) AS k)
SELECT corpus, decade, CAST(k AS INTEGER) AS k,
    count(*) FILTER (WHERE good IS NOT NULL) AS n_judged, count(*) FILTER (WHERE good) AS n_good,
    CASE WHEN count(*) FILTER (WHERE good IS NOT NULL) > 0 THEN
        count(*) FILTER (WHERE good) / count(*) FILTER (WHERE good IS NOT NULL) END AS precision
FROM rv JOIN ks ON rv.rank <= ks.k GROUP BY corpus, decade, k"""

DEDUPE_RESCANNED_PAGES_SQL = """
SELECT min(page_id) AS page_id, volume_id, page_no, text,
    arg_min(ocr_confidence, page_id) AS ocr_confidence, count(*) AS n_copies
FROM book_pages GROUP BY volume_id, page_no, text"""

_PAGE_TOKENS = """
pv AS (
    SELECT p.page_id, p.volume_id, p.text, v.corpus, v.pub_year AS year
    FROM book_pages p JOIN volumes v ON p.volume_id = v.volume_id
),
toks AS (
    SELECT *, regexp_extract_all(text, '[^ \\t\\n\\r]+') AS t FROM pv
    WHERE text IS NOT NULL AND year IS NOT NULL
),
grams AS (
    SELECT corpus, year, volume_id, page_id, unnest(t) AS ngram, 1 AS arity FROM toks
    UNION ALL
    SELECT corpus, year, volume_id, page_id,
        unnest(list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS ngram,
        2 AS arity
    FROM toks WHERE len(t) >= 2
),
page_counts AS (
    SELECT corpus, ngram, CAST(year AS INTEGER) AS year, CAST(arity AS INTEGER) AS arity,
        count(*) AS match_count, count(DISTINCT page_id) AS page_count,
        count(DISTINCT volume_id) AS volume_count
    FROM grams GROUP BY corpus, ngram, year, arity
)"""

VOLUME_DECADE_PROFILE_SQL = """
WITH pv AS (
    SELECT p.*, v.corpus, CAST(v.pub_year - v.pub_year % 10 AS INTEGER) AS decade
    FROM book_pages p JOIN volumes v ON p.volume_id = v.volume_id
)
SELECT corpus, decade, count(DISTINCT volume_id) AS n_volumes, count(*) AS n_pages,
    CAST(coalesce(sum(len(regexp_extract_all(text, '[^ \\t\\n\\r]+')))
        FILTER (WHERE text IS NOT NULL), 0) AS BIGINT) AS n_tokens
FROM pv GROUP BY corpus, decade"""

PAGE_NGRAM_COUNTS_SQL = "WITH " + _PAGE_TOKENS + """
SELECT corpus, ngram, year, arity, match_count, page_count, volume_count FROM page_counts"""

COLLOCATIONS_FROM_PAGES_SQL = (
    "WITH " + _PAGE_TOKENS + """,
stop_norm AS (
    SELECT list_name, corpus,
        lower(regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS word
    FROM stop_lists
),
stop AS (SELECT DISTINCT corpus, word FROM stop_norm),
recs AS (
    SELECT corpus, year, CAST(year - year % 10 AS INTEGER) AS decade, arity, match_count,
        split_part(ngram, ' ', 1) AS w1,
        CASE WHEN arity = 2 THEN split_part(ngram, ' ', 2) END AS w2
    FROM page_counts
),
kept AS (
    SELECT r.* FROM recs r
    WHERE NOT EXISTS (SELECT 1 FROM stop s WHERE s.corpus = r.corpus AND s.word = lower(r.w1))
      AND (r.arity = 1 OR (r.w2 <> '' AND NOT EXISTS (
            SELECT 1 FROM stop s WHERE s.corpus = r.corpus AND s.word = lower(r.w2))))
)"""
    + _counting(("decade",))
    + f"\nSELECT {_RESULT} FROM ranked"
)

ALL = {
    name[: -len("_SQL")].lower(): value
    for name, value in dict(globals()).items()
    if name.endswith("_SQL") and isinstance(value, str)
}

_STAGE_COUNTS = {
    "lines_read": "SELECT corpus, count(*) AS n FROM lines GROUP BY corpus",
    "lines_rejected": "SELECT corpus, count(*) AS n FROM classified WHERE reason IS NOT NULL GROUP BY corpus",
    "unigram_records": "SELECT corpus, count(*) AS n FROM recs WHERE arity = 1 GROUP BY corpus",
    "bigram_records": "SELECT corpus, count(*) AS n FROM recs WHERE arity = 2 GROUP BY corpus",
    "unigrams_stopped": "SELECT corpus, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.arity = 1 AND k.src_file = r.src_file AND k.row_key = r.row_key AND k.source_arity = r.source_arity AND k.ngram = r.ngram AND k.year = r.year AND k.match_count = r.match_count)) AS n FROM recs r WHERE arity = 1 GROUP BY corpus",
    "bigrams_stopped": "SELECT corpus, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.arity = 2 AND k.src_file = r.src_file AND k.row_key = r.row_key AND k.source_arity = r.source_arity AND k.ngram = r.ngram AND k.year = r.year AND k.match_count = r.match_count)) AS n FROM recs r WHERE arity = 2 GROUP BY corpus",
    "unigram_keys": "SELECT corpus, count(*) AS n FROM uni GROUP BY corpus",
    "bigram_keys": "SELECT corpus, count(*) AS n FROM bi GROUP BY corpus",
    "decades": "SELECT corpus, count(*) AS n FROM tot GROUP BY corpus",
    "pairs_joined": "SELECT corpus, count(*) AS n FROM p3 GROUP BY corpus",
    "pairs_reported": "SELECT corpus, count(*) AS n FROM ranked GROUP BY corpus",
}

COLLOCATION_JOB_STATS_SQL = _BASE + ", corpora AS (SELECT DISTINCT corpus FROM lines)\n" + "\nUNION ALL\n".join(
    f"SELECT c.corpus, '{stage}' AS stage, CAST(coalesce(s.n, 0) AS BIGINT) AS n_rows "
    f"FROM corpora c LEFT JOIN ({q}) s ON s.corpus = c.corpus"
    for stage, q in _STAGE_COUNTS.items()
)

ALL["collocation_job_stats"] = COLLOCATION_JOB_STATS_SQL

STAGE_ROUND_TRIP_SQL = _BASE + "SELECT corpus, decade, w1, w2, llr FROM scored"

INGEST_NGRAM_LINES_SQL = _BASE + """
SELECT src_file, row_key, corpus, ngram, CASE WHEN arity = 1 THEN [w1] ELSE [w1, w2] END AS words,
    arity, year, decade, match_count
FROM recs"""

STREAMING_NGRAM_INGEST_SQL = INGEST_NGRAM_LINES_SQL
STREAMING_DECADE_COUNTS_SQL = TAGGED_COUNTS_SQL
INCREMENTAL_COUNT_MERGE_SQL = TAGGED_COUNTS_SQL

ALL.update(
    stage_round_trip=STAGE_ROUND_TRIP_SQL,
    ingest_ngram_lines=INGEST_NGRAM_LINES_SQL,
    streaming_ngram_ingest=STREAMING_NGRAM_INGEST_SQL,
    streaming_decade_counts=STREAMING_DECADE_COUNTS_SQL,
    incremental_count_merge=INCREMENTAL_COUNT_MERGE_SQL,
    staged_collocation_job=STAGED_COLLOCATION_JOB_SQL,
    resume_collocation_job=RESUME_COLLOCATION_JOB_SQL,
    streaming_collocations=STREAMING_COLLOCATIONS_SQL,
    refresh_collocations_incremental=REFRESH_COLLOCATIONS_INCREMENTAL_SQL,
    totals_side_output=TOTALS_SIDE_OUTPUT_SQL,
)

STREAMING_LANDING_MONITOR_SQL = _BASE + """
SELECT corpus, source_arity, CAST(date_trunc('hour', landed_at) AS TIMESTAMP) AS hour,
    count(*) AS n_lines, count(*) FILTER (WHERE reason IS NOT NULL) AS n_rejected,
    count(DISTINCT src_file) AS n_files
FROM classified GROUP BY ALL"""

ALL["streaming_landing_monitor"] = STREAMING_LANDING_MONITOR_SQL


#: Files held whole by an earlier one; {match} are further columns that tell rows apart.
_REDELIVERED = """
WITH lines AS (SELECT 1 AS source_arity, * FROM onegram_lines UNION ALL SELECT 2, * FROM twogram_lines),
file_rows AS (SELECT DISTINCT source_arity, src_file, row_key, line{match} FROM lines),
files AS (
    SELECT source_arity, src_file, landed_at, n FROM
        (SELECT source_arity, src_file, min(landed_at) AS landed_at FROM lines GROUP BY ALL)
        JOIN (SELECT source_arity, src_file, count(*) AS n FROM file_rows GROUP BY ALL) USING (source_arity, src_file)),
shared AS (
    SELECT a.source_arity, a.src_file, b.src_file AS other, count(*) AS n
    FROM file_rows a JOIN file_rows b USING (source_arity, row_key, line{match})
    WHERE a.src_file <> b.src_file GROUP BY ALL),
redelivered AS (
    SELECT f.source_arity, f.src_file, arg_min(o.src_file, (o.landed_at, o.src_file)) AS duplicate_of,
        f.n AS n_lines, arg_min(o.n, (o.landed_at, o.src_file)) AS n_original_lines
    FROM files f JOIN shared s ON (s.source_arity, s.src_file, s.n) = (f.source_arity, f.src_file, f.n)
    JOIN files o ON (o.source_arity, o.src_file) = (s.source_arity, s.other)
    WHERE (o.landed_at, o.src_file) < (f.landed_at, f.src_file) GROUP BY ALL)
"""

REDELIVERED_FILES_SQL = _REDELIVERED.format(match="") + "SELECT * FROM redelivered"

CLEAN_RELEASE_LINES_SQL = _REDELIVERED.format(match=", corpus") + """
SELECT DISTINCT ON (source_arity, src_file, row_key) source_arity, src_file, row_key, corpus, landed_at, line
FROM lines ANTI JOIN redelivered USING (source_arity, src_file)
ORDER BY source_arity, src_file, row_key, landed_at, corpus, line"""

ALL.update(redelivered_files=REDELIVERED_FILES_SQL, clean_release_lines=CLEAN_RELEASE_LINES_SQL)

SIMILAR_WORDS_SQL = _with() + """
, strong AS (SELECT * FROM scored WHERE llr >= 10.83 AND c12 > CAST(c1 AS DOUBLE) * c2 / n),
contexts AS (
    SELECT corpus, w1 AS word, 'after' AS side, w2 AS other FROM strong
    UNION ALL SELECT corpus, w2, 'before', w1 FROM strong),
sizes AS (SELECT corpus, word, count(*) AS n FROM contexts GROUP BY ALL),
shared AS (
    SELECT a.corpus, a.word, b.word AS similar_word, count(*) AS n_shared
    FROM contexts a JOIN contexts b USING (corpus, side, other)
    WHERE a.word <> b.word GROUP BY ALL HAVING count(*) >= 2),
both_ AS (
    SELECT s.*, n_shared / (a.n + b.n - n_shared) AS similarity FROM shared s
    JOIN sizes a ON (a.corpus, a.word) = (s.corpus, s.word)
    JOIN sizes b ON (b.corpus, b.word) = (s.corpus, s.similar_word))
SELECT corpus, word, CAST(row_number() OVER (PARTITION BY corpus, word
    ORDER BY n_shared DESC, similarity DESC, similar_word) AS INTEGER) AS rank, similar_word, n_shared, similarity
FROM both_ QUALIFY rank <= 10"""

COMPARE_PAIR_MEASURES_SQL = _with() + _LATEST.replace("WITH", ",", 1) + """
, judged AS (
    SELECT s.*, good FROM scored s JOIN latest USING (corpus, w1, w2)
    WHERE good IS NOT NULL AND least(c1, c2, c12, n) > 0),
valued AS (
    SELECT corpus, good, unnest([
        {'measure': 'count', 'value': CAST(c12 AS DOUBLE)}, {'measure': 'llr', 'value': llr},
        {'measure': 'pmi', 'value': log2(CAST(c12 AS DOUBLE) * n / (CAST(c1 AS DOUBLE) * c2))},
        {'measure': 't_score', 'value': (c12 - CAST(c1 AS DOUBLE) * c2 / n) / sqrt(c12)},
        {'measure': 'dice', 'value': 2.0::DOUBLE * c12 / (c1 + c2)}], recursive := true)
    FROM judged),
rounded AS (SELECT corpus, measure, good, round(value, 6) + 0.0 AS value FROM valued)
SELECT corpus, measure, count(*) FILTER (WHERE good) AS n_good, count(*) FILTER (WHERE NOT good) AS n_bad,
    (SELECT avg(CASE WHEN g.value > b.value THEN 1.0 WHEN g.value = b.value THEN 0.5 ELSE 0.0 END)
     FROM rounded g, rounded b
     WHERE g.good AND NOT b.good AND (g.corpus, g.measure) = (r.corpus, r.measure)
       AND (b.corpus, b.measure) = (r.corpus, r.measure)) AS auc
FROM rounded r GROUP BY corpus, measure"""

ALL.update(similar_words=SIMILAR_WORDS_SQL, compare_pair_measures=COMPARE_PAIR_MEASURES_SQL)

HOT_WORD_REPORT_SQL = _BASE + """
SELECT corpus, decade, w1 AS word,
    CAST(row_number() OVER (PARTITION BY corpus, decade ORDER BY count(*) DESC, w1) AS INTEGER) AS rank,
    count(*) AS n_pairs, count(*) / sum(count(*)) OVER (PARTITION BY corpus, decade) AS share
FROM bi GROUP BY corpus, decade, w1"""

#: The kept records once for each window of three decades that they fall in.
_WINDOWS = _counting(("last_decade",)).replace("FROM kept", "FROM windowed")
COLLOCATIONS_BY_WINDOW_SQL = "WITH " + _PARSE + """,
ends AS (SELECT DISTINCT corpus, decade AS last_decade FROM kept WHERE arity = 1),
windowed AS (
    SELECT k.*, last_decade FROM kept k JOIN ends e
    ON k.corpus = e.corpus AND k.decade BETWEEN last_decade::BIGINT - 20 AND last_decade)
""" + _WINDOWS + "\nSELECT " + _RESULT.replace("decade", "last_decade") + " FROM ranked"

DECADE_KEYWORDS_SQL = _BASE + f"""
, word_all AS (SELECT corpus, word, CAST(sum(c) AS BIGINT) AS c_all FROM uni GROUP BY ALL),
tot_all AS (SELECT corpus, CAST(sum(n) AS BIGINT) AS n_all FROM tot GROUP BY ALL),
keyed AS (
    SELECT *, {_llr('c_all', 'n', 'c', 'n_all')} AS llr
    FROM uni JOIN tot USING (corpus, decade) JOIN word_all USING (corpus, word) JOIN tot_all USING (corpus))
SELECT corpus, decade, CAST(row_number() OVER (PARTITION BY corpus, decade
    ORDER BY round(llr, 6) DESC, word) AS INTEGER) AS rank, word, c, c_all, llr
FROM keyed WHERE round(llr, 6) > 0 AND c / n > c_all / n_all QUALIFY rank <= 100"""

STAGE_TEXT_LAYOUTS_SQL = _BASE + """
SELECT corpus, 'step1' AS stage, concat_ws(chr(9), decade, 'U', word, c) AS line FROM uni
UNION ALL SELECT corpus, 'step1', concat_ws(chr(9), decade, 'B', w1 || ' ' || w2, c12) FROM bi
UNION ALL SELECT corpus, 'counters', concat_ws(chr(9), decade, 'N', '*', n) FROM tot
UNION ALL SELECT corpus, 'step2', concat_ws(chr(9), decade, w1, w2, c1, c12) FROM p1"""

ALL.update(
    hot_word_report=HOT_WORD_REPORT_SQL,
    collocations_by_window=COLLOCATIONS_BY_WINDOW_SQL,
    decade_keywords=DECADE_KEYWORDS_SQL,
    stage_text_layouts=STAGE_TEXT_LAYOUTS_SQL,
)

WITHDRAW_REDELIVERED_FILES_SQL = (
    "WITH gone AS (" + _REDELIVERED.format(match="") + "SELECT source_arity, src_file FROM redelivered),"
    + TAGGED_COUNTS_SQL.removeprefix("WITH ").replace("FROM lines\n", "FROM lines ANTI JOIN gone USING (source_arity, src_file)\n", 1)
)

RESPELLED_PAIRS_SQL = _BASE + """
SELECT a.corpus, a.decade, a.w1, a.w2, 'case' AS kind, a.llr, b.w1 AS other_w1, b.w2 AS other_w2, b.llr AS other_llr
FROM ordered a JOIN ordered b ON (a.corpus, a.decade, lower(a.w1), lower(a.w2)) = (b.corpus, b.decade, lower(b.w1), lower(b.w2))
WHERE b.rank < a.rank AND NOT EXISTS (
    SELECT 1 FROM ordered c WHERE c.rank < b.rank
    AND (a.corpus, a.decade, lower(a.w1), lower(a.w2)) = (c.corpus, c.decade, lower(c.w1), lower(c.w2)))
UNION ALL
SELECT a.corpus, a.decade, a.w1, a.w2, 'prefix', a.llr, b.w1, b.w2, b.llr
FROM scored a JOIN scored b ON (a.corpus, a.decade, a.w2) = (b.corpus, b.decade, b.w2) AND substr(a.w1, 2) = b.w1
WHERE a.corpus = 'heb' AND b.w1 <> '' AND left(a.w1, 1) IN ('ב', 'ה', 'ו', 'כ', 'ל', 'מ', 'ש')"""

PHRASE_FREQUENCY_BY_YEAR_SQL = "WITH " + _PARSE + """,
pairs AS (SELECT * FROM recs WHERE arity = 2),
totals AS (SELECT corpus, year, CAST(sum(match_count) AS BIGINT) AS total FROM pairs GROUP BY ALL),
phrases AS (SELECT DISTINCT corpus, w1, w2 FROM judged_pairs),
counted AS (SELECT corpus, w1, w2, year, CAST(sum(match_count) AS BIGINT) AS c FROM pairs GROUP BY ALL),
shares AS (
    SELECT p.*, t.year, coalesce(c.c, 0) AS match_count, t.total,
        CASE WHEN t.total <> 0 THEN coalesce(c.c, 0) / t.total END AS share
    FROM phrases p JOIN totals t USING (corpus) LEFT JOIN counted c USING (corpus, w1, w2, year))
SELECT a.corpus, a.w1, a.w2, a.year, a.match_count, a.total, a.share, avg(b.share) AS smoothed
FROM shares a JOIN shares b ON (a.corpus, a.w1, a.w2) = (b.corpus, b.w1, b.w2) AND abs(CAST(a.year AS BIGINT) - b.year) <= 3
GROUP BY ALL"""

# Every count is taken again from the n-grams of all other volumes.
SINGLE_BOOK_COLLOCATIONS_SQL = COLLOCATIONS_FROM_PAGES_SQL.removesuffix(f"\nSELECT {_RESULT} FROM ranked") + f""",
used AS (
    SELECT r.corpus, r.decade, r.rank, g.volume_id, count(*) AS times
    FROM ranked r JOIN grams g ON r.corpus = g.corpus AND r.decade = g.year - g.year % 10 AND g.arity = 2 AND g.ngram = r.w1 || ' ' || r.w2
    GROUP BY ALL),
top AS (
    SELECT corpus, decade, rank, count(*) AS n_volumes, arg_min(volume_id, (-times, volume_id)) AS top_volume_id, max(times) AS top_count
    FROM used GROUP BY ALL),
words AS (
    SELECT corpus, year - year % 10 AS decade, volume_id, ngram AS word, count(*) AS c FROM grams g
    WHERE arity = 1 AND NOT EXISTS (SELECT 1 FROM stop s WHERE s.corpus = g.corpus AND s.word = lower(g.ngram)) GROUP BY ALL),
others AS (
    SELECT t.corpus, t.decade, t.top_volume_id, w.word, sum(w.c) AS c
    FROM (SELECT DISTINCT corpus, decade, top_volume_id FROM top) t
    JOIN words w ON (w.corpus, w.decade) = (t.corpus, t.decade) AND w.volume_id <> t.top_volume_id GROUP BY ALL),
left_over AS (SELECT corpus, decade, top_volume_id, sum(c) AS n FROM others GROUP BY ALL),
again AS (
    SELECT r.*, t.n_volumes, t.top_volume_id, t.top_count, CAST(coalesce(a.c, 0) AS BIGINT) AS o1,
        CAST(coalesce(b.c, 0) AS BIGINT) AS o2, r.c12 - t.top_count AS o12, CAST(coalesce(l.n, 0) AS BIGINT) AS o
    FROM ranked r JOIN top t USING (corpus, decade, rank)
    LEFT JOIN others a ON (a.corpus, a.decade, a.top_volume_id, a.word) = (r.corpus, r.decade, t.top_volume_id, r.w1)
    LEFT JOIN others b ON (b.corpus, b.decade, b.top_volume_id, b.word) = (r.corpus, r.decade, t.top_volume_id, r.w2)
    LEFT JOIN left_over l ON (l.corpus, l.decade, l.top_volume_id) = (r.corpus, r.decade, t.top_volume_id))
SELECT corpus, decade, rank, w1, w2, c12, llr, n_volumes, top_volume_id, top_count, {_llr('o1', 'o2', 'o12', 'o')} AS llr_without
FROM again"""

ALL.update(
    withdraw_redelivered_files=WITHDRAW_REDELIVERED_FILES_SQL,
    respelled_pairs=RESPELLED_PAIRS_SQL,
    phrase_frequency_by_year=PHRASE_FREQUENCY_BY_YEAR_SQL,
    single_book_collocations=SINGLE_BOOK_COLLOCATIONS_SQL,
)
