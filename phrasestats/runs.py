"""Ready-made runs over a folder of standard tables.

Each function takes a session and a folder holding the Parquet tables
``onegram_lines``, ``twogram_lines``, ``stop_lists``, ``judged_pairs``,
``volumes`` and ``book_pages`` (as ``<name>.parquet``) and returns the
result as a DataFrame.  Runs that use the count tables several times write
them once to the session's shared checkpoint folder first (see
:func:`phrasestats.session.stage_table`); runs that write files put them in
a new folder there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasestats.operators import analysis, approx, audits, classifier, hyphens, measures, pages, phrases, respellings, reviews, similar, trends
from phrasestats.operators import records as rec
from phrasestats.operators import stopwords as stops
from phrasestats.operators.counts import select_kind as pick_kind
from phrasestats.operators.joins import attach_first_count as lookup_first
from phrasestats.operators.joins import attach_second_count as lookup_second
from phrasestats.operators.joins import attach_total as lookup_total
from phrasestats.operators.ranking import ordered_report as layout_report
from phrasestats.operators.ranking import top_k
from phrasestats.operators.scores import contingency_table as cells
from phrasestats.operators.scores import inconsistent_pairs as bad_tables
from phrasestats.plans import collocations as plan
from phrasestats.plans import books, incremental, ingest, periods, release, staged
from phrasestats.session import fresh_dir, stage_table
from phrasestats.sources.lines import read_line_tables
from phrasestats.sources.stoplists import read_stop_list_table
from phrasestats.sources.tables import read_table

RESULT_KEY = ["corpus", "decade"]


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_line_tables(spark, base_dir)


def _stops(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_stop_list_table(spark, base_dir)


def _counts(spark: SparkSession, base_dir: str, stage: bool = True, by=RESULT_KEY) -> plan.Counts:
    return plan.count_lines(_lines(spark, base_dir), _stops(spark, base_dir), by, stage=stage)


def _scored_and_ranked(spark: SparkSession, base_dir: str, k: int = 100) -> tuple[DataFrame, DataFrame]:
    counts = _counts(spark, base_dir)
    scored = stage_table(plan.scored_pairs(counts), "scored")
    return scored, plan.rank_pairs(scored, k, counts.by)


# Lines, records and stop words -------------------------------------------


def read_ngram_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both raw line tables as one table, tagged with the file set (1 or 2)."""
    return _lines(spark, base_dir)


def parse_ngram_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed one- and two-word records of every well-formed line."""
    return rec.parse_ngram_lines(_lines(spark, base_dir))


def quarantine_bad_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rejected line with the first rule it fails."""
    return rec.quarantine_bad_lines(_lines(spark, base_dir))


def split_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Well-formed lines with all their words, for inspecting the routing."""
    return rec.split_words(_lines(spark, base_dir)).drop("source_arity")


def route_by_arity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records and count per file set and word-count route."""
    return rec.route_by_arity(_lines(spark, base_dir))


def decade_of_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each year seen with its decade, records and count."""
    return rec.decade_of_year(_lines(spark, base_dir))


def load_stop_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stop list's distinct normalized words."""
    return stops.load_stop_words(_stops(spark, base_dir)).select("list_name", "corpus", "word")


def merge_stop_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each corpus's stop set with the number of lists holding each word."""
    return stops.merge_stop_words(_stops(spark, base_dir))


def stop_list_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Blank, repeated and altered entries per stop list."""
    return stops.stop_list_audit(_stops(spark, base_dir))


def filter_stop_unigrams(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-word records whose word is not a stop word of their corpus."""
    records = rec.parsed_records(_lines(spark, base_dir))
    return stops.filter_stop_unigrams(records, _stops(spark, base_dir))


def filter_stop_bigrams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-word records with no stop word and a non-empty second word."""
    records = rec.parsed_records(_lines(spark, base_dir))
    return stops.filter_stop_bigrams(records, _stops(spark, base_dir))


# Counts ------------------------------------------------------------------


def unigram_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """c per corpus, decade and word."""
    return _counts(spark, base_dir, stage=False).unigrams


def bigram_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """c12 per corpus, decade and ordered pair."""
    return _counts(spark, base_dir, stage=False).bigrams


def decade_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """n per corpus and decade: the kept word count."""
    return _counts(spark, base_dir, stage=False).totals


def tagged_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word, pair and total counts as one table tagged U, B and N."""
    return _counts(spark, base_dir).tagged()


def select_kind(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pair rows of the tagged count table, with their own word columns."""
    return pick_kind(_counts(spark, base_dir).tagged(), "B")


# Lookups and scores ------------------------------------------------------


def attach_first_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs with the count of their first word."""
    c = _counts(spark, base_dir)
    return lookup_first(c.bigrams, c.unigrams)


def attach_second_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs with the counts of both words."""
    c = _counts(spark, base_dir)
    return lookup_second(lookup_first(c.bigrams, c.unigrams), c.unigrams)


def attach_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs with both word counts and their decade total."""
    c = _counts(spark, base_dir)
    return lookup_total(lookup_second(lookup_first(c.bigrams, c.unigrams), c.unigrams), c.totals)


def contingency_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each pair's 2x2 table and whether it is consistent."""
    return cells(plan.pairs_with_counts(_counts(spark, base_dir)))


def score_llr(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pair with its log-likelihood ratio."""
    return plan.scored_pairs(_counts(spark, base_dir))


def inconsistent_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs whose counts cannot form a valid 2x2 table."""
    return bad_tables(plan.pairs_with_counts(_counts(spark, base_dir)))


def dropped_pairs_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counted pairs left out of scoring, with the missing word count."""
    c = _counts(spark, base_dir)
    return analysis.dropped_pairs_audit(c.bigrams, c.unigrams)


# Rankings ----------------------------------------------------------------


def extract_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 100 pairs by log-likelihood ratio per corpus and decade."""
    return plan.extract_collocations(_lines(spark, base_dir), _stops(spark, base_dir))


def top_k_pairs(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The k best pairs per corpus and decade (rank, words and score)."""
    scored = plan.scored_pairs(_counts(spark, base_dir))
    return top_k(scored, k, RESULT_KEY).select(*RESULT_KEY, "rank", "w1", "w2", "llr")


def ordered_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report rows (phrase and score), each decade together and in rank order."""
    return layout_report(extract_collocations(spark, base_dir))


def collocations_by_century(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 100 pairs per corpus and century."""
    return plan.extract_collocations(
        _lines(spark, base_dir), _stops(spark, base_dir), by=("corpus", "century")
    )


def collocations_all_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 100 pairs per corpus over all years together."""
    return plan.extract_collocations(_lines(spark, base_dir), _stops(spark, base_dir), by=("corpus",))


def top_collocates_per_word(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten strongest second words of every first word per corpus and decade."""
    return analysis.top_collocates_per_word(plan.scored_pairs(_counts(spark, base_dir)))


def collocation_trajectory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decade-by-decade score of every pair that ever reaches a top 100."""
    scored, ranked = _scored_and_ranked(spark, base_dir)
    return analysis.collocation_trajectory(scored, ranked)


def new_collocations_by_decade(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top pairs that were not in the previous decade's top list."""
    return analysis.new_collocations_by_decade(extract_collocations(spark, base_dir))


def top_unigrams_by_decade(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 most frequent kept words per corpus and decade, with their share of n."""
    c = _counts(spark, base_dir)
    return analysis.top_unigrams(c.unigrams, c.totals)


def top_bigrams_by_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 most frequent kept pairs per corpus and decade, flagged if in the score top 100."""
    c = _counts(spark, base_dir)
    ranked = plan.rank_pairs(plan.scored_pairs(c))
    return analysis.top_bigrams_by_count(c.bigrams, ranked)


def count_frequency_spectrum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct pairs per power-of-two count band."""
    return analysis.count_frequency_spectrum(_counts(spark, base_dir, stage=False).bigrams)


def symmetric_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs scored in both word orders, side by side."""
    return analysis.symmetric_pairs(plan.scored_pairs(_counts(spark, base_dir)))


def hot_word_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The words that head most pairs of each corpus and decade."""
    return analysis.hot_word_report(_counts(spark, base_dir, stage=False).bigrams)


def collocations_by_window(spark: SparkSession, base_dir: str, width: int = 3) -> DataFrame:
    """Top 100 pairs per corpus and sliding window of ``width`` decades."""
    return periods.collocations_by_window(_counts(spark, base_dir), width)


def collocation_change_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the latest month's deliveries changed in the rankings."""
    return periods.change_report(_lines(spark, base_dir), _stops(spark, base_dir))


def decade_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 words most typical of each decade of a corpus."""
    return periods.decade_keywords(_counts(spark, base_dir))


def stop_word_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count removed by the stop lists per corpus and decade."""
    records = rec.parsed_records(_lines(spark, base_dir))
    kept = plan.kept_records(records, stops.stop_word_set(_stops(spark, base_dir)))
    return analysis.stop_word_impact(records, kept)


def corpus_decade_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records, words, pairs, scored pairs and total per corpus and decade."""
    records = rec.parsed_records(_lines(spark, base_dir))
    c = _counts(spark, base_dir)
    return analysis.corpus_decade_profile(
        records, c.unigrams, c.bigrams, plan.pairs_with_counts(c), c.totals
    )


def collocation_job_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts at each stage of the collocation job, per corpus."""
    return plan.job_stats(_lines(spark, base_dir), _stops(spark, base_dir))


# Audits ------------------------------------------------------------------


def duplicate_lines_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw lines that occur in two or more input rows."""
    return audits.duplicate_lines_audit(_lines(spark, base_dir))


def redelivered_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files all of whose lines an earlier file holds already."""
    return audits.redelivered_files(_lines(spark, base_dir))


def clean_release_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """A release without copied rows and re-delivered files, written and read back."""
    folder = fresh_dir(spark, "clean-release")
    release.write_clean_release(_lines(spark, base_dir), folder)
    return release.read_clean_release(spark, folder).select(
        "source_arity", "src_file", "row_key", "corpus", "landed_at", "line"
    )


def withdraw_redelivered_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standing counts and rankings of all files, corrected by taking re-delivered ones out again."""
    lines, stop_lists, root = _lines(spark, base_dir), _stops(spark, base_dir), fresh_dir(spark, "standing")
    tagged = incremental.merge_batch_counts(lines, stop_lists, f"{root}/counts")
    incremental.rank_again(tagged, tagged.select(*RESULT_KEY).distinct(), f"{root}/ranking")
    touched = incremental.withdraw_files(lines, audits.redelivered_files(lines), stop_lists, f"{root}/counts")
    tagged = incremental.read_merged_counts(spark, f"{root}/counts")
    incremental.rank_again(tagged, touched, f"{root}/ranking")
    return tagged


# Reviews -----------------------------------------------------------------


def _latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return reviews.latest_judgements(read_table(spark, base_dir, "judged_pairs"))


def latest_judgements(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current verdict per judged pair, with a disagreement flag."""
    return _latest(spark, base_dir)


def review_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Good, bad and unjudged pairs among each decade's top 100."""
    return reviews.review_collocations(extract_collocations(spark, base_dir), _latest(spark, base_dir))


def judged_precision_at_k(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision of the judged pairs among the top 10, 50 and 100."""
    return reviews.judged_precision_at_k(extract_collocations(spark, base_dir), _latest(spark, base_dir))


def _scored_all_years(spark: SparkSession, base_dir: str) -> DataFrame:
    return stage_table(plan.scored_pairs(_counts(spark, base_dir, by=("corpus",))), "scored-all-years")


def compare_pair_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well each measure separates the pairs judged good from those judged bad."""
    return measures.compare_pair_measures(_scored_all_years(spark, base_dir), _latest(spark, base_dir))


def similar_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each word, the ten that share the most significant neighbours with it."""
    return similar.similar_words(_scored_all_years(spark, base_dir))


def respelled_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored pairs that only repeat another one in other case or with a Hebrew prefix."""
    return respellings.respelled_pairs(stage_table(score_llr(spark, base_dir), "scored"))


def phrase_frequency_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """The judged pairs' share of all word pairs, year by year and smoothed."""
    return trends.phrase_frequency_by_year(rec.parsed_records(_lines(spark, base_dir)), read_table(spark, base_dir, "judged_pairs"))


# Pages -------------------------------------------------------------------


def _pages(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "book_pages"), read_table(spark, base_dir, "volumes")


def dedupe_rescanned_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """One copy of each page scanned more than once."""
    return pages.dedupe_rescanned_pages(read_table(spark, base_dir, "book_pages"))


def volume_decade_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volumes, pages and tokens per corpus and publication decade."""
    return pages.volume_decade_profile(*_pages(spark, base_dir))


def page_ngram_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One- and two-word n-gram counts per corpus and year from page text."""
    return pages.page_ngram_counts(*_pages(spark, base_dir))


def collocations_from_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 100 pairs per corpus and decade counted straight from page text."""
    records = pages.page_records(stage_table(page_ngram_counts(spark, base_dir), "page_counts"))
    counts = plan.count_records(records, _stops(spark, base_dir), RESULT_KEY, stage=True)
    return plan.rank_pairs(plan.scored_pairs(counts))


def collocation_concordance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every place in the pages where a top pair of its corpus and decade occurs."""
    ranked = stage_table(collocations_from_pages(spark, base_dir), "page-ranking")
    return pages.concordance(*_pages(spark, base_dir), ranked)


def single_book_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pages' top pairs, scored again without the book that uses each most."""
    return books.single_book_collocations(*_pages(spark, base_dir), _stops(spark, base_dir))


def mend_broken_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages with words joined again that a line end split."""
    return hyphens.mend_broken_words(*_pages(spark, base_dir))


# Jobs that write files -----------------------------------------------------


def write_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the ranked pairs as text report lines and read them back."""
    from phrasestats.sinks.text import read_report, write_report as write_text_report

    path = fresh_dir(spark, "report")
    write_text_report(extract_collocations(spark, base_dir), path)
    return read_report(spark, path)


def stage_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the scored-pair stage as text and read it back."""
    from phrasestats.sinks.text import read_scored_stage, write_scored_stage

    path = fresh_dir(spark, "scored-text")
    write_scored_stage(score_llr(spark, base_dir), path)
    return read_scored_stage(spark, path)


def stage_text_layouts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the first two stages of the job as text and read the lines back."""
    from phrasestats.sinks.text import read_count_stages, write_count_stages

    path = fresh_dir(spark, "count-stages")
    write_count_stages(_counts(spark, base_dir), path)
    return read_count_stages(spark, path)


def totals_side_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write tagged counts split by kind and read only the totals back."""
    return staged.totals_side_output(
        _lines(spark, base_dir), _stops(spark, base_dir), fresh_dir(spark, "job")
    )


def staged_collocation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four-stage job with kept stage tables; returns the final ranking."""
    out = staged.run_staged_job(_lines(spark, base_dir), _stops(spark, base_dir), fresh_dir(spark, "job"))
    return out["final"].select(*RESULT_KEY, *plan.RESULT_COLUMNS)


def resume_collocation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staged job stopped after its second stage, then started again to completion."""
    job_dir = fresh_dir(spark, "job")
    lines, stop_lists = _lines(spark, base_dir), _stops(spark, base_dir)
    staged.run_staged_job(lines, stop_lists, job_dir, stop_after="stage2")
    out = staged.run_staged_job(lines, stop_lists, job_dir)
    return out["final"].select(*RESULT_KEY, *plan.RESULT_COLUMNS)


def ingest_ngram_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed records written partitioned by corpus and decade, rejected lines aside."""
    root = fresh_dir(spark, "ingest")
    return ingest.ingest_ngram_lines(_lines(spark, base_dir), f"{root}/records", f"{root}/quarantine")


def export_ngram_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page n-gram counts written as raw 1-gram and 2-gram count files, read back."""
    counts = pages.page_ngram_counts(*_pages(spark, base_dir))
    return ingest.export_ngram_lines(counts, fresh_dir(spark, "export"))


def _landing_batches(lines: DataFrame, n_batches: int) -> list[tuple]:
    """Cut points that split the files into ``n_batches`` groups in landing order.

    Only the distinct landing times travel to the driver (one per file),
    never the lines themselves.
    """
    times = [r[0] for r in lines.select("landed_at").distinct().orderBy("landed_at").collect()]
    if not times:
        return []
    step = max(1, -(-len(times) // n_batches))
    bounds = [times[min(i + step, len(times)) - 1] for i in range(0, len(times), step)]
    lows = [None] + bounds[:-1]
    return list(zip(lows, bounds))


def _between(lines: DataFrame, low, high) -> DataFrame:
    cond = F.col("landed_at") <= F.lit(high)
    if low is not None:
        cond = cond & (F.col("landed_at") > F.lit(low))
    return lines.where(cond)


def incremental_count_merge(spark: SparkSession, base_dir: str, n_batches: int = 3) -> DataFrame:
    """Tagged counts merged batch by batch in landing order, with the first batch replayed."""
    lines, stop_lists = _lines(spark, base_dir), _stops(spark, base_dir)
    root = fresh_dir(spark, "merged-counts")
    batches = _landing_batches(lines, n_batches)
    for i, (low, high) in enumerate(batches):
        incremental.merge_batch_counts(_between(lines, low, high), stop_lists, root)
        if i == 0:
            # Offering the same files again must change nothing.
            incremental.merge_batch_counts(_between(lines, low, high), stop_lists, root)
    return incremental.read_merged_counts(spark, root)


def refresh_collocations_incremental(spark: SparkSession, base_dir: str, n_batches: int = 3) -> DataFrame:
    """The standing ranking refreshed after each landing batch, touched decades only."""
    lines, stop_lists = _lines(spark, base_dir), _stops(spark, base_dir)
    root = fresh_dir(spark, "ranking")
    result = None
    for low, high in _landing_batches(lines, n_batches):
        landed = lines.where(F.col("landed_at") <= F.lit(high))
        batch = _between(lines, low, high)
        result = incremental.refresh_collocations(landed, batch, stop_lists, root)
    if result is None:
        return spark.createDataFrame([], plan.extract_collocations(lines, stop_lists).schema)
    return result.select(*RESULT_KEY, *plan.RESULT_COLUMNS)


# Estimates -----------------------------------------------------------------


def approx_vocabulary_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct kept words and pairs per corpus and decade."""
    lines, stop_lists = _lines(spark, base_dir), _stops(spark, base_dir)
    kept = plan.kept_records(rec.parsed_records(lines), stops.stop_word_set(stop_lists))
    totals = plan.count_lines(lines, stop_lists).totals
    return approx.approx_vocabulary_size(kept, totals)


def approx_heavy_bigrams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs holding at least 0.1% of their corpus-decade's positive pair count."""
    records = rec.parsed_records(_lines(spark, base_dir))
    kept = stops.filter_stop_bigrams(records, _stops(spark, base_dir))
    return approx.approx_heavy_bigrams(kept)


def approx_llr_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile score per corpus and decade."""
    return approx.approx_llr_quantiles(plan.scored_pairs(_counts(spark, base_dir)))


def sampled_collocations(spark: SparkSession, base_dir: str, fraction: float = 0.25) -> DataFrame:
    """Each decade's top pairs estimated from a quarter of the count lines."""
    return plan.sampled_collocations(_lines(spark, base_dir), _stops(spark, base_dir), fraction)


def collocation_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """p_good for every pair scored over all years, learnt from reviewer verdicts."""
    scored = _scored_all_years(spark, base_dir)
    labels = _latest(spark, base_dir).where(F.col("good").isNotNull())
    return classifier.train_and_score(scored, labels)


def phrase_growth_rounds(spark: SparkSession, base_dir: str, rounds: int = 3, k: int = 20) -> DataFrame:
    """Top merged pairs per corpus and decade over three rounds of phrase growth."""
    token_pages = phrases.page_tokens(*_pages(spark, base_dir))
    return phrases.phrase_growth_rounds(token_pages, _stops(spark, base_dir), rounds, k)
