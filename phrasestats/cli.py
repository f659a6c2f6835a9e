"""Command-line job: raw 1-gram and 2-gram count files and stop lists in, text report out.

Usage::

    python -m phrasestats.cli ONEGRAM_DIR TWOGRAM_DIR OUTPUT_DIR \\
        --stop eng-us=/lists/eng-stopwords.txt --stop heb=/lists/heb.txt \\
        [--format sequence] [--overwrite]

The count folders hold text files or SequenceFiles, the format of published
n-gram releases, laid out as ``<corpus>/<n>gram/<file>``.
Which folder holds which file set does not matter: every line is classed by
its own word count.  The report has one folder per corpus and one line per
ranked pair, ``decade<TAB>w1 w2<TAB>llr``, each decade's lines in rank
order.  The exit status is 0 on success, 2 on bad arguments and 1 when a
step fails; an existing output folder is refused unless ``--overwrite`` is
given.  Spark's output commit protocol publishes the report only when the
whole write succeeds.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from phrasestats.plans.collocations import extract_collocations
from phrasestats.sinks.text import OutputExistsError, check_output, write_report
from phrasestats.sources.lines import read_count_files, read_sequence_files
from phrasestats.sources.stoplists import read_stop_list_files

READERS = {"text": read_count_files, "sequence": read_sequence_files}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="phrasestats", description=__doc__.split("\n\n")[0])
    p.add_argument("onegrams", help="folder of 1-gram count files")
    p.add_argument("twograms", help="folder of 2-gram count files")
    p.add_argument("output", help="report folder to create")
    p.add_argument(
        "--stop", action="append", required=True, metavar="CORPUS=PATH",
        help="a stop-list file for a corpus; repeat for more lists",
    )
    p.add_argument("--format", choices=sorted(READERS), default="text", help="what the count files are")
    p.add_argument("--top", type=int, default=100, help="pairs per corpus and decade")
    p.add_argument("--overwrite", action="store_true", help="replace an existing report")
    return p


def _stop_lists(specs: Sequence[str]) -> dict[str, list[str]]:
    lists: dict[str, list[str]] = {}
    for spec in specs:
        corpus, sep, path = spec.partition("=")
        if not sep or not corpus or not path:
            raise ValueError(f"--stop expects CORPUS=PATH, got {spec!r}")
        lists.setdefault(corpus, []).append(path)
    return lists


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job for parsed arguments; raises on any failure."""
    check_output(spark, args.output, args.overwrite)
    read = READERS[args.format]
    lines = read(spark, args.onegrams, 1).unionByName(read(spark, args.twograms, 2))
    stop_lists = read_stop_list_files(spark, _stop_lists(args.stop))
    # Reading every list up front makes an unreadable list fail before any work.
    stop_lists.count()
    ranked = extract_collocations(lines, stop_lists, k=args.top)
    write_report(ranked, args.output, overwrite=args.overwrite)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Entry point; returns the process exit status."""
    try:
        args = _parser().parse_args(argv)
    except SystemExit as exc:
        return int(exc.code or 0) if exc.code not in (None, 0) else 0
    try:
        stops = _stop_lists(args.stop)
    except ValueError as exc:
        print(f"phrasestats: {exc}", file=sys.stderr)
        return 2
    del stops
    own_session = spark is None
    if own_session:
        from phrasestats.session import create_session

        spark = create_session("phrasestats-report")
    try:
        run(spark, args)
        return 0
    except OutputExistsError as exc:
        print(f"phrasestats: {exc}", file=sys.stderr)
        return 1
    except Exception as exc:
        print(f"phrasestats: failed: {exc}", file=sys.stderr)
        return 1
    finally:
        if own_session:
            spark.stop()


if __name__ == "__main__":
    sys.exit(main())
