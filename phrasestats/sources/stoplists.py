"""Stop-word list files: one word per physical line."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasestats.sources.tables import read_table

STOP_LIST_COLUMNS = ["list_name", "corpus", "line_no", "line"]


def read_stop_list_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``stop_lists`` table of a table folder (one row per physical line)."""
    return read_table(spark, base_dir, "stop_lists").select(STOP_LIST_COLUMNS)


def read_stop_list_files(
    spark: SparkSession, lists: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Read stop-list text files, given as ``{corpus: [path, ...]}``, as UTF-8.

    Lines end at ``\\n``; a carriage return before it stays on the line and is
    removed later by normalization.  A final line break adds no empty line.
    Any file name is accepted.  A missing or unreadable file raises.
    """
    frames = []
    for corpus, paths in lists.items():
        for path in paths:
            whole = spark.read.text(path, wholetext=True)
            frames.append(
                whole.select(
                    F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias(
                        "list_name"
                    ),
                    F.lit(corpus).alias("corpus"),
                    F.posexplode(
                        F.split(F.regexp_replace("value", r"\n\z", ""), "\n", -1)
                    ).alias("pos", "line"),
                ).select(
                    "list_name",
                    "corpus",
                    (F.col("pos") + 1).cast("int").alias("line_no"),
                    "line",
                )
            )
    if not frames:
        raise ValueError("no stop-list files given")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
