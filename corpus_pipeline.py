"""Cleaning a corpus of documents for language-model training, stage by stage.

Each stage takes (spark, docs, table folder) and returns a table; it is
written as Parquet and read again as the next stage's documents.  All stages
but the last keep the columns of ``documents``; the last returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from phrasestats.llm.batches import bound_batches
from phrasestats.llm.exact_dedup import drop_exact_duplicates, without_ids
from phrasestats.llm.language_id import fit_language_model, keep_recognized
from phrasestats.llm.near_duplicates import near_duplicates
from phrasestats.llm.phrase_index import contamination
from phrasestats.llm.segmentation import encode
from phrasestats.session import stage_result, stage_table
from phrasestats.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a recognisable language go; mixed ones stay, and so do all with letters if none is labelled."""
    bound_batches(spark)
    return keep_recognized(docs, fit_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts stays."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies stays: the one with the smallest id."""
    copies = stage_result(spark, lambda: near_duplicates(docs).where("component_id != doc_id").select("doc_id"), "near-copies")
    return without_ids(docs, copies)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which a twentieth or more is benchmark text go."""
    items = read_table(spark, sf_dir, "benchmark")
    found = stage_result(spark, lambda: contamination(docs, items).where("contaminated").select("doc_id"), "contaminated")
    return without_ids(docs, found)


def segment(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's token ids and its next best segmentations."""
    return encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language ID", keep_known_languages),
    ("exact dedup", remove_exact_copies),
    ("near duplicates", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("segmentation", segment),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
