"""Ready-made runs of the corpus operators over a folder of tables.

Each function takes a session and a folder with ``documents.parquet``,
``benchmark.parquet``, ``conversations.parquet`` and ``embeddings.parquet``,
applies one operator to the whole table and returns its result in plain columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasestats.llm import (
    chat_examples,
    exact_dedup,
    language_id,
    line_dedup,
    near_duplicates,
    packing,
    phrase_index,
    repeated_text,
    segmentation,
    token_counts,
    token_records,
    vector_codes,
    whitening,
)
from phrasestats.llm.batches import bound_batches
from phrasestats.session import fresh_dir, stage_table
from phrasestats.sources.tables import read_table


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.exact_duplicates(read_table(spark, base_dir, "documents"))


def token_file(spark: SparkSession, base_dir: str, end_id: int = 2) -> DataFrame:
    """All documents as binary token records, written and read back."""
    folder = fresh_dir(spark, "token-records")
    token_records.write_token_records(
        read_table(spark, base_dir, "documents"), folder, _vocabulary("byte_bpe_50k.json"), end_id
    )
    return token_records.read_token_records(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Chat examples of ``turns``, written as Parquet and read back as digests."""
    spark = turns.sparkSession
    folder = fresh_dir(spark, "chat-examples")
    chat_examples.format_examples(turns).write.parquet(folder)
    return chat_examples.transcript_digests(spark.read.parquet(folder))


def document_token_counts(spark: SparkSession, base_dir: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over ``limit`` tokens."""
    counts = token_counts.token_counts(read_table(spark, base_dir, "documents"), _vocabulary("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def shared_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that ten or more documents share."""
    cleaned = line_dedup.drop_shared_lines(read_table(spark, base_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document; a fifth of them, chosen by id, is never learned from."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language_id.fit_language_model(docs.where(~held_out))
    return language_id.predict_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "shares"
    )


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document is benchmark text."""
    found = phrase_index.contamination(
        read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages of 200 bytes or more that occur elsewhere."""
    cleaned = repeated_text.remove_repeated_text(read_table(spark, base_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_segmentations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's four best segmentations, and a digest of the text decoded from the best."""
    model = _vocabulary("piece_bpe_32k.model")
    bound_batches(spark)
    # Written first, so that no executor runs the Python workers of both steps at once.
    encoded = stage_table(segmentation.encode(read_table(spark, base_dir, "documents"), model), "segmented")
    return segmentation.decode(encoded, model).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_pieces"),
        F.col("ranked.score").alias("scores"),
        F.sha2("text", 256).alias("text_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, base_dir, "documents"))


def packed_sequences(spark: SparkSession, base_dir: str, size: int = 1024, end_id: int = 2) -> DataFrame:
    """Where every document's pieces lie in training sequences of ``size`` tokens."""
    packed = packing.pack_documents(read_table(spark, base_dir, "documents"), _vocabulary("byte_bpe_50k.json"), end_id, size)
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eight leading whitened components of every embedding, a row for each.

    ``deviation`` is null where it is beyond 64 bits.
    """
    white = whitening.whiten(read_table(spark, base_dir, "embeddings"), scale=1024, shift=100_000)
    parts = F.posexplode(F.arrays_zip(F.col("z").alias("z"), F.col("explained").alias("share"))).alias("at", "part")
    return white.select("vec_id", "n", "deviation", "identity_error", parts).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        "n",
        F.col("deviation").try_cast("bigint").alias("deviation"),
        F.col("part.z").alias("whitened"),
        F.col("part.share").alias("explained"),
        "identity_error",
    )


def embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding's eight-byte code, with its error and that of its label."""
    codes = vector_codes.vector_codes(read_table(spark, base_dir, "embeddings"))
    return codes.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", "codebooks_sha256")
