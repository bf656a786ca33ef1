"""The operators applied to a folder of tables, with production parameters.

Every function takes (spark, folder), where the folder holds
``documents.parquet`` and its companion tables, and returns a DataFrame over
all rows and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashkit.llm import (
    clustering, decontamination, fingerprints, line_dedup, neighbours, packing, quality, repeats, sharding, simhash, token_counts, token_files,
    whitening,
)
from crashkit.session import work_folder
from crashkit.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names; the same
    folder must exist on every executor."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document piece in training sequences of 4096 tokens."""
    docs = read_table(spark, folder, "documents")
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), capacity=4096, end_id=1)


def token_count_per_document(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document and whether it passes 2048 tokens."""
    docs = read_table(spark, folder, "documents")
    return token_counts.count_tokens(docs, tokenizer_file("word_bpe_49k.json"), limit=2048)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that also stand in a benchmark item, in windows
    of ten words."""
    hits = decontamination.find_benchmark_words(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), window=10
    )
    return decontamination.contamination_report(hits)


def documents_in_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files below the shared work folder, then
    report every document as the files hold it."""
    manifest = token_files.write_token_files(
        read_table(spark, folder, "documents"), work_folder(spark, "token_files"),
        tokenizer_file("byte_bpe_50k.json"), length=2048, end_id=2,
    )
    return token_files.read_documents(manifest)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=4, max_bits=4)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones that are
    not held out."""
    return quality.score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), threshold=0.3)


def shards_of_equal_size(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in 24 shards of nearly equal bytes."""
    return sharding.assign_shards(read_table(spark, folder, "documents"), shards=24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return neighbours.search_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones."""
    return line_dedup.line_report(read_table(spark, folder, "documents"), threshold=0.8)


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the bytes of strings of 200 bytes that also start
    anywhere else."""
    return repeats.remove_repeats(read_table(spark, folder, "documents"), length=200).drop("kept")


def fingerprints_of_edited_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and how well it withstands edits: the last
    quarter replaced by the start of the next document."""
    return fingerprints.fingerprint_report(read_table(spark, folder, "documents"), radius=3, edited_part=4)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 8 whitened components of every vector, one row for each."""
    white = whitening.whiten(read_table(spark, folder, "embeddings"), components=8)
    entries = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "entry")
    return white.select("vec_id", "n", "deviation", "identity_error", entries).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", F.col("deviation").try_cast("long").alias("deviation"),
        "entry.whitened", "entry.explained", "identity_error",
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every vector of 64 components, around 8 centroids."""
    return clustering.cluster_vectors(read_table(spark, folder, "embeddings"), clusters=8, rounds=10, dims=64, seed=3)
