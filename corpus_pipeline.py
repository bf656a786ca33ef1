"""Turns raw documents into packed training sequences, in five stages.

Each stage is a function of (spark, docs, folder), where the folder holds the
companion tables, and works on all that the stage before it kept. All stages but
the last return the columns of ``documents``. ``run`` writes each result as
Parquet and reads it again for the next stage, so a lost executor never costs
more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashkit.llm import decontamination, line_dedup, packing, quality, simhash
from crashkit.llm.queries import tokenizer_file
from crashkit.llm.stored import stored_meanwhile
from crashkit.session import work_folder
from crashkit.sources.tables import read_table


def drop_poor_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, read_table(spark, folder, "labels"), threshold=0.3)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without the lines that repeat earlier ones."""
    return line_dedup.remove_repeated_lines(docs, threshold=0.8)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_first_of_group(docs, shingle_words=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.remove_contaminated(docs, read_table(spark, folder, "benchmark"), window=10)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all documents in sequences of 4096 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), capacity=4096, end_id=1)


STAGES = [
    ("quality", drop_poor_quality),
    ("lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; one row for each piece of a
    kept document, as ``packing.pack_documents`` gives them.

    Null texts count as empty, and of all documents that are or become empty one
    stays. Rows that share an id are documents of their own, but lose the same
    repeated lines; rows without an id keep their lines. Further columns are
    carried along up to the packing. No documents give no rows.
    """
    out = work_folder(spark, "corpus_pipeline")
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        with stored_meanwhile(spark):
            stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
