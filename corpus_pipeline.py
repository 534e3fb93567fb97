"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept, written as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aloft.llm import decontaminate, line_dedup, packing, simhash, toxicity
from aloft.llm.texts import held_out
from aloft.plans.workspace import new_folder
from aloft.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the sentence model, trained on labelled documents, finds toxic; null and empty texts stay."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out("doc_id", 3, 1))
    return toxicity.without_toxic(docs, toxicity.fit(docs, labels))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that recur across a source's documents; null and empty texts stay as they are."""
    return line_dedup.drop_boilerplate(docs, count=None)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates; texts without words are one group."""
    return simhash.one_of_each(docs, shingle=3, radius=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark; null and empty texts stay."""
    return decontaminate.without_benchmark(docs, decontaminate.fit(docs, read_table(spark, sf_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the texts into training sequences; a null or empty text is one piece of no words."""
    return packing.packed_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
