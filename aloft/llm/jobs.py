"""Whole jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aloft.llm import class_lm, decontaminate, html_wrappers, language_id, license_scan, line_dedup, mixing, packing, resampling, simhash, topk_search, toxicity, vector_codes
from aloft.llm.texts import held_out
from aloft.plans.workspace import checkpoint_root
from aloft.sources.tables import read_table


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every 20th embedding, by inner product of components scaled to whole numbers."""
    vectors = read_table(spark, data_dir, "embeddings").where(topk_search.finite(F.col("embedding")))
    scaled = vectors.select("vec_id", F.transform("embedding", lambda x: F.floor(64 * x.cast("double"))).alias("vector"))
    return topk_search.top_k(scaled, F.col("vec_id") % 20 == 0, k=20)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences, none of which holds near duplicates."""
    checkpoint_root(spark)
    docs = read_table(spark, data_dir, "documents")
    rows = simhash.with_groups(docs, "near_duplicates", [F.col("doc_id"), F.col("source"), packing.n_words("text").alias("words")])
    return packing.pack(rows.checkpoint(), cluster="near_duplicates", words="words")


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability and perplexity of every document under a class bigram model of nine tenths of them."""
    docs = read_table(spark, data_dir, "documents")
    out = held_out("doc_id", 10, 0)
    return class_lm.score(docs, class_lm.fit(docs.where(~out)), extra={"held_out": out})


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document holds a passage of the benchmark, and which."""
    docs = read_table(spark, data_dir, "documents")
    return decontaminate.contamination(docs, decontaminate.fit(docs, read_table(spark, data_dir, "benchmark")))


def without_boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without lines that recur across their source."""
    return line_dedup.drop_boilerplate(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_wrappers.extract(read_table(spark, data_dir, "pages"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near duplicates."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, radius=2)


def license_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan.scan(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    out = held_out("doc_id", 5, 0)
    found = language_id.identify(docs, language_id.fit(docs.where(~out)))
    return found.select("doc_id", out.alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, and its worst sentence, learned from two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    out = held_out("doc_id", 3, 1)
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels").where(~out))
    found = toxicity.score_documents(docs, model)
    return found.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "sentence_no", "sentence")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 1, 2 and 3 in turn; fuller texts are preferred."""
    checkpoint_root(spark)
    size = mixing.n_words(F.col("text"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", size.alias("size"))
    taken = mixing.copies(docs.withColumn("preference", mixing.bit_length(F.col("size"))).checkpoint())
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's weight towards the benchmark's word runs, and its rank in a 5% sample drawn by it."""
    return resampling.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as four bytes, with the error that this makes."""
    vectors = read_table(spark, data_dir, "embeddings")
    return vector_codes.encode(vectors, vector_codes.fit(vectors))
