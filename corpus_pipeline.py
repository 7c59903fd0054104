"""From raw documents to token ids, in five stages.

Each stage is a function of (spark, docs, data_dir). It works on all documents
that the one before kept; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.llm import byte_bpe, line_dedup, ngram_join, quality_rules
from feedloom.llm.queries import mixed_documents, tokenizer_file
from feedloom.llm.text import use_small_batches
from feedloom.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    use_small_batches(spark)
    return quality_rules.keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that many documents repeat."""
    return line_dedup.drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: five-word n-grams, 80 % similar."""
    use_small_batches(spark)
    return ngram_join.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Choose documents by the target weights of the languages; some are read twice."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, ids): the token ids of each document."""
    use_small_batches(spark)
    vocabulary = byte_bpe.read_vocabulary(tokenizer_file())
    return docs.select("doc_id", byte_bpe.encoded(vocabulary).alias("ids"))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("byte BPE", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored as Parquet and read by the next stage."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-").lower())
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
