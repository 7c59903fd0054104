"""The operators applied to whole tables: functions of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm import byte_bpe, license_scan, line_dedup, neighbour_graph, ngram_join, phrase_mining, quality_classifier, quality_rules, sequence_packing, source_mixing, url_filter, warc_archive
from feedloom.llm.text import use_small_batches
from feedloom.session import scratch_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_small_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def classified_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being good, learnt from the quality labels."""
    docs = _table(spark, data_dir, "documents")
    vectors = quality_classifier.word_vectors(docs)
    net = quality_classifier.fit(docs, _table(spark, data_dir, "labels"), vectors)
    scored = docs.select("doc_id", quality_classifier.held_out().alias("held_out"), quality_classifier.quality_score(net, vectors).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text statistics, and whether the quality rules keep it."""
    docs = _table(spark, data_dir, "documents")
    ratios = quality_rules.log_ratios(docs)
    return docs.select("doc_id", quality_rules.judged(ratios).alias("r")).select("doc_id", "r.*")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of lines, how many were dropped as repeated, and the digest of the rest."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    left = line_dedup.without_lines(docs, line_dedup.repeated_lines(docs))
    digest = F.sha2(F.coalesce("doc.text", F.lit("")).cast("binary"), 256)
    return left.select("doc.doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's license statements: labels, places and confidence."""
    docs = _table(spark, data_dir, "documents")
    return docs.select("doc_id", license_scan.scanned().alias("r")).select("doc_id", "r.*")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's verdict by the URL rules or its path template."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"))


# Target weights of the languages; sources keep their proportions within each.
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents mixed to the target weights of the languages, over domain, language and source."""
    domain = F.regexp_extract("source", "^[^0-9]*", 0)
    domains = [r[0] or "" for r in docs.select(domain).distinct().collect()]
    weights = {(d, lang): w for d in domains for lang, w in LANGUAGE_WEIGHTS.items()}
    return source_mixing.mix(docs, [domain, F.col("lang"), F.col("source")], weights)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents chosen for the training mixture, with how often each is read."""
    mixed = mixed_documents(_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source"))
    return mixed.groupBy("doc_id", "lang", "source").agg(F.count(F.lit(1)).alias("copies"))


def tokenizer_file() -> str:
    """The ranks of the multilingual vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again: number of tokens and digests of ids and bytes."""
    vocabulary = byte_bpe.read_vocabulary(tokenizer_file())
    docs = _table(spark, data_dir, "documents")
    return docs.select("doc_id", byte_bpe.round_trip(vocabulary).alias("r")).select("doc_id", "r.*")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back through the merged capture index.

    Pages carry no time, so their ids count as seconds.
    """
    path = scratch_path(spark, "warc")
    warc_archive.write_archives(_table(spark, data_dir, "pages"), path, F.timestamp_seconds("page_id"))
    captures = warc_archive.capture_index(spark, path)
    first = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return captures.select(*first, "url_key", "captured", "position")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates, by three-word n-grams at 90 % similarity."""
    return ngram_join.near_duplicates(_table(spark, data_dir, "documents"), words=3, percent=90)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth id."""
    return neighbour_graph.nearest(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 4096 tokens."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return sequence_packing.packed(_table(spark, data_dir, "documents"), file.read())


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words most exceed what chance would bring together."""
    return phrase_mining.collocations(_table(spark, data_dir, "documents"))
