"""The corpus jobs over the tables of a folder: documents, pages, embeddings, benchmark
and labels.

Each function takes (spark, base_dir), where base_dir holds the tables as ``<name>.parquet``, and
applies one operator of this package to a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from retentia.llm import (dart_minhash, lexical_search, license_scan, page_text, pair_merging, perplexity_rules, projection_forest,
                          quality_convnet, sentencepiece_codec, sharding, source_mix, token_files)
from retentia.sources.tables import read_table


def encode_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """SentencePiece ids of every document, checked against the original library and by decoding."""
    return sentencepiece_codec.encode_documents(read_table(spark, base_dir, "documents"))


def extract_page_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article of every web page as plain text."""
    return page_text.extract_pages(read_table(spark, base_dir, "pages"))


def apply_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counting rules and the perplexity band of its language for every document."""
    return perplexity_rules.score_documents(read_table(spark, base_dir, "documents"))


def link_near_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of vectors of one label with a cosine of 0.93 or more."""
    return projection_forest.link_vectors(read_table(spark, base_dir, "embeddings"))


def score_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for every document. One document in five is held out of the training."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = quality_convnet.train(docs, read_table(spark, base_dir, "labels").where(~held_out))
    return quality_convnet.score_documents(docs.select("text", "doc_id", held_out.alias("held_out")), model, keep=("doc_id", "held_out"))


def write_token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document tokenised into binary files, and what those files hold when read back."""
    return token_files.read_token_files(token_files.write_token_files(read_table(spark, base_dir, "documents")))


def group_near_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document its group of near duplicates, named by its first document, and whether it is that one."""
    found = dart_minhash.near_duplicates(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", F.col("first_id").alias("component_id"), F.col("copy").alias("text_class"),
                        F.col("doc_id").eqNullSafe(F.col("first_id")).alias("kept"))


def scan_license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return license_scan.scan_licenses(read_table(spark, base_dir, "documents"))


def mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources at their target weights takes."""
    return source_mix.plan_mix(read_table(spark, base_dir, "documents"))


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A shard of nearly equal bytes and a slot in it for every document."""
    return sharding.assign_shards(read_table(spark, base_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def encode_byte_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Byte-pair ids of every document and the text that they decode to, as digests."""
    encoded = pair_merging.encode_documents(read_table(spark, base_dir, "documents"))
    listed = encoded.withColumn("ids_sha256", F.sha2(F.array_join("ids", " ").cast("binary"), 256))
    return (pair_merging.decode_documents(listed, keep=("doc_id", "n_tokens", "ids_sha256"))
            .select("doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256")))


def find_benchmark_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
