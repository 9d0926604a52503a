"""From raw documents to token ids: filter, de-duplicate, mix and encode a corpus.

Each stage takes (spark, docs, base_dir) and returns the documents it lets through, with the same
columns; the last one returns their ids. ``run`` writes every stage's result to the shared folder and
reads it back for the next one, so that a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retentia.llm import dart_minhash, perplexity_rules, quality_convnet, sentencepiece_codec, source_mix
from retentia.session import run_folder
from retentia.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or unlike their language."""
    return perplexity_rules.keep_good(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the classifier takes for bad. It learns from the labelled documents of
    ``base_dir``, since those that earlier stages let through are hardly ever bad."""
    model = quality_convnet.train(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
    return quality_convnet.keep_good(docs, model)


def near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return dart_minhash.keep_first(docs)


def source_weights(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or drop documents until the sources have their target shares."""
    return source_mix.mix(docs)


def token_ids(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Encode the documents with a SentencePiece model."""
    return sentencepiece_codec.encode_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near duplicates", near_duplicates),
    ("source weights", source_weights),
    ("token ids", token_ids),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages, one after the other, over the documents of ``base_dir``."""
    docs, folder = read_table(spark, base_dir, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
