"""The corpus jobs, each applied to the tables of one folder (``<name>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventwide.llm import articles, bpe, decontaminate, jaccard, langid, licences, nearest, ngrams, phrases, sharding, urls


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _fold(parts: int) -> Column:
    """A document's fold out of ``parts``, from its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; digests of its tokens and of the decoded text."""
    return bpe.round_trip_digests(_table(spark, folder, "documents"), default_tokenizer())


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document by a model learned from six sevenths of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = _fold(7) == 2
    model = ngrams.fit_backoff_model(docs.where(~held_out))
    return ngrams.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document by a model learned from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = _fold(3) == 1
    model = langid.fit_language_model(docs.where(~held_out))
    return langid.with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates: 5-word shingles, Jaccard similarity 0.8 or more."""
    return jaccard.near_duplicate_groups(_table(spark, folder, "documents"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into 24 shards of equal row counts, equal texts together."""
    return sharding.assign_shards(_table(spark, folder, "documents"), 24).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def scan_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    docs = _table(spark, folder, "documents")
    return licences.find_licences(docs, licences.build_index(docs))


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return urls.judge_pages(_table(spark, folder, "pages"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest.nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, exactly or nearly, with the place."""
    return decontaminate.find_benchmark_passages(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark")
    )


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 most firmly joined phrases of each language."""
    return phrases.fixed_phrases(_table(spark, folder, "documents"))


def extract_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return articles.main_texts(_table(spark, folder, "pages"))
