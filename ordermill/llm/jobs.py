"""One job per corpus operator: each takes (spark, data_dir) and works on a whole table of that folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm import (
    decontaminate,
    filter_audit,
    language_id,
    language_model,
    main_text,
    packing,
    secrets,
    similar,
    simhash,
    top_products,
    toxicity,
    warc,
)
from ordermill.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training: one of ``parts`` parts by a checksum of its id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)) == part, F.lit(False))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, live ones told apart from examples copied under many sources."""
    return secrets.scan_secrets(_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract_main_text(_table(spark, data_dir, "pages"))


def page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page written to archives and read back as one capture."""
    return warc.archive_round_trip(spark, _table(spark, data_dir, "pages"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors with the largest inner product for every hundredth embedding, out of all embeddings."""
    return top_products.top_products(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; a seventh of the ids is never learned from."""
    unseen = held_out(7, 2)
    scores = language_model.score_texts(_table(spark, data_dir, "documents"), ~unseen)
    return scores.select("doc_id", unseen.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences with sources and near copies kept apart."""
    docs = _table(spark, data_dir, "documents")
    keyed = docs.select(packing.row_key("doc_id", "text").alias("row_key"), "text")
    groups = similar.with_similar_group(keyed, "copies").groupBy("row_key").agg(F.min("copies").alias("copies"))
    return packing.pack(docs, copies=groups)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is never learned from."""
    docs = _table(spark, data_dir, "documents")
    unseen = held_out(4, 2)
    found = language_id.identify(docs, language_id.train(docs.where(~unseen)))
    return found.select("doc_id", unseen.alias("held_out"), "lang_pred", "score", "confident")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the share of the item they hold."""
    return decontaminate.contained_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> toxicity.Model:
    """The toxicity model of a data folder's labels; a fifth of the ids is never learned from."""
    return toxicity.train(docs, _table(spark, data_dir, "labels").where(~held_out(5, 0)))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity and offending sentences of every document."""
    docs = _table(spark, data_dir, "documents")
    found = toxicity.score_documents(docs, toxicity_model(spark, docs, data_dir))
    return found.select("doc_id", held_out(5, 0).alias("held_out"), "score", "predicted", "offending")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each quality filter removes from every source, in all orders that the filters could run in."""
    return filter_audit.audit_filters(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
