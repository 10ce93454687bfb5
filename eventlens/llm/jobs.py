"""Corpus jobs: each reads the tables it needs from a folder and runs one operator over all rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import byte_bpe, decontaminate, exact_dedup, language, main_text, repeated_spans, secret_scan, similar_texts, toxicity, warc
from eventlens.session import scratch_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def rank_file() -> str:
    """The multilingual byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded bytes for every document."""
    return byte_bpe.round_trip(table(spark, folder, "documents"), byte_bpe.load_model(rank_file()))


def duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which copy of its text stays and how many there are."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how much of it repeats earlier passages, and a digest of what stays."""
    return repeated_spans.without_repeats(table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["size"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.Network:
    """Learn from labelled documents, holding out every third fold of ids."""
    return toxicity.learn(table(spark, folder, "documents").filter(toxicity.fold("doc_id", 3) != 1), table(spark, folder, "labels"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity."""
    scored = toxicity.score_texts(table(spark, folder, "documents"), toxicity_model(spark, folder))
    return scored.select("doc_id", (toxicity.fold("doc_id", 3) == 1).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; one fifth of the ids is held out of learning."""
    docs = table(spark, folder, "documents")
    dictionaries = language.learn(docs.filter(toxicity.fold("doc_id", 5) != 0))
    return language.identify(docs, dictionaries).select(
        "doc_id", (toxicity.fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score", F.col("sure"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return decontaminate.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract(table(spark, folder, "pages"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, equal ones as revisits, and list the records as read back."""
    return warc.archive_round_trip(table(spark, folder, "pages"), scratch_path(spark, "archives"))


def similar_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents alike in 90 % of their three-word n-grams, grouped over all links."""
    return similar_texts.similar_documents(table(spark, folder, "documents"), words=3, percent=90)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many passwords, access keys and long hex values each document shows, and where these and other secrets are."""
    found = secret_scan.find_secrets(table(spark, folder, "documents"))
    kinds = ("assign", "access", "hex")
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
    return found.select("doc_id", *(number(kind).alias(f"n_{kind}") for kind in kinds),
                        F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(*kinds))), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
