"""From raw documents to packed training sequences.

``run`` applies the stages in order. Each stage's result is written as Parquet to the cluster's
shared work folder and read again, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemart.llm import exact_dedup, packing, quality_model, secret_scan, simhash
from telemart.llm.jobs import GOOD_QUALITY, held_out, tokenizer_folder
from telemart.llm.rows import whole_text
from telemart.session import new_run_dir
from telemart.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model accepts. It learns from the labelled ones among them; without
    any, all documents stay."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out(4))
    model = quality_model.fit_quality_model(docs, labels)
    if not model.informed:
        return docs
    return docs.where(quality_model.quality_score(F.col("text"), model) >= GOOD_QUALITY)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, secrets in their texts masked; ``n_chars`` follows the new text."""
    found = secret_scan.with_secrets(docs.withColumn("text", whole_text()), "text", "__secrets")
    masked = secret_scan.mask_secrets(F.col("text"), F.col("__secrets"))
    return found.withColumn("text", masked).withColumn(
        "n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' places in training sequences."""
    return packing.pack_documents(docs, tokenizer_folder())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("secret scans", mask_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
