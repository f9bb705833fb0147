"""The corpus jobs over the tables of a folder: ``(spark, sf_dir)`` -> result rows.

Tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality), ``benchmark`` (text),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). Tokenizer files are read from the folder that the environment
variable ``TOKENIZER_DIR`` names unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemart.llm import (bpe, collocations, concatenation, context_tree, exact_dedup, importance,
                          line_dedup, packing, quality_model, secret_scan, simhash, vector_search,
                          warc)
from telemart.sources.tables import read_table

GOOD_QUALITY = 0.7


def tokenizer_folder(path: str | None = None) -> str:
    return path or os.environ["TOKENIZER_DIR"]


def held_out(folds: int, fold: int = 2, id_col: str = "doc_id") -> Column:
    """Whether a row belongs to the fold that no model learns from. Rows without an id do not."""
    number = F.crc32(F.col(id_col).cast("string").cast("binary")) % folds
    return F.coalesce(number == fold, F.lit(False))


def secrets_in_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = secret_scan.find_secrets(read_table(spark, sf_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("secrets", lambda s: s["rank"] < len(secret_scan.PATTERNS))
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in secret_scan.PATTERNS],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
                        .alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document from a model that has not seen the held-out quarter."""
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels").where(~held_out(4))
    model = quality_model.fit_quality_model(docs, labels)
    scored = docs.select("doc_id", held_out(4).alias("held_out"),
                         quality_model.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the decoded bytes."""
    folder = tokenizer_folder(tokenizer_dir)
    encoded = bpe.encode_texts(read_table(spark, sf_dir, "documents"), folder)
    digests = encoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                             F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return bpe.decode_ids(digests, folder).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.exact_duplicates(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, sf_dir, "documents"),
                                  tokenizer_folder(tokenizer_dir))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth embedding with all others."""
    return vector_search.top_inner_products(read_table(spark, sf_dir, "embeddings"),
                                            F.col("vec_id") % 50 == 0)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archives all pages and lists the records that the archives then hold."""
    folder = warc.archive_pages(read_table(spark, sf_dir, "pages"))
    records = warc.read_archive(spark, folder, with_payload=False)

    def page(record: str) -> Column:
        return F.expr(f"try_cast(substring_index({record}, ':', -1) as long)")

    return records.where(F.col("record_type").isin("response", "revisit")).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))


def document_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """log10 probability of every document under models that have not seen the held-out seventh."""
    docs = read_table(spark, sf_dir, "documents")
    scored = context_tree.score_texts(docs, ~held_out(7))
    return scored.select("doc_id", held_out(7).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score", "bits_per_byte")


def repeated_document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines of every document that repeat an earlier line of the corpus, exactly or nearly."""
    found = line_dedup.repeated_lines(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_lines", F.size("removed").alias("n_removed"),
                        F.array_join("removed", ",").alias("removed_lines"))


def concatenated_documents(spark: SparkSession, sf_dir: str,
                           tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces in training sequences of 2048 tokens cut from one stream."""
    return concatenation.concatenate(read_table(spark, sf_dir, "documents"),
                                     tokenizer_folder(tokenizer_dir)).pieces()


def benchmark_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draws the twentieth of the documents that resembles the benchmark texts most."""
    drawn = importance.resample(read_table(spark, sf_dir, "documents"),
                                read_table(spark, sf_dir, "benchmark"), percent=5)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest two- and three-word phrases of each language."""
    return collocations.collocations(read_table(spark, sf_dir, "documents"))
