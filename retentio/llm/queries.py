"""Corpus jobs of (spark, data_dir): each applies one text operator to the whole ``documents`` table.

Where an operator learns from labels, a fixed part of the documents is held out, chosen by a checksum
of the id, so that accuracy can be measured on texts the model has not seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm import (exact_dedup, language_id, lexical_search, line_dedup, minhash_dedup, near_dedup, packing,
                          piece_encoding, quality_rules, repeated_text, resampling, secret_scan, toxicity)


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def held_out(parts: int, part: int) -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document in training sequences of 1,024 tokens, with a checksum of its ids."""
    return packing.pack(read(spark, data_dir)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of them is held out from learning."""
    docs = read(spark, data_dir)
    labels = read(spark, data_dir, "labels").where("toxic is not null and doc_id is not null") \
        .where(~held_out(3, 1)).groupBy("doc_id").agg(F.max("toxic").alias("label"))
    chosen = toxicity.bounded_sample(labels, "doc_id", toxicity.TRAINING_ROWS)
    model = toxicity.train(docs.join(F.broadcast(chosen), "doc_id").select("text", "label"))   # a bounded sample
    return toxicity.score(docs, model).select("doc_id", held_out(3, 1).alias("held_out"), "score", "predicted")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents after lines shared with earlier ones are gone."""
    return line_dedup.without_repeated_lines(read(spark, data_dir))


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur elsewhere too."""
    return repeated_text.without_repeats(read(spark, data_dir)).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of them is held out from learning."""
    docs = read(spark, data_dir)
    model = language_id.train(docs.where(~held_out(4, 2)).select("text", "lang"))
    return language_id.identify(docs, model).select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score",
                                                    F.size("spans").alias("n_spans"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return quality_rules.judge(read(spark, data_dir), read(spark, data_dir, "labels"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, as a count and a checksum, and a hash of the text decoded from them."""
    return piece_encoding.decode(piece_encoding.encode(read(spark, data_dir))).select(
        "doc_id", "n_pieces", F.crc32("ids").alias("ids_crc32"), F.sha2("text", 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    return near_dedup.near_duplicates(read(spark, data_dir))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.exact_duplicates(read(spark, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: named kinds always, unnamed ones unless they are widely copied examples."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def is_named(s: Column) -> Column:
        return s["rank"] < len(secret_scan.NAMED)

    def number(kind: str) -> Column:
        return F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return secret_scan.find_secrets(read(spark, data_dir)).select(
        "doc_id", *map(number, secret_scan.NAMED),
        F.sha2(listed(F.filter("findings", is_named)), 256).alias("base_sha256"),
        listed(F.filter("findings", lambda s: is_named(s) | ~s["copied"])).alias("spans"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the longer documents, drawn so that they resemble the ``benchmark`` texts."""
    return resampling.resample(read(spark, data_dir), read(spark, data_dir, "benchmark"))


def documents_for_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match the words of each ``benchmark`` text best."""
    return lexical_search.search(read(spark, data_dir), read(spark, data_dir, "benchmark"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word shingles."""
    return minhash_dedup.similar_documents(read(spark, data_dir))
