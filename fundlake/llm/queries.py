"""One function per job over landed tables: `(spark, folder) -> DataFrame`."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm import byte_bpe, chat_perspectives, embedding_duplicates, filter_audit, language_id, language_model, near_duplicates, packing, quality_classifier, quality_rules, sharding, spelling_variants, warc


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from `labels`."""
    return quality_classifier.score_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Base counts and the keep-or-drop verdict of every document."""
    return quality_rules.judge_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the rows that name theirs."""
    return language_id.identify(_table(spark, folder, "documents"))


def byte_bpe_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Byte-level BPE ids of every document and their decoding, as digests.

    `tokenizers` is the folder of vocabulary files; it defaults to the environment's TOKENIZER_DIR.
    """
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return byte_bpe.encode_documents(_table(spark, folder, "documents"), ranks)


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document cut into pieces of training sequences; a checksum stands for each piece's ids."""
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(_table(spark, folder, "documents"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "context", "step_group")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes; 16 bytes stand for a row's other columns."""
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long")
    return sharding.shard_rows(_table(spark, folder, "documents"), size, 40).select(
        "doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered once for each of its speakers, with training masks."""
    return chat_perspectives.render_perspectives(_table(spark, folder, "conversations"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicate_classes(_table(spark, folder, "documents")).select("doc_id", "class_id", "kept")


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings."""
    return embedding_duplicates.link_embeddings(_table(spark, folder, "embeddings"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a recurrent language model, beside a unigram base."""
    return language_model.score_documents(_table(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each language's documents, in every order they could run in."""
    return filter_audit.audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives and read back: each page's payload, and the page it repeats."""
    records = warc.archive_pages(_table(spark, folder, "pages"))
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    payload = F.col("payload")
    return records.select(
        page("record_id").alias("page_id"),
        F.coalesce(F.octet_length(payload), "payload_length").cast("long").alias("payload_bytes"),
        F.coalesce(warc.base32_sha1(payload), "digest").alias("payload_digest"), "record_type",
        page("refers_to").alias("refers_to"), "archive", "offset", "length")


def spelling_variant_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The words of all documents, grouped by spelling; one run of letters in 97 first loses a letter, as a typing error would."""
    words = spelling_variants.count_words(_table(spark, folder, "documents"), typo_one_in=97)
    return spelling_variants.group_variants(words)
