"""Corpus jobs over a data folder: each reads whole tables and returns one row for each input row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from ..sources.tables import read_table
from . import (decontamination, exact_duplicates, language_model, main_text, near_duplicates,
               packing, quality, sharding, token_counts, token_files, url_filter, whitening)
from .common import stored
from .tokens import tokenizer_file

LONG_TEXT = 2048  # tokens beyond which a text is flagged


def id_remainder(divisor: int):
    """CRC-32 of the document id's digits, modulo ``divisor``: a fixed way to hold rows out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents' token ids into sequences of 4096."""
    return packing.pack(read_table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's quality; a quarter of all ids is never learned from."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.coalesce(id_remainder(4) == 2, F.lit(False))
    model = quality.fit(docs, read_table(spark, sf_dir, "labels").filter(~held_out))
    return quality.score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def document_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's text with a language model that a seventh of all ids is kept from."""
    held_out = F.coalesce(id_remainder(7) == 2, F.lit(False))
    return language_model.score_texts(read_table(spark, sf_dir, "documents"), held_out,
                                      tokenizer_file("word_bpe_49k.json"))


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = read_table(spark, sf_dir, "pages")
    return main_text.extract(pages, main_text.fit(pages))


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents' token ids to files, read them back and describe what they hold."""
    path = work_dir(spark, "token_files")
    token_files.write_token_files(read_table(spark, sf_dir, "documents"), path,
                                  tokenizer_file("byte_bpe_50k.json"))
    return token_files.token_file_digests(spark, path)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find benchmark passages in every document."""
    hits = decontamination.benchmark_hits(read_table(spark, sf_dir, "documents"),
                                          read_table(spark, sf_dir, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Put all documents into 40 shards of near-equal size; equal texts lie side by side."""
    text = F.col("text").cast("binary")
    rows = stored(read_table(spark, sf_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"),
        F.xxhash64(F.coalesce(text, F.lit(b""))).alias("key")), "sizes")
    placed = sharding.shard_rows(rows, "key", "doc_id", "size", shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents whose three-word shingles are at least 85 % the same."""
    return near_duplicates.near_duplicates(read_table(spark, sf_dir, "documents"), words=3, percent=85)


def document_exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mark which document stays of all with the same text."""
    digests = stored(read_table(spark, sf_dir, "documents").select(
        "doc_id", exact_duplicates.text_digest("text").alias("text_sha256")), "digests")
    return exact_duplicates.mark_copies(digests, "text_sha256", "doc_id").select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count every document's tokens and flag long ones."""
    counts = token_counts.count_tokens(read_table(spark, sf_dir, "documents"),
                                       tokenizer_file("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > LONG_TEXT)


# Where pages are fetched from: a host with its subdomains, and the start of a path.
PAGE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page's address; the addresses that rules decide teach the trees."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    model = url_filter.fit(url_filter.ruled_addresses(pages, PAGE_RULES))
    return url_filter.judge(pages, PAGE_RULES, model).select(
        "page_id", "host", "path", "rule", "verdict", "score")


def embedding_whitening(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Coordinates of every embedding along the four leading components, each with variance 1."""
    return whitening.whiten(read_table(spark, sf_dir, "embeddings"), "vec_id", "embedding", 4)
