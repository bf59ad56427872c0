"""Runnable corpus jobs `(spark, tables_dir) -> DataFrame` over the tables documents, labels, pages and benchmark."""

from __future__ import annotations

import os
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripworks.llm.collocations import mine_collocations
from tripworks.llm.decontamination import benchmark_matches
from tripworks.llm.folds import is_held_out
from tripworks.llm.language_id import fit_languages, identify_languages
from tripworks.llm.ngram_join import similar_groups
from tripworks.llm.packing import pack, token_pieces
from tripworks.llm.quality_rules import judge_quality
from tripworks.llm.secret_scan import fit_secrets, scan_secrets
from tripworks.llm.sharding import document_bytes, read_shards, shard_map, with_places, write_shards
from tripworks.llm.token_files import read_token_files, write_token_files
from tripworks.llm.toxicity import fit_toxicity, labelled_texts, score_toxicity
from tripworks.llm.url_filter import filter_urls
from tripworks.session import run_folder
from tripworks.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names; every executor needs it at that path."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to files, and describe each document as read back from them."""
    path = run_folder(spark, "token-ids")
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents of which nine in ten three-word shingles are shared."""
    return similar_groups(read_table(spark, tables_dir, "documents"), width=3, threshold=Fraction(9, 10))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return benchmark_matches(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~is_held_out()).select("doc_id", "toxic")
    scored = score_toxicity(docs, fit_toxicity(docs, labelled_texts(docs, labels)))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the languages of four fifths of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    network = fit_languages(docs.where(~is_held_out()))
    return identify_languages(docs.select("doc_id", "text"), network).select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    judged = filter_urls(pages, allow=["org/", "com/fr/"], block=["example.org/es/", "example.org/en/1", "com/de/"])
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds secrets: counts by pattern, a digest of the patterns' spans, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = scan_secrets(docs, fit_secrets(docs))
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    counts = [F.expr(f"CAST(size(filter(secrets, s -> s.kind = '{kind}')) AS BIGINT)").alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(F.expr(joined.format("filter(secrets, s -> s.kind != 'learned')")).cast("binary"), 256).alias("base_sha256"),
                        F.expr(joined.format("secrets")).alias("spans"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document piece in training sequences of 2,048 tokens."""
    pieces = token_pieces(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), capacity=2048)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity=2048)


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of every document, and whether the rules keep it."""
    judged = judge_quality(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rejected_by")


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return mine_collocations(read_table(spark, tables_dir, "documents").select("lang", "text"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents into 40 shards of nearly equal bytes, and describe each document as read back from them."""
    path = run_folder(spark, "shards")
    write_shards(read_table(spark, tables_dir, "documents"), path, shards=40)
    docs = read_shards(spark, path).select("doc_id", "shard", "slot", document_bytes().alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return with_places(docs, shard_map(spark, path)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), F.col("slot").alias("virtual_slot"))
