"""Corpus jobs over a folder of Parquet tables: documents, labels, benchmark and pages.

Each takes (spark, root), covers all rows and whole texts, and returns one row for each.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import quality, toxicity
from marketlens.llm.archives import read_archives, resolve_revisits, with_revisit_lengths, write_archives
from marketlens.llm.copies import copy_groups
from marketlens.llm.labelled import held_out
from marketlens.llm.passages import mark_passages
from marketlens.llm.repeated_lines import drop_repeated_lines
from marketlens.llm.secrets import find_secrets, listed_spans
from marketlens.llm.section_tokens import section_tokens
from marketlens.llm.similar import similar_documents
from marketlens.llm.storage import shared_folder, stored
from marketlens.llm.tokens import encode_texts
from marketlens.llm.vector_codes import codebooks_digest, vector_codes, with_label_errors
from marketlens.sources.tables import table_path

#: Scores from which a document counts as good, and as toxic.
GOOD = 0.3
TOXIC = 0.5


def byte_bpe() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 80% of their five-word sequences."""
    return similar_documents(_table(spark, root, "documents"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document also stands in benchmark items, and in which."""
    marked = mark_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"), ["doc_id"])
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def tokens_by_section(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of each document and of each of its lines."""
    return section_tokens(_table(spark, root, "documents"), tokenizer or byte_bpe(), ["doc_id"])


def token_round_trip(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text that they give back."""
    path = tokenizer or byte_bpe()
    encoded = encode_texts(_table(spark, root, "documents"), path, ["doc_id"], decode="decoded")
    return encoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which of the documents with identical texts stays."""
    return copy_groups(_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones that are not held out."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    scored = quality.score_quality(documents, quality.fit(documents, _table(spark, root, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Passwords, keys and other secrets in every document: numbers and places."""
    found = find_secrets(_table(spark, root, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id",
        *(_number_of(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(listed_spans(base), 256).alias("base_sha256"),
        listed_spans(F.col("spans")).alias("spans"),
    )


def _number_of(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as WARC archives without repeated payloads, and list what the archives hold."""
    path = shared_folder(spark, "archives")
    write_archives(resolve_revisits(_table(spark, root, "pages").select("page_id", "url", "html")), path)
    heads = stored(read_archives(spark, path).drop("payload", "url"), "archive-heads")
    return with_revisit_lengths(heads).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(documents, toxicity.fit(documents, _table(spark, root, "labels")), ["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "passages")


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the lines that many documents repeat."""
    found = drop_repeated_lines(_table(spark, root, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """A code of 16 bytes for every embedding, and how far it is off."""
    codes, codebooks = vector_codes(_table(spark, root, "embeddings"))
    found = with_label_errors(codes)
    return found.select("vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))
