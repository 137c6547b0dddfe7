"""From raw documents to token ids for language-model training, in five stages.

Every stage is a function of (spark, docs, root) that works on all documents the
stage before it kept. ``root`` is the folder of the other tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import quality
from marketlens.llm.copies import drop_copies
from marketlens.llm.jobs import GOOD, byte_bpe
from marketlens.llm.passages import mark_passages
from marketlens.llm.similar import drop_near_copies
from marketlens.llm.storage import stored
from marketlens.llm.tokens import encode_texts
from marketlens.sources.tables import table_path


def _apart(docs: DataFrame) -> DataFrame:
    """``text``, and all other columns in one named ``document``, so that no new column can clash with them."""
    return docs.select("text", F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("document"))


def _together(columns: list[str], changed: dict[str, Column] | None = None) -> list[Column]:
    """The columns that :func:`_apart` put away, with some of them ``changed``."""
    own = {c: F.col("document").getField(c) for c in columns} | {"text": F.col("text")} | (changed or {})
    return [own[c].alias(c) for c in columns]


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    weights = quality.fit(docs, spark.read.parquet(table_path(root, "labels")))
    good = quality.score_quality(_apart(docs), weights).where(F.col("score") >= GOOD)
    return good.select(_together(docs.columns))


def keep_distinct(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one of the documents with identical texts."""
    return drop_copies(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def cut_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take passages of benchmark items out of the texts."""
    marked = mark_passages(_apart(docs), spark.read.parquet(table_path(root, "benchmark")), ["document", "text"])
    hit = F.col("n_hit") > 0
    changed = {"text": F.when(hit, F.col("clean_text")).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        kind, before = docs.schema["n_chars"].dataType, F.col("document").getField("n_chars")
        changed["n_chars"] = F.when(hit, F.length("clean_text").cast(kind)).otherwise(before)
    return marked.select(_together(docs.columns, changed))


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add n_tokens and token_ids; the text is what the ids give back.

    Where documents have a column of such a name, the new one gets an underscore more.
    """
    encoded = encode_texts(_apart(docs), byte_bpe(), ["document"], decode="text")
    new = []
    for name in ("n_tokens", "token_ids"):
        free = name
        while free in docs.columns:
            free += "_"
        new.append(F.col(name).alias(free))
    return encoded.select(*_together(docs.columns), *new)


STAGES = [
    ("quality", keep_good),
    ("exact copies", keep_distinct),
    ("near copies", keep_dissimilar),
    ("benchmark passages", cut_benchmark),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents in ``root``, each one's result written before the next begins."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
