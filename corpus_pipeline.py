"""Preparation of a training corpus: filter, deduplicate, mix and tokenise documents in five stages.

Each stage takes the documents that the stage before it kept, and its result is
written as Parquet before the next one reads it.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplink.llm import bpe, line_dedup, near_duplicates, quality_rules, source_mixing
from snaplink.llm.groups import written
from snaplink.llm.jobs import SOURCE_WEIGHTS, VOCABULARY
from snaplink.plans.tables import table_path


READ = ["doc_id", "source", "text"]  # what the operators read; they may add columns of any name


def _packed(docs: DataFrame) -> DataFrame:
    """The columns in ``READ``, with all others in one that no operator's columns can clash with."""
    read = [c for c in READ if c in docs.columns]
    return docs.select(*read, F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in READ]).alias("_others"))


def _unpacked(kept: DataFrame, docs: DataFrame, text_changed: bool = False) -> DataFrame:
    """The columns of ``docs`` again, with ``n_chars`` brought in line if texts have changed."""
    def column(name: str) -> Column:
        if name == "n_chars" and text_changed:
            return F.length("text").cast(docs.schema[name].dataType).alias(name)
        return F.col(name) if name in READ else F.col(f"_others.`{name}`")

    return kept.select(*map(column, docs.columns))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a rule of the prose policy, those without text among them."""
    return _unpacked(quality_rules.quality_ledger(_packed(docs)).where(quality_rules.passes("prose")), docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete passages of 50 words or more that an earlier document has; documents left without words go.

    Documents without an id count as the last ones.
    """
    kept = line_dedup.drop_repeated_lines(_packed(docs), min_words=50).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return _unpacked(kept, docs, text_changed=True)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that shares at least 80 % of its word shingles.

    A document loaded twice, with or without an id, is kept once.
    """
    later = near_duplicates.near_duplicate_groups(docs, percent=80).where("NOT first").select("doc_key")
    kept = _packed(docs).withColumn("doc_key", F.xxhash64("doc_id", "text")).join(later, "doc_key", "left_anti")
    return _unpacked(kept.dropDuplicates(["doc_key"]), docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their target weights: documents are left out, cut or repeated as the mix takes them."""
    return _unpacked(source_mixing.mix_sources(_packed(docs), SOURCE_WEIGHTS), docs, text_changed=True)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text in the mix."""
    ids = bpe.encode_text("text", bpe.tokenizer_path(VOCABULARY))
    return docs.select("doc_id", "source", ids.alias("ids")).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", drop_repeated_passages),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("bpe_tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
