"""Ready-made jobs over the tables of a data folder, one for each operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplink.llm import (
    bpe, centroid_clusters, language_model, line_dedup, merkle_manifest, near_duplicates, quality_classifier, quality_rules,
    source_mixing, token_files, url_rules, warc,
)
from snaplink.llm.groups import written
from snaplink.plans.tables import table_path
from snaplink.session import work_dir

VOCABULARY = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (5, 2, 1)
LISTED_URLS = (
    url_rules.ListedRule("allow", "com"),
    url_rules.ListedRule("block", "example.com", "/en/"),
    url_rules.ListedRule("allow", "www.example.com", "/en/"),
    url_rules.ListedRule("block", "net", "/es/"),
    url_rules.ListedRule("block", "net", "/fr/"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def fold(doc_id: str, folds: int) -> Column:
    """A stable fold number of a document, from the CRC-32 of its id as text; 0 without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds, F.lit(0))


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by the quality rules: measurements, failed rules and verdict."""
    ledger = quality_rules.quality_ledger(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes("length_and_repetition")).alias("base_failed"),
        quality_rules.passes("prose").alias("kept"),
        "failed_rules",
    )


def quality_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model learned from four fifths of the labels."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = quality_classifier.fit_quality_model(docs, labels.where(fold("doc_id", 5) != 0))
    scored = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"),
                         quality_classifier.quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids, each ended by id 2, as binary files and describe them as read back."""
    dataset = token_files.write_token_files(
        _table(spark, data_dir, "documents"), work_dir(spark, "tokens"), bpe.tokenizer_path(VOCABULARY), end_id=2)
    return token_files.read_token_documents(spark, dataset)


def bpe_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, with digests of its ids and of the decoded text."""
    coded = _table(spark, data_dir, "documents").select(
        "doc_id", bpe.round_trip("text", bpe.tokenizer_path(VOCABULARY)).alias("coded")).select("doc_id", "coded.*")
    return coded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents that share at least 85 % of their shingles and keep the first of each group."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents"), percent=85)
    return groups.select("doc_id", "n_shingles", "component_id",
                         F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def line_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 50 words or more that earlier documents have."""
    return line_dedup.drop_repeated_lines(_table(spark, data_dir, "documents").select("doc_id", "text"), min_words=50)


def source_mixing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents with source weights 5, 2, 1 in turn and report how much of each is taken."""
    plan = source_mixing.plan_mix(_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    taken = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, span: n + span["n_words"])
    return plan.select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def url_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every page's URL by the listed rules, and by rules mined from their verdicts where none fits."""
    judged = url_rules.judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"), LISTED_URLS)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def language_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by a language model and a word-frequency model learned from six sevenths of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", (fold("doc_id", 7) == 2).alias("held_out"), "text")
    return language_model.score_corpus(docs, docs.where("NOT held_out"))


def web_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and describe each record.

    Payloads of responses are decoded and compared with their digests; of revisits only the headers are read.
    """
    folder = work_dir(spark, "warc")
    warc.write_archives(warc.archive_records(_table(spark, data_dir, "pages"), "page_id", "url", "html"), folder)
    columns = ["record_id", "record_type", "refers_to", "payload_digest", "payload_bytes"]
    responses = warc.read_archives(spark, folder, [*columns, "payload"], verify=True).where("record_type = 'response'")
    revisits = warc.read_archives(spark, folder, columns).where("record_type = 'revisit'")
    records = responses.withColumn("payload_bytes", F.octet_length("payload").cast("bigint")).drop("payload").union(revisits)

    def page(uri: str) -> Column:
        return F.element_at(F.split(uri, ":"), -1).cast("bigint")

    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"))


def centroid_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the 64-dimensional embeddings around 8 centroids in 10 rounds, with the spread of each cluster."""
    found = centroid_clusters.cluster_vectors(_table(spark, data_dir, "embeddings"), k=8, rounds=10, dims=64)
    sums = {r["cluster"]: r["n"] for r in found.vectors.groupBy("cluster").agg(F.sum("distance").alias("n")).collect()}
    clusters = spark.createDataFrame(
        [(i, sums.get(i, 0), sum(sums.values()), ",".join(map(str, c))) for i, c in enumerate(found.centroids.tolist())],
        "cluster int, cluster_inertia bigint, inertia bigint, components string")
    return found.vectors.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("components", 256).alias("centroid_sha256"))


def manifest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the manifest of all documents and check it against a copy in which some have lost their line breaks."""
    def digest(text: Column) -> Column:
        return merkle_manifest.row_digest("doc_id", "source", "lang", "n_chars", text)

    tampered = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.lit(False))
    leaves = _table(spark, data_dir, "documents").select(
        F.col("source").alias("group"), F.col("doc_id").alias("key"), digest(F.col("text")).alias("node"),
        F.when(tampered, digest(F.translate("text", "\n", ""))).otherwise(digest(F.col("text"))).alias("claim"))
    tree = merkle_manifest.manifest(written(leaves, "leaves"))
    return tree.select(
        F.col("key").alias("doc_id"), F.col("node").alias("leaf"), "subroot", "root", F.col("proof").alias("proof_sha256"),
        F.col("folded").alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"))
