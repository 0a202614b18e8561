"""The operators of this package applied to the whole tables stored under ``root``."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm.clusters import clustered
from silverline.llm.decontamination import contained_passages
from silverline.llm.languages import document_languages, learn_languages
from silverline.llm.licenses import license_notices
from silverline.llm.packing import pack_sequences
from silverline.llm.passages import repeated_passages
from silverline.llm.pii import KINDS, learn_tagger, personal_data
from silverline.llm.quality import learn_quality, quality_scores
from silverline.llm.samples import held_out
from silverline.llm.simhash import near_duplicates
from silverline.llm.toxicity import learn_toxicity, toxicity_scores
from silverline.session import checkpoint_root
from silverline.sources.tables import scan_table


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents cut into training sequences of at most 2048 tokens."""
    return pack_sequences(scan_table(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near copies."""
    return near_duplicates(scan_table(spark, root, "documents"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What of every document is left once passages of 100 bytes that occur earlier are removed."""
    return repeated_passages(scan_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Every document's licence phrases, labels and how completely its best notice stands there."""
    found = license_notices(scan_table(spark, root, "documents"))

    def joined(*arrays: str) -> Column:
        labels = [F.transform(a, lambda x: x["label"]) for a in arrays]
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*labels))), ",")

    shares = F.transform(F.concat("phrases", "notices"), lambda x: x["share"])
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.get("phrases", F.lit(0))["word"].cast("long").alias("first_word"),
        F.try_element_at("phrases", F.lit(-1))["word"].cast("long").alias("last_word"),
        joined("phrases").alias("base_labels"),
        joined("phrases", "notices").alias("labels"),
        F.coalesce(F.array_max(shares), F.lit(0.0)).alias("score"),
    )


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Every document's spans of personal data as text, and a digest of those found by rules."""
    documents = scan_table(spark, root, "documents")
    found = personal_data(documents, learn_tagger(documents))

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("rule_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    digest = F.sha2(joined("rule_spans").cast("binary"), 256)
    return found.select("doc_id", *map(count, KINDS), digest.alias("base_sha256"), joined("spans").alias("spans"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document that contains a benchmark passage, with the passage."""
    return contained_passages(scan_table(spark, root, "documents"), scan_table(spark, root, "benchmark"))


def scored_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score; 0.3 and more is predicted good."""
    documents = scan_table(spark, root, "documents")
    model = learn_quality(documents, scan_table(spark, root, "labels"))
    return _predicted(quality_scores(documents, model), 0.3)


def scored_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score; 0.5 and more is predicted toxic."""
    documents = scan_table(spark, root, "documents")
    model = learn_toxicity(documents, scan_table(spark, root, "labels"))
    return _predicted(toxicity_scores(documents, model), 0.5)


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document's text."""
    documents = scan_table(spark, root, "documents")
    found = document_languages(documents, learn_languages(documents))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def clustered_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every usable vector's cluster and distance, with the distances summed over its cluster and over all."""
    checkpoint_root(spark)
    found, centroids = clustered(scan_table(spark, root, "embeddings"))
    found = found.checkpoint()
    distances = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()  # a row a cluster
    largest, total = (1 << 63) - 1, sum(int(d) for _, d in distances)
    clusters = [
        (k, min(int(d), largest), min(total, largest), hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
        for k, d in distances
    ]
    columns = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    return found.join(F.broadcast(spark.createDataFrame(clusters, columns)), ["cluster"]).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def _predicted(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
