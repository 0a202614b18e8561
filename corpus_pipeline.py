"""From raw documents to packed training sequences.

Toxic documents go, one document of each group of near copies stays, documents
that contain benchmark passages go, personal data are redacted, and what is
left is packed. Each stage works on all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm.decontamination import contained_passages
from silverline.llm.packing import pack_sequences
from silverline.llm.pii import learn_tagger, redact
from silverline.llm.simhash import near_duplicates
from silverline.llm.toxicity import learn_toxicity, toxicity_score
from silverline.session import work_area
from silverline.sources.tables import scan_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the toxicity classifier scores under 0.5."""
    model = learn_toxicity(docs, scan_table(spark, sf_dir, "labels"))
    return docs.where(toxicity_score(spark, model) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies.

    Rows are told apart by id and text together, so a text that shares its id
    with another is judged on its own, and texts without an id are judged too.
    Of rows with the same id and text one stays.
    """
    keyed, key = _keyed(docs, F.xxhash64("doc_id", "text"))
    groups = near_duplicates(keyed.select("text", key), doc_id=key)
    kept = groups.select(F.col("component_id").alias(key)).distinct()
    return keyed.join(kept, [key], "left_semi").dropDuplicates([key]).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that contain no benchmark passage; only the text decides, whatever the id."""
    keyed, key = _keyed(docs, F.xxhash64("text"))
    found = contained_passages(keyed.select("text", key), scan_table(spark, sf_dir, "benchmark"), doc_id=key)
    dropped = found.select(F.col("doc_id").alias(key)).distinct()
    return keyed.join(dropped, [key], "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with personal data replaced by their kind; ``n_chars``, if there, is the length they have then."""
    redacted = redact(docs, learn_tagger(docs))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of at most 2048 tokens."""
    return pack_sequences(docs)


def _keyed(docs: DataFrame, value: Column) -> tuple[DataFrame, str]:
    """``docs`` with ``value`` in one more column, and that column's name, which no other has."""
    name = "row_key"
    while name in {c.lower() for c in docs.columns}:
        name += "_"
    return docs.withColumn(name, value), name


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each stage's result written in the session's shared folder and read again."""
    folder = work_area(spark, "corpus")
    docs = scan_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
