"""Build a training mix from raw documents: filter by quality, deduplicate, decontaminate, redact PII, and mix.

Each stage takes a session, the previous stage's output, and the corpus root that contains the other tables.
All stages but the last preserve their input columns. Nulls, empty texts and empty tables are handled as documented
on each operator; duplicate rows are removed by the second stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.llm.corpus import select_documents_by_key, read_table, exclude_documents
from scoreline.llm.decontamination import find_contamination
from scoreline.llm.pii.detector import default_detector, redact
from scoreline.llm.quality import select_resampled_documents
from scoreline.llm.queries import quality_examples, training_mix
from scoreline.llm.simhash import group_near_duplicates
from scoreline.sources.workspace import materialize


def select_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Filter documents by importance resampling. Documents without text are kept, as are all if there are no labels."""
    return select_resampled_documents(docs, quality_examples(spark, root))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the row with the smallest id in each SimHash group. Null and blank texts form a single group."""
    groups = group_near_duplicates(docs, shingle_words=3, max_distance=2)
    return select_documents_by_key(docs, groups.filter("is_first"))


def decontaminate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the benchmark. Documents with no words are kept."""
    contamination = find_contamination(docs, read_table(spark, root, "benchmark"))
    return exclude_documents(docs, contamination.filter("contaminated"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped."""
    return redact(docs, default_detector(spark)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Return the training mix texts, one row per document segment in a block. Texts with no words produce no rows."""
    return training_mix(docs).texts(docs)


STAGES = [
    ("quality", select_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", redact_personal_data),
    ("mix", mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each result as Parquet for the next stage to read."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name)
    return docs
