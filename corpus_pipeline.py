"""From raw documents to packed training sequences.

Each stage works on all documents that the one before kept.  A stage gets the
session, the documents and the folder of the other tables (labels, benchmark);
``run`` writes what it returns to the shared folder and reads it back as the
next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm import decontamination, near_duplicates, packing, quality, toxicity
from cohortspark.llm.storage import stored

# Documents that score higher are toxic; those that score lower are junk.
MOST_TOXIC, LEAST_QUALITY = 0.7, 0.3


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops toxic documents."""
    markers = toxicity.fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.toxicity_scores(docs, markers).where(F.col("score") < MOST_TOXIC).select("row.*")


def with_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops junk."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.quality_scores(docs, model).where(F.col("score") >= LEAST_QUALITY).select("row.*")


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts benchmark passages out of the texts and drops documents that
    consist of them."""
    kept = decontamination.decontaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def as_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenises the texts and packs them into training sequences."""
    return packing.packed_sequences(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("quality", with_quality),
    ("near duplicates", without_copies),
    ("decontamination", without_benchmark),
    ("packing", as_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
