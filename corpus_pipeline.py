"""Prepares a folder's ``documents`` for training: filtered, deduplicated, stripped of personal data and packed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm import disclosure, encoding, near_duplicates, packing, repeated_lines, toxicity
from ridgeline.session import table_path, work_path


def _with_text_of(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``docs``; ``n_chars`` follows the changed text."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier, fitted on the folder's ``labels``, does not reject."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(table_path(sf_dir, "labels")), F.lit(True))
    scored = toxicity.score_toxicity(docs, model)
    return scored.where(F.col("toxicity") < 0.5).select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one has already."""
    return _with_text_of(repeated_lines.remove_repeats(docs), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one(docs)


def protect_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and telling terms replaced by their kind."""
    return _with_text_of(disclosure.protect_texts(docs, disclosure.find_disclosures(docs)), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The packing of all documents into training sequences, one row per piece."""
    return packing.pack_documents(docs, encoding.vocabulary_path(encoding.BYTE_VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated passages", drop_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("personal data", protect_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each stage's result is stored in the shared work folder for the next."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES[:-1]:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
