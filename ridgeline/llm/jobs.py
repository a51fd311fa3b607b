"""Corpus jobs over a folder of tables: ``job(spark, tables_dir)`` returns a DataFrame.

Each job applies one operator of this package, with its production
parameters, to a whole table, and derives checksums where the operator
returns texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm import alignment, brown, decontamination, disclosure, encoding, fragments, lengths, neighbours, packing
from ridgeline.llm import near_duplicates as near_duplicates_of
from ridgeline.llm import phrases, repeated_lines, resampling, toxicity
from ridgeline.session import table_path


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, one row per piece."""
    vocabulary = encoding.vocabulary_path(encoding.BYTE_VOCABULARY)
    return packing.pack_documents(_documents(spark, tables_dir), vocabulary)


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, and checksums of their ids and of the decoded text."""
    vocabulary = encoding.vocabulary_path(fragments.WORD_VOCABULARY)
    encoded = fragments.encode_documents(_documents(spark, tables_dir), vocabulary)
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each context limit keeps of the corpus, from the exact histogram of encoded lengths."""
    vocabulary = encoding.vocabulary_path(encoding.BYTE_VOCABULARY)
    return lengths.totals_by_limit(lengths.length_histogram(_documents(spark, tables_dir), vocabulary))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents; a fifth of the labelled ones, by a checksum of their id, is held out of the fit."""
    docs = _documents(spark, tables_dir).select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = toxicity.fit_toxicity(docs, spark.read.parquet(table_path(tables_dir, "labels")), ~held_out)
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lempel-Ziv phrase fingerprints of all documents and of half-replaced copies of them."""
    return phrases.fingerprint_documents(_documents(spark, tables_dir))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every row whose id is divisible by 20, searched in the whole table."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings"))
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def score_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of all documents under a class bigram model; a tenth, by a checksum of their id, is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    scores, model = brown.score_language(_documents(spark, tables_dir).select("doc_id", "text"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near duplicates of every document, named by its smallest id."""
    return near_duplicates_of.near_duplicates(_documents(spark, tables_dir)).select("doc_id", "class_id")


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data and telling terms in all documents: counts, a checksum of the pattern spans, and all spans."""
    docs = _documents(spark, tables_dir)
    found = disclosure.describe_spans(docs, disclosure.find_disclosures(docs))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base", 256).alias("base_sha256"), "spans")


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that an earlier one has already."""
    return repeated_lines.remove_repeats(_documents(spark, tables_dir)).select("doc_id", "text", "removed_words")


def draw_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of every document for the benchmark's word runs, and the rank of the quarter that is drawn."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return resampling.resample(_documents(spark, tables_dir), benchmark).drop("n_words")


def find_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and a checksum of the ids of the items it holds."""
    found = decontamination.find_items(_documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "benchmark")))
    hit = F.aggregate("passages", F.lit(0).cast("bigint"), lambda total, p: total + p["end"] - p["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.size("passages") > 0).alias("contaminated"))


def align_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of a byte-level and a SentencePiece vocabulary that stand for the same text, counted over all documents."""
    return alignment.align_documents(_documents(spark, tables_dir), encoding.vocabulary_path(encoding.BYTE_VOCABULARY),
                                     encoding.vocabulary_path(alignment.PIECE_VOCABULARY))
