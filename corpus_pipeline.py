"""From raw documents to training pieces, stage by stage.

Each stage takes what the one before it kept. Results between stages are written to
the shared working folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridload.llm import contamination, languages, neardup, pieces, repeats
from gridload.sources.sinks import materialize
from gridload.sources.tables import table_path

# Shorter than 50 common words, so any repeated passage of that many words is found.
REPEATED_BYTES = 200

SEGMENTATIONS = 5  # ways to cut each text into pieces, for training on more than the best one


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no recognisable language: null texts and texts without letters.

    Without any labelled document nothing can be learned, and all stay.
    """
    model = languages.train_languages(docs)
    if model is None:
        return docs
    return languages.identify_languages(docs, model).filter(F.col("lang_pred") != languages.UNKNOWN).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest doc_id, of each group of near copies.

    Of equal rows one stays. Texts without a doc_id, and further texts under the same
    doc_id, are documents like any other; they go first where copies have an id of their own.
    """
    text, key = F.xxhash64("text"), F.col("doc_id").cast("bigint")
    shared = materialize(docs.groupBy(key.alias("_id")).agg(F.min(text).alias("_first"), F.max(text).alias("_last"))
                         .filter("_first < _last").drop("_last"), "shared-ids")
    own = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2) + F.lit(1 << 62)  # above all ids in use
    rows = docs.join(shared, key == F.col("_id"), "left").withColumn(
        "_row", F.when(key.isNull() | (text != F.col("_first")), own).otherwise(key))
    kept = neardup.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).filter("doc_id = component_id")
    return rows.join(kept.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts; every document stays."""
    cut = repeats.remove_repeats(docs, REPEATED_BYTES)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark."""
    return contamination.decontaminate(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, ids (the best segmentation), n_pieces, text (decoded from the ids) and the best segmentations with scores."""
    encoded = pieces.encode_and_decode(docs, pieces.Vocabulary.load(), SEGMENTATIONS)
    return encoded.select("doc_id", "ids", F.array_size("ids").alias("n_pieces"), "text", "segmentations")


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated-passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
