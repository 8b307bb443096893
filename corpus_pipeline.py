"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes the session, the documents that the stage before it kept and the folder of the
other tables.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.decontaminate import without_passages
from tallyspark.llm.near_copies import one_of_each
from tallyspark.llm.piece_codec import encode_frame
from tallyspark.llm.pieces import default_model
from tallyspark.llm.quality import THRESHOLD, score_quality, train_quality
from tallyspark.llm.surrogates import replace_personal_data
from tallyspark.session import materialize
from tallyspark.sources.tables import read_table

# Session setting with the secret that surrogates of personal data depend on.  Whoever knows it can
# recompute them, so set one of your own; Spark masks settings of such a name in its logs.
SECRET_SETTING, DEFAULT_SECRET = "spark.tallyspark.surrogates.secret", "change-this-key"


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model, trained on the labelled ones, rejects."""
    model = train_quality(docs, read_table(spark, folder, "labels"))
    return score_quality(docs, model, into="_quality").where(F.col("_quality") >= THRESHOLD).select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of exact and near copies."""
    return one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return without_passages(docs, read_table(spark, folder, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data with surrogates for the secret in the session's ``SECRET_SETTING``;
    ``n_chars`` follows the new text."""
    hidden = replace_personal_data(docs, spark.conf.get(SECRET_SETTING, DEFAULT_SECRET))
    return hidden.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else hidden


def encode_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document."""
    return encode_frame(docs, default_model())


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-duplicates", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", hide_personal_data),
    ("piece encoding", encode_text),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents under ``folder``, writing each stage's result."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
