"""A corpus made ready for training: toxic texts and copies go, secrets are masked, the rest is packed.

Each stage takes the session, the documents that the stage before it kept, and
the location of the tables. ``run`` stores every stage's result and reads it
back, so a stage never repeats the work of those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knowhow.llm import bpe, exact_dedup, packing, secrets, shingle_join, toxicity
from knowhow.session import new_work_dir

#: Documents that are toxic with this probability or more are rejected.
TOXIC = 0.5


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the toxic ones, as judged by a model trained on the location's labels.

    Rows are told apart by id and text together: a toxic text without an id goes
    as well, and a clean one that shares its id with a toxic one stays.
    """
    model = toxicity.train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    known = F.xxhash64("doc_id", F.coalesce("text", F.lit("")))
    scores = toxicity.score_toxicity(docs.select(known.alias("doc_id"), "text"), model)
    rejected = scores.where(F.col("score") >= TOXIC).select(F.col("doc_id").alias("_known"))
    return docs.join(rejected, known == F.col("_known"), "left_anti").select(docs.columns)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles overlap by four fifths or more."""
    return shingle_join.keep_one_of_each(docs).select(docs.columns)


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, their credentials replaced by a mask."""
    masked = secrets.mask_secrets(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training batch of every document, by its byte-level BPE tokens."""
    return packing.pack(bpe.count_tokens(docs, bpe.read_definition()), F.col("n_tokens"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_duplicates", remove_copies),
    ("near_duplicates", remove_near_copies),
    ("secrets", mask_credentials),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the ``documents`` table of a location; returns the last one's result."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
