"""The corpus operators applied to the ``documents`` table of a location.

Each function takes ``(spark, location)``, reads ``<location>/<table>.parquet``
and returns one row per document.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knowhow.llm import bpe, chosen_path, collocations, exact_dedup, language, line_rules, packing, quality, secrets, sharding, shingle_join, toxicity


def _table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def _predicted() -> Column:
    return (F.col("score") >= 0.3).cast("int").alias("predicted")


def byte_pair_encoding(spark: SparkSession, location: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of the ids and of the text decoded from them.

    ``tokenizers`` is the folder of ``byte_bpe_50k.json``; it defaults to the
    environment variable TOKENIZER_DIR.
    """
    return bpe.encode_documents(_table(spark, location, "documents"), bpe.read_definition(tokenizers), keep_ids=False)


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity of every document; every fourth fold's labels are held out from training."""
    documents, labels = _table(spark, location, "documents"), _table(spark, location, "labels")
    model = toxicity.train_toxicity(documents, labels.where(_fold(4) != 2))
    scores = toxicity.score_toxicity(documents, model)
    return scores.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", _predicted())


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Quality of every document; every fifth fold's labels are held out from training."""
    documents, labels = _table(spark, location, "documents"), _table(spark, location, "labels")
    model = quality.train_quality(documents, labels.where(_fold(5) != 0))
    scores = quality.score_quality(documents, model)
    return scores.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", _predicted())


def languages(spark: SparkSession, location: str) -> DataFrame:
    """Language of every document; every fifth fold is held out from the profiles."""
    documents = _table(spark, location, "documents")
    profiles = language.learn_profiles(documents.where(_fold(5) != 0))
    found = language.identify_language(documents, profiles)
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def exact_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Every document with the equal text that stays in its place."""
    return exact_dedup.mark_duplicates(_table(spark, location, "documents"))


def shards(spark: SparkSession, location: str) -> DataFrame:
    """Every document's shard, of 64."""
    documents = _table(spark, location, "documents")
    placed = sharding.assign_shards(documents, "doc_id", [f"shard-{i:02d}" for i in range(64)], spread=["text"])
    return placed.select("doc_id", "slot", "shard")


def packed_batches(spark: SparkSession, location: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's tokens, length bucket and training batch; ``tokenizers`` as for :func:`byte_pair_encoding`."""
    counted = bpe.count_tokens(_table(spark, location, "documents"), bpe.read_definition(tokenizers))
    return packing.pack(counted, F.col("n_tokens"))


def line_rules_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Every document's quality measures, whether it is kept, and its text without shared lines; ``source`` is its host."""
    return line_rules.apply_rules(_table(spark, location, "documents"))


def credentials(spark: SparkSession, location: str) -> DataFrame:
    """Every document's credentials: counts of the base kinds, their digest, all spans, and which parts belong together."""
    found = secrets.find_secrets(_table(spark, location, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*secrets.BASE_KINDS))
    counts = [secrets.count_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind in secrets.BASE_KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(secrets.describe(base), 256).alias("base_sha256"),
        secrets.describe(F.col("spans")).alias("spans"), secrets.describe_links(F.col("spans")).alias("links"),
    )


def similar_documents(spark: SparkSession, location: str) -> DataFrame:
    """Every document's group of near copies: three-word shingles, nine tenths of the union shared."""
    found = shingle_join.similar_groups(_table(spark, location, "documents"), width=3, similarity=Fraction(9, 10))
    return found.select("doc_id", "n_shingles", "component_id", "n_links")


def near_copies(spark: SparkSession, location: str) -> DataFrame:
    """Every document's group of near copies: two-word shingles, four fifths of the union shared; the first one stays."""
    found = chosen_path.near_copies(_table(spark, location, "documents"), width=2)
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def phrases(spark: SparkSession, location: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(_table(spark, location, "documents"))
