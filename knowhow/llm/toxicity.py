"""Toxicity of texts: boosted trees over a few dense features, with calibrated scores.

The lexicon of insults is learned from labelled texts, so it covers the languages
those are in. Trees weigh its density, how close its words stand to a "you", and
how much a text shouts or disguises words. An isotonic curve fitted on texts that
the trees have not seen turns their output into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knowhow.llm.common import labelled_sample

#: Labelled documents that a model learns from, at most.
TRAINING_DOCUMENTS = 12_000
#: Words and word beginnings in the lexicon, at most.
LEXICON_SIZE = 1_000
#: Letters of a word beginning.
STEM = 5
#: Words between an insult and a "you" that it is aimed at, at most.
REACH = 5
#: Second-person words of English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos "
    "tú ti tus usted ustedes vosotros".split()
)
#: Letters that digits and symbols stand for in disguised words.
DISGUISES = str.maketrans("013457@$!", "oleastasi")

WORDS = re.compile(r"[^\W\d_]+")
CAPITALS = re.compile(r"[A-ZÀ-ÖØ-Þ]")
DISGUISED = re.compile(r"[^\W\d_]+[0-9@$!*]+[^\W\d_][\w@$!*]*")
LOUD = re.compile(r"[!?]")
FEATURES = ("insults", "stems", "aimed", "hits", "capitals", "loud", "disguised", "disguised_hits")


def terms(words: list[str]) -> set[str]:
    """Lexicon entries that a text's words could match: the words and their beginnings."""
    return {*words, *(f"{w[:STEM]}*" for w in words if len(w) > STEM)}


def features(text: str, lexicon: frozenset[str]) -> list[float]:
    """Densities per word (capitals: per character) and counts, as :data:`FEATURES` names them."""
    words = WORDS.findall(text.lower())
    n = max(1, len(words))
    insults = [i for i, w in enumerate(words) if w in lexicon]
    stems = sum(f"{w[:STEM]}*" in lexicon for w in words if len(w) > STEM)
    aimed = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - REACH) : i + REACH + 1]) for i in insults)
    disguised = DISGUISED.findall(text)
    found = sum(w.lower().translate(DISGUISES) in lexicon for w in disguised)
    return [
        len(insults) / n, stems / n, aimed / n, float(len(insults) + stems),
        len(CAPITALS.findall(text)) / max(1, len(text)), len(LOUD.findall(text)) / n, len(disguised) / n, float(found),
    ]


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, trees and a calibration curve; without trees, every text scores ``prior``."""

    lexicon: frozenset[str]
    prior: float = 0.0
    trees: GBTClassificationModel | None = None
    curve: IsotonicRegressionModel | None = None


def _with_features(texts: DataFrame, lexicons: list[frozenset[str]]) -> DataFrame:
    """Adds ``features``; ``part`` picks the lexicon of a row. Columns: doc_id, text, label, part."""
    shared = texts.sparkSession.sparkContext.broadcast(lexicons)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("text"), batch.column("part").to_pylist())
            found = [features(t.as_py() or "", shared.value[p]) for t, p in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), batch.column("part"), pa.array(found, pa.list_(pa.float64()))],
                ["doc_id", "label", "part", "features"],
            )

    return texts.select("doc_id", "text", "label", "part").mapInArrow(
        measure, "doc_id long, label int, part int, features array<double>"
    ).withColumn("features", array_to_vector("features"))


def _lexicons(sample: DataFrame, size: int) -> list[frozenset[str]]:
    """Entries typical of toxic texts: learned without part 0, without part 1, and from both.

    An entry stands in at least three toxic texts and is ten times as common
    among toxic texts as among others.
    """

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label, part in zip(batch.column("text"), batch.column("label"), batch.column("part")):
                own = sorted(terms(WORDS.findall(text.as_py().lower())))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own, pa.string()), pa.repeat(label, len(own)), pa.repeat(part, len(own))], ["term", "label", "part"]
                )

    sizes = {(r.part, r.label): r.n for r in sample.groupBy("part", "label").agg(F.count("*").alias("n")).collect()}
    counts = sample.select("text", "label", "part").mapInArrow(spell, "term string, label int, part int").groupBy("term").agg(
        *(F.count_if((F.col("part") == p) & (F.col("label") == y)).alias(f"n{p}{y}") for p in (0, 1) for y in (0, 1))
    )
    found = []
    for parts in ((1,), (0,), (0, 1)):
        toxic, clean = (sum((F.col(f"n{p}{y}") for p in parts), F.lit(0)) for y in (1, 0))
        all_toxic, all_clean = (max(1, sum(sizes.get((p, y), 0) for p in parts)) for y in (1, 0))
        typical = counts.where((toxic >= 3) & (toxic / all_toxic >= 10 * (clean + 0.5) / all_clean))
        found.append(frozenset(r.term for r in typical.orderBy(toxic.desc(), "term").limit(size).collect()))
    return found


def train_toxicity(
    documents: DataFrame, labels: DataFrame, label: str = "toxic", limit: int = TRAINING_DOCUMENTS, lexicon_size: int = LEXICON_SIZE
) -> ToxicityModel:
    """Learn from at most ``limit`` labelled documents, chosen by a hash of their id.

    Each half's features come from a lexicon learned on the other half, so the
    trees see insults as rarely recognised as they will be in new texts. A third
    of the rows is kept from the trees and fits the curve. With labels of one
    kind only, every text scores their mean; without labels, 0.
    """
    part = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)).cast("int")
    sample = labelled_sample(documents, labels, label, limit).withColumn("part", part).persist()
    lexicons = _lexicons(sample, lexicon_size)
    rows = _with_features(sample, lexicons).withColumn("kept", F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(3)) == 0).persist()
    kinds = {r.kept: (r.low, r.high) for r in rows.groupBy("kept").agg(F.min("label").alias("low"), F.max("label").alias("high")).collect()}
    prior = rows.agg(F.avg("label")).first()[0] or 0.0
    model = ToxicityModel(lexicons[2], float(prior))
    if kinds.get(False) == (0, 1):
        trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=1, minInstancesPerNode=3).fit(rows.where("NOT kept"))
        tune = _tree_output(rows.where("kept") if kinds.get(True) == (0, 1) else rows, trees)
        model = ToxicityModel(lexicons[2], float(prior), trees, IsotonicRegression(featuresCol="output").fit(tune))
    rows.unpersist()
    sample.unpersist()
    return model


def _tree_output(rows: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(rows).withColumn("output", vector_to_array("probability")[1]).drop("prediction", "rawPrediction", "probability")


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` for every row; score is 0 to 1, higher for more toxic text.

    A null text counts as empty. Null and repeated ids are passed on, and other
    columns are left out.
    """
    texts = documents.select(documents["doc_id"].cast("long").alias("doc_id"), "text", F.lit(0).alias("label"), F.lit(0).alias("part"))
    if model.trees is None:
        return texts.select("doc_id", F.lit(model.prior).alias("score"))
    scored = model.curve.transform(_tree_output(_with_features(texts, [model.lexicon]), model.trees))
    return scored.select("doc_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "prediction")).alias("score"))
