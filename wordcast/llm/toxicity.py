"""Toxicity scores from a linear classifier on character n-grams.

The features are the n-grams that a text holds, each scaled by its naive Bayes
log-count ratio: how much more often toxic than other texts hold it.  The
weights on top of the ratios come from a logistic regression.  Both are fitted
on a bounded sample of the labelled texts; every text is scored.  N-grams are
hashed into a table of fixed size, and only those with a clear ratio are
features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast.llm.tables import stored

SIZES = (3, 4, 5)
TABLE_BITS = 20
# At most so many labelled texts, in the order of a hash of their id, are learnt from.
SAMPLE_ROWS = 30_000
FEATURES = 20_000


def ngram_slots(text: str | None) -> list[np.ndarray]:
    """Table slots of a text's character n-grams, an array for each size, with repeats."""
    codes = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    total, found = np.zeros(len(codes), np.uint32), []
    for size in range(1, max(SIZES) + 1):
        if len(codes) < size:
            break
        total = total[:len(codes) - size + 1] * np.uint32(0x01000193) + codes[size - 1:]
        if size in SIZES:
            mixed = (total ^ (total >> np.uint32(15))) * np.uint32(0x9E3779B1)
            found.append(mixed >> np.uint32(32 - TABLE_BITS))
    return found


def held(text: str | None, features: np.ndarray) -> np.ndarray:
    """The distinct feature slots that a text holds; ``features`` marks them in the table."""
    hits = [slots[features[slots]] for slots in ngram_slots(text)]
    return np.unique(np.concatenate(hits)) if hits else np.empty(0, np.uint32)


@dataclass(frozen=True)
class Classifier:
    """A weight for each slot of the table (the ratio times its weight), and a bias."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        total = self.weights[held(text, self.weights != 0)].sum(dtype=np.float64) + self.bias
        return float(1 / (1 + np.exp(-np.clip(total, -50, 50))))


def text_counts(labelled: DataFrame) -> np.ndarray:
    """Texts that hold each slot, by label: an array of two rows.

    Each task adds up its texts, so only one count per slot and task is shuffled.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, every = np.zeros((2, 1 << TABLE_BITS), np.int64), np.ones(1 << TABLE_BITS, bool)
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                counts[label, held(text.as_py(), every)] += 1
        slots = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(slots), pa.array(counts[0, slots]), pa.array(counts[1, slots])],
            ["slot", "others", "toxic"])

    summed = labelled.select("text", "label").mapInArrow(
        count, "slot long, others long, toxic long").groupBy("slot").agg(
        F.sum("others").alias("others"), F.sum("toxic").alias("toxic")).toPandas()
    counts = np.zeros((2, 1 << TABLE_BITS))
    counts[0, summed["slot"]], counts[1, summed["slot"]] = summed["others"], summed["toxic"]
    return counts


def log_count_ratios(counts: np.ndarray, texts: np.ndarray, most: int) -> np.ndarray:
    """Log ratio of the shares of toxic and other texts per slot; zero for all but the clearest."""
    shares = (counts + 0.5) / (texts[:, None] + 1)
    ratios = np.log(shares[1]) - np.log(shares[0])
    error = np.sqrt((1 / (counts + 0.5)).sum(axis=0))
    clear = np.abs(ratios) / error
    chosen = np.argsort(-clear, kind="stable")[:most]
    chosen = chosen[clear[chosen] >= 3]
    kept = np.zeros(len(ratios), np.float32)
    kept[chosen] = ratios[chosen]
    return kept


def fit_weights(marked: DataFrame, ratios: np.ndarray, penalty: float) -> Classifier:
    """Logistic regression on the scaled features of ``(label, slots)``."""
    features = np.flatnonzero(ratios)
    place = {slot: i for i, slot in enumerate(features.tolist())}
    values = ratios[features].tolist()

    @F.udf(VectorUDT())
    def scaled(slots):
        held_ = sorted(place[slot] for slot in slots)
        return Vectors.sparse(len(values), held_, [values[i] for i in held_])

    rows = stored(marked.select(F.col("label").cast("double").alias("label"),
                                scaled("slots").alias("features")), "toxicity-features")
    model = LogisticRegression(regParam=penalty, maxIter=60).fit(rows)
    weights = np.zeros(len(ratios), np.float32)
    weights[features] = model.coefficients.toArray() * ratios[features]
    return Classifier(weights, float(model.intercept))


def labelled_sample(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS
                    ) -> DataFrame:
    """Texts and labels of at most ``sample_rows`` labelled documents.

    ``labels`` holds ``(doc_id, label)``.  The sample of labels is broadcast,
    its size being bounded, so that the texts are not shuffled.
    """
    chosen = labels.where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        sample_rows)
    return stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "text", "label"), "toxicity-labelled")


def train(labelled: DataFrame, features: int = FEATURES, penalty: float = 1e-3) -> Classifier:
    """Fit a classifier on ``(text, label)`` with labels 0 and 1; rows with nulls are left out.

    With no rows of one of the labels every text gets the same score.
    """
    labelled = labelled.where("text is not null and label in (0, 1)").select("text", "label")
    texts = np.zeros(2)
    for label, n in labelled.groupBy("label").count().collect():
        texts[label] = n
    if not texts.all():
        return Classifier(np.zeros(1 << TABLE_BITS, np.float32), 5.0 if texts[1] else -5.0)
    ratios = log_count_ratios(text_counts(labelled), texts, features)
    if not ratios.any():
        return Classifier(ratios, float(np.log(texts[1] / texts[0])))
    chosen = ratios != 0

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([held(text.as_py(), chosen).astype(np.int32)
                                            for text in batch.column(1)], pa.list_(pa.int32()))],
                ["label", "slots"])

    marked = labelled.select("label", "text").mapInArrow(
        mark, f"label {labelled.schema['label'].dataType.simpleString()}, slots array<int>")
    return fit_weights(marked, ratios, penalty)


def scores(text: Column, classifier: Classifier, spark: SparkSession) -> Column:
    """Score of each text, from 0 to 1.  The classifier has a fixed size of 4 MB.

    Null and empty texts have no features and get the score of the intercept;
    long texts are scored whole.  An empty table gives an empty one.
    """
    shared = spark.sparkContext.broadcast(classifier)

    @F.pandas_udf("double")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.score(text) for text in texts], dtype="float64")
    return of_texts(text)


def score_documents_table(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document; a third of the labelled ones is held out of training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out).where(
        "toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
    classifier = train(labelled_sample(docs, labels))
    score = scores(F.col("text"), classifier, spark)
    return docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
