"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.text_arrays import LOWER, Words, in_chunks, lookup, ragged, store, text_bytes

#: Lengths of the n-grams, in bytes of text with A-Z lower-cased.
GRAM_SIZES = (5, 6)
#: N-grams that the classifier weighs at most: those that tell the labels apart most surely.
FEATURES = 8192
#: Standard errors by which an n-gram's log-count ratio must differ from 0.
LEAST_DEVIATIONS = 3.0
#: Labelled documents from which the model learns, give or take a percent. Where there are more, ids draw them.
LEARNED_TEXTS = 20_000
SMOOTHING, PENALTY, STEPS = 0.5, 1e-3, 400
TOXIC_FROM = 0.7


@dataclass
class ToxicityModel:
    """Sorted n-gram hashes, the weight of each one's presence, and the summand of all texts."""

    grams: np.ndarray
    weights: np.ndarray
    intercept: float


def _text_grams(column: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram hashes of each text, and the text of each.

    With ``known``, positions in that sorted table instead, and only of its n-grams.
    """
    data, offsets = text_bytes(column)
    data = LOWER[data]
    grams, owners = [], []
    for size in GRAM_SIZES:
        starts = np.arange(max(0, len(data) - size + 1))
        hashes = Words(data, starts, starts + size, offsets).hashes(fold=False)
        if known is not None:
            hashes = lookup(known, hashes)
            starts = np.flatnonzero(hashes >= 0)
            hashes = hashes[starts].astype(np.uint64)
        owner = np.searchsorted(offsets, starts, "right") - 1
        inside = starts + size <= offsets[owner + 1]
        grams.append(hashes[inside])
        owners.append(owner[inside])
    gram, owner = np.concatenate(grams), np.concatenate(owners)
    order = np.lexsort((gram, owner))
    gram, owner = gram[order], owner[order]
    new = np.ones(len(gram), bool)
    new[1:] = (gram[1:] != gram[:-1]) | (owner[1:] != owner[:-1])
    return gram[new], owner[new]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each n-gram of a batch, in how many toxic and other texts it stands."""
    for batch in in_chunks(batches, "text"):
        gram, owner = _text_grams(batch.column("text"))
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)[owner]
        grams, which = np.unique(gram, return_inverse=True)
        counts = [np.bincount(which, weights=side, minlength=len(grams)).astype(np.int64) for side in (toxic, 1 - toxic)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(grams.view(np.int64)), *map(pa.array, counts)], names=["gram", "toxic", "other"]
        )


def _fit(ratios: np.ndarray, rows: list[np.ndarray], toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights of a logistic regression on the log-count ratios of each text's n-grams."""
    texts = np.repeat(np.arange(len(rows), dtype=np.int32), [len(r) for r in rows])
    grams = np.concatenate([*rows, np.zeros(0, np.int32)])
    weights, intercept = np.ones(len(ratios)), np.log((toxic.sum() + 1) / (len(toxic) - toxic.sum() + 1))
    moments = np.zeros((2, len(ratios) + 1))
    for step in range(1, STEPS + 1):
        margin = np.bincount(texts, (weights * ratios)[grams], len(rows)) + intercept
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic
        slope = np.append(np.bincount(grams, error[texts], len(ratios)) * ratios / len(rows) + PENALTY * weights, error.mean())
        moments[0] = 0.9 * moments[0] + 0.1 * slope
        moments[1] = 0.99 * moments[1] + 0.01 * slope**2
        move = 0.05 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-9)
        weights, intercept = weights - move[:-1], intercept - move[-1]
    return weights * ratios, float(intercept)


def train_toxicity(labelled: DataFrame) -> ToxicityModel:
    """A model from ``labelled(text, toxic)``; rows without a label or text are left out.

    Spark counts the n-grams. The driver fits one weight for each of at most
    ``FEATURES`` n-grams and sees only those of every text, so ``labelled``
    should be bounded as ``labelled_documents`` does it. Without labels of
    both kinds every text gets the same score.
    """
    known = store(labelled.where("toxic IN (0, 1) AND text IS NOT NULL").selectExpr("text", "cast(toxic AS int) AS toxic"), "labelled")
    totals = known.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count(F.lit(1))).first()
    positive, negative = totals[0], totals[1] - totals[0]
    seen = known.select("text", "toxic").mapInArrow(_count_grams, "gram long, toxic long, other long")
    ratio = F.log((F.col("toxic") + SMOOTHING) / (positive + 2 * SMOOTHING)) - F.log(
        (F.col("other") + SMOOTHING) / (negative + 2 * SMOOTHING)
    )
    error = F.sqrt(1 / (F.col("toxic") + SMOOTHING) + 1 / (F.col("other") + SMOOTHING))
    chosen = (
        seen.groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .select("gram", ratio.alias("ratio"), (F.abs(ratio) / error).alias("deviations"))
        .where(F.col("deviations") >= LEAST_DEVIATIONS).orderBy(F.desc("deviations"), "gram").limit(FEATURES).select("gram", "ratio").toArrow()
    )
    grams = chosen["gram"].to_numpy().view(np.uint64)
    order = np.argsort(grams)
    grams, ratios = grams[order], chosen["ratio"].to_numpy()[order]

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches, "text"):
            gram, owner = _text_grams(batch.column("text"), grams)
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), ragged(gram.astype(np.int32), np.bincount(owner, minlength=len(batch)))],
                names=["toxic", "grams"],
            )

    rows = known.select("text", "toxic").mapInArrow(present, "toxic int, grams array<int>").toArrow()
    lists = [r.values.to_numpy() for r in rows["grams"]]
    weights, intercept = _fit(ratios, lists, rows["toxic"].to_numpy().astype(float)) if len(lists) else (ratios, 0.0)
    return ToxicityModel(grams, weights, intercept)


def _scores(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    gram, owner = _text_grams(texts, model.grams)
    margin = np.bincount(owner, model.weights[gram.astype(np.int64)], len(texts)) + model.intercept
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` for every row of ``documents(doc_id, text)``: 0 to 1, higher for toxic texts.

    Null and empty texts get the score of a text without telling n-grams.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches, "text"):
            scores = pa.array(_scores(batch.column("text"), model))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], names=["doc_id", "score"])

    source = documents.selectExpr("cast(doc_id AS bigint) AS doc_id", "cast(text AS string) AS text")
    return source.mapInArrow(score, "doc_id long, score double")


def without_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``documents`` with all their columns whose texts score below ``TOXIC_FROM``."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches, "text"):
            yield batch.filter(pa.array(_scores(batch.column("text"), model) < TOXIC_FROM))

    return documents.mapInArrow(clean, documents.schema)


def held_out() -> Column:
    """Whether a document's label is kept from training, to measure the model."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def labelled_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts of about ``LEARNED_TEXTS`` documents with the labels that may be learned, or of all if there are fewer.

    A hash of the id decides, so the same documents are drawn each time, and
    the drawn labels are few enough to go to where the texts are. A document
    labelled both ways counts as toxic.
    """
    usable = labels.where(~held_out() & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = LEARNED_TEXTS / max(usable.count(), 1)
    drawn = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.lit(int(min(share, 1.0) * (1 << 30))))
    return documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document by a model trained on the labelled ones that aren't held out."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    model = train_toxicity(labelled_documents(documents, spark.read.parquet(f"{tables}/labels.parquet")))
    return score_toxicity(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )
