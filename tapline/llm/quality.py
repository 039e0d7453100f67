"""Quality scores from learned vectors of words and their parts, averaged over each document."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.text_arrays import SPACED, Words, in_chunks, mix, ragged, spans_to_indices, split_words, text_bytes

#: Lengths of the character n-grams, which reach over a mark at each end of a word.
GRAM_SIZES = (2, 3, 4)
#: Words, pairs of neighbouring words and n-grams share 2**BUCKET_BITS vectors of DIMENSIONS numbers.
#: All words that stand twice in a row are one pair.
BUCKET_BITS, DIMENSIONS = 17, 8
#: Labelled documents from which the vectors are learned, give or take a percent. Where there are more, ids draw them.
LEARNED_TEXTS = 6_000
PASSES, RATE = 5, 0.1
GOOD_FROM = 0.3


@dataclass
class QualityModel:
    """What each bucket adds to the log-odds of a good document, and the log-odds of one without words."""

    weights: np.ndarray
    intercept: float


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _parts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of each word and of its character n-grams, and the word that each belongs to."""
    sizes = words.ends - words.starts + 2
    marked = np.concatenate([words.data, np.zeros(1, np.uint8)])[spans_to_indices(words.starts - 1, sizes)]
    ends = np.cumsum(sizes)
    marked[ends - sizes] = marked[ends - 1] = 0x20
    owner = np.repeat(np.arange(len(sizes)), sizes)
    letters = np.flatnonzero((marked & 0xC0) != 0x80)
    after = np.append(letters, len(marked))
    buckets, owners = [_buckets(Words(marked, ends - sizes, ends, ends).hashes(fold=False))], [np.arange(len(sizes))]
    for size in GRAM_SIZES:
        starts, last = letters[: max(0, len(letters) - size + 1)], letters[size - 1 :]
        inside = owner[starts] == owner[last]
        grams = Words(marked, starts[inside], after[size:][: len(starts)][inside], ends)
        buckets.append(_buckets(grams.hashes(fold=False)))
        owners.append(owner[starts[inside]])
    return np.concatenate(buckets), np.concatenate(owners)


@dataclass
class _Features:
    """Buckets of the distinct words of several texts, where each word stands, and the buckets of neighbouring pairs."""

    buckets: np.ndarray
    words: np.ndarray
    n_words: int
    which: np.ndarray
    texts: np.ndarray
    pairs: np.ndarray
    pair_texts: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> _Features:
        words = split_words(*text_bytes(column), SPACED)
        hashes = words.hashes(fold=False)
        distinct, chosen, which = np.unique(hashes, return_index=True, return_inverse=True)
        buckets, owners = _parts(Words(words.data, words.starts[chosen], words.ends[chosen], words.first))
        texts = np.repeat(np.arange(len(column)), words.counts())
        joined = texts[1:] == texts[:-1]
        pairs = mix(np.where(hashes[:-1] == hashes[1:], np.uint64(0), hashes[:-1] * np.uint64(3) + hashes[1:]))[joined]
        return cls(buckets, owners, len(distinct), which, texts, _buckets(pairs), texts[1:][joined])

    def means(self, weights: np.ndarray, n: int) -> np.ndarray:
        """The mean weight of each text's words and pairs, where a word has the mean of its buckets; 0 without any."""
        each = np.bincount(self.words, weights[self.buckets], self.n_words) / np.bincount(self.words, minlength=self.n_words)
        total = np.bincount(self.texts, each[self.which], n) + np.bincount(self.pair_texts, weights[self.pairs], n)
        count = np.bincount(self.texts, minlength=n) + np.bincount(self.pair_texts, minlength=n)
        return total / np.maximum(count, 1)

    def counted(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct buckets of each text, their shares of it, and how many each text has."""
        order = np.argsort(self.words, kind="stable")
        sizes = np.bincount(self.words, minlength=self.n_words)
        begins = np.cumsum(sizes) - sizes
        every = self.buckets[order][spans_to_indices(begins[self.which], sizes[self.which])]
        owners = np.concatenate([np.repeat(self.texts, sizes[self.which]), self.pair_texts])
        parts = np.concatenate([np.repeat(1 / sizes[self.which], sizes[self.which]), np.ones(len(self.pairs))])
        keys, which = np.unique((owners << BUCKET_BITS) + np.concatenate([every, self.pairs]), return_inverse=True)
        texts, weights = keys >> BUCKET_BITS, np.bincount(which, parts, len(keys))
        shares = weights / np.bincount(texts, weights, n)[texts]
        return (keys & ((1 << BUCKET_BITS) - 1)).astype(np.int32), shares.astype(np.float32), np.bincount(texts, minlength=n)


def fit_quality(buckets: np.ndarray, shares: np.ndarray, sizes: np.ndarray, good: np.ndarray) -> QualityModel:
    """Vectors and softmax outputs by stochastic gradient descent, one text at a time.

    Step sizes shrink with the squared slopes that a vector has seen. The same
    texts in the same order give the same model.
    """
    draw = np.random.default_rng(0)
    vectors = draw.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    outputs, biases = np.zeros((DIMENSIONS, 2)), np.log(np.bincount(good, minlength=2) + 1.0)
    seen_vectors, seen_outputs, seen_biases = np.full(len(vectors), 1e-8, np.float32), np.full(outputs.shape, 1e-8), np.full(2, 1e-8)
    begins = np.cumsum(sizes) - sizes
    for _ in range(PASSES):
        for text in draw.permutation(len(sizes)).tolist():
            own = slice(begins[text], begins[text] + sizes[text])
            used, share = buckets[own], shares[own]
            hidden = share @ vectors[used]
            margin = hidden @ outputs + biases
            chance = np.exp(margin - margin.max())
            slope = chance / chance.sum()
            slope[good[text]] -= 1
            to_vectors, to_outputs = outputs @ slope, np.outer(hidden, slope)
            seen = seen_vectors[used] + share**2 * np.float32(to_vectors @ to_vectors / DIMENSIONS)
            seen_vectors[used] = seen
            seen_outputs += to_outputs**2
            seen_biases += slope**2
            vectors[used] -= np.outer(share / np.sqrt(seen), RATE * to_vectors.astype(np.float32))
            outputs -= RATE * to_outputs / np.sqrt(seen_outputs)
            biases -= RATE * slope / np.sqrt(seen_biases)
    return QualityModel(vectors @ (outputs[:, 1] - outputs[:, 0]), float(biases[1] - biases[0]))


def train_quality(labelled: DataFrame) -> QualityModel:
    """A model from ``labelled(doc_id, text, quality)``; rows without a label are left out.

    Tasks turn texts into shares of buckets, and the driver learns from those,
    so ``labelled`` should be bounded as ``labelled_documents`` does it.
    Without labels every text gets the same score.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches, "text"):
            buckets, shares, sizes = _Features.of(batch.column("text")).counted(len(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("quality"), ragged(buckets, sizes), ragged(shares, sizes)],
                names=["doc_id", "quality", "buckets", "shares"],
            )

    known = labelled.where("quality IN (0, 1)").selectExpr("doc_id", "cast(text AS string) AS text", "cast(quality AS int) AS quality")
    rows = known.mapInArrow(count, "doc_id long, quality int, buckets array<int>, shares array<float>").toArrow().sort_by("doc_id").combine_chunks()
    lists = [rows[c].combine_chunks() for c in ("buckets", "shares")]
    flat = [x.flatten().to_numpy() for x in lists]
    return fit_quality(*flat, lists[0].value_lengths().to_numpy(), rows["quality"].to_numpy().astype(np.int64))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` for every row of ``documents(doc_id, text)``: 0 to 1, higher for good texts.

    Whole texts are scored, however long. Null, empty and blank texts get the
    share of good documents among the learned ones. Repeated rows each get
    their score; other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches, "text"):
            margin = _Features.of(batch.column("text")).means(model.weights, len(batch)) + model.intercept
            scores = pa.array(1 / (1 + np.exp(-np.clip(margin, -30, 30))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], names=["doc_id", "score"])

    source = documents.selectExpr("cast(doc_id AS bigint) AS doc_id", "cast(text AS string) AS text")
    return source.mapInArrow(score, "doc_id long, score double")


def held_out() -> Column:
    """Whether a document's label is kept from training, to measure the model."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def labelled_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts of about ``LEARNED_TEXTS`` documents with the labels that may be learned, or of all if there are fewer.

    A hash of the id decides, so the same documents are drawn each time, and
    the drawn labels are few enough to go to where the texts are. A document
    labelled both ways counts as bad.
    """
    usable = labels.where(~held_out() & F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = LEARNED_TEXTS / max(usable.count(), 1)
    drawn = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.lit(int(min(share, 1.0) * (1 << 30))))
    return documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document by a model trained on the labelled ones that aren't held out."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    model = train_quality(labelled_documents(documents, spark.read.parquet(f"{tables}/labels.parquet")))
    return score_quality(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )
