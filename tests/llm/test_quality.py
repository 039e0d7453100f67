import numpy as np
import pyarrow as pa
from training_texts import documents, invented_words

from tapline.llm import quality


def _texts(ids):
    """Invented prose; every fourth text has marks after its words, every ninth says each word several times."""
    def text(i):
        words = invented_words(i, 80)
        if i % 4 == 0:
            return " ".join(f"{w}$$$" for w in words)
        return " ".join(w for w in words[:20] for _ in range(5)) if i % 9 == 0 else " ".join(words)

    return {i: text(i) for i in ids}


def _good(i):
    return int(i % 4 != 0 and i % 9 != 0)


def test_quality_is_learned_and_holds_for_other_texts(spark):
    texts = _texts(range(900))
    labels = spark.createDataFrame([(i, _good(i)) for i in texts] + [(3, None), (5000, 1)], "doc_id long, quality int")
    learned = quality.labelled_documents(documents(spark, texts), labels)
    assert learned.where(quality.held_out()).isEmpty() and learned.count() > 600
    model = quality.train_quality(learned)
    more = _texts(range(1000, 1200)) | {1: None, 2: "", 3: " \n", 4: texts[4] * 400}
    rows = documents(spark, more)
    got = quality.score_quality(rows.unionByName(rows), model)
    assert got.columns == ["doc_id", "score"] and got.count() == 2 * len(more)
    scores = {r.doc_id: r.score for r in got.collect()}
    assert all((scores[i] >= quality.GOOD_FROM) == _good(i) for i in range(1000, 1200))
    assert 0.5 < scores[1] == scores[2] == scores[3] <= 1 and scores[4] < quality.GOOD_FROM


def test_a_text_has_the_mean_of_its_words_and_pairs():
    texts = ["ab cd ab", "", "é", "xyz"]
    buckets, shares, sizes = quality._Features.of(pa.array(texts)).counted(4)
    assert sizes[1] == 0 and [round(float(s), 5) for s in (shares[: sizes[0]].sum(), shares[-sizes[3] :].sum())] == [1, 1]
    weights = (buckets.max() - np.arange(1 << quality.BUCKET_BITS)) / 7.0
    owner = np.repeat(np.arange(4), sizes)
    expected = np.bincount(owner, weights[buckets] * shares, 4)
    assert np.allclose(quality._Features.of(pa.array(texts)).means(weights, 4), expected, rtol=1e-5)
    # "xyz" between two marks has itself, 4 pairs, 3 triples and 2 fours
    assert sizes[3] == 10


def test_without_labels_all_texts_get_the_same_score(spark):
    rows = documents(spark, {1: "a b", 2: None})
    model = quality.train_quality(rows.selectExpr("doc_id", "text", "cast(null AS int) AS quality"))
    assert len({r.score for r in quality.score_quality(rows, model).collect()}) == 1
    assert quality.score_quality(rows.limit(0), model).count() == 0
