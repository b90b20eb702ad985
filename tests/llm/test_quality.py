import os
import zlib

import numpy as np
import pyarrow as pa

from rivulet.llm import quality


def test_held_out_documents_are_ranked_right(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    scores = {r.doc_id: r for r in quality.quality_scores(spark, base).collect()}
    labels = spark.read.parquet(f"{base}/labels.parquet").collect()
    assert len(scores) == spark.read.parquet(f"{base}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in scores.items())
    assert all(r.predicted == (r.score >= 0.3) and 0 <= r.score <= 1 for r in scores.values())
    held = [(r.quality, scores[r.doc_id]) for r in labels if scores[r.doc_id].held_out]
    assert np.mean([q == s.predicted for q, s in held]) > 0.95
    good, bad = ([s.score for q, s in held if q == k] for k in (1, 0))
    assert np.mean([[g > b for b in bad] for g in good]) > 0.97


def test_ranking_separates_preferred_rows():
    draw = np.random.default_rng(2)
    features = draw.normal(size=(400, 3))
    good = features[:, 1] > -0.8
    ranking = quality.fit_ranking(features, good)
    assert np.mean((ranking.scores(features) >= quality.CUT) == good) > 0.97


def test_threshold_covers_all_labelled_rows(spark):
    draw = np.random.default_rng(4)
    texts = [" ".join(draw.choice(["word", "Other", "12", "a|b", "x!"], 12)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    labels = spark.createDataFrame([(i, int(t.count("!") < 3)) for i, t in enumerate(texts)], "doc_id long, quality int")
    ranking = quality.learn_ranking(docs, labels, rows=40)
    bad = np.mean([t.count("!") >= 3 for t in texts])
    want = np.quantile(ranking.strengths(quality.text_features(pa.array(texts))), bad, method="midpoint")
    assert abs(ranking.threshold - want) < 1e-9


def test_odd_texts_and_missing_labels(spark):
    features = quality.text_features(pa.array([None, "", " \n", "ABC abc", "a" * 100_000]))
    assert np.isfinite(features).all() and (features[0] == features[1]).all()
    docs = spark.createDataFrame([(1, "a", 1), (1, "a", 1), (None, None, None)], "doc_id long, text string, score int")
    none = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    got = quality.score_texts(docs, quality.learn_ranking(docs, none)).collect()
    assert len(got) == 3 and all(r.score >= quality.CUT - 1e-9 for r in got)
    assert quality.score_texts(docs.limit(0), quality.learn_ranking(docs, none)).collect() == []
