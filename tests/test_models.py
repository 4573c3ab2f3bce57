"""Learned jobs: laws of the metrics, reloads, stream-equals-batch and a naive CNN loop."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tessera.operators import images, metrics, recommend, text
from tessera.plans import image_jobs, rating_jobs, text_jobs
from tessera.sources import messages as message_source
from tessera.streaming import messages as streams


def test_text_holdout_laws(spark, sf001):
    result = text_jobs.text_classifier_holdout_logistic(spark, sf001).first()
    decoded = text_jobs.labelled_messages(spark, sf001).valid
    assert result.n_train + result.n_test == decoded.count()
    split = text.text_split(decoded)
    features, _ = text_jobs.load_models(text_jobs.saved_version(spark, sf001, "logistic"), "logistic")
    test = split.where("split = 'test'")
    top_share = test.groupBy("category").count().agg(F.max("count")).first()[0] / result.n_test
    assert 0 <= result.f1 <= 1 and result.accuracy > top_share
    train_terms = {r.term for r in text.term_statistics(
        text.remove_stop_words(text.tokenize(split.where("split = 'train'")))).collect()}
    assert set(features.stages[2].vocabulary) <= train_terms


def test_forest_is_reproducible(spark, sf001):
    first = text_jobs.text_classifier_holdout_forest(spark, sf001).first()
    assert first == text_jobs.text_classifier_holdout_forest(spark, sf001).first()
    split = text.text_split(text_jobs.labelled_messages(spark, sf001).valid)
    test = split.where("split = 'test'")
    top_share = test.groupBy("category").count().agg(F.max("count")).first()[0] / first.n_test
    assert 0 <= first.f1 <= 1 and top_share - 0.02 <= first.accuracy <= 1


def test_reloaded_classifier_scores_the_same(spark, sf001, tmp_path):
    features, classifier = text_jobs.load_models(text_jobs.saved_version(spark, sf001, "logistic"),
                                                 "logistic")
    articles = text_jobs.articles(spark, sf001).valid
    before = classifier.transform(features.transform(articles)).select("article_id", "prediction")
    path = str(tmp_path / "features")
    features.write().save(path)
    after = classifier.transform(PipelineModel.load(path).transform(articles)).select(
        "article_id", "prediction")
    assert sorted(before.collect()) == sorted(after.collect())
    named = text_jobs.classify_articles(spark, sf001)
    known = set(text.section_names(features))
    rows = named.collect()
    assert all(r.predicted in known and 0 < r.probability <= 1 for r in rows)
    share = sum(r.predicted == r.category for r in rows) / len(rows)
    assert math.isclose(share, text_jobs.evaluate_saved_classifier(spark, sf001).first().accuracy)


def test_streams_equal_batch(spark, sf001):
    decoded = {tuple(r) for r in text_jobs.labelled_messages(spark, sf001).valid.collect()}
    drained = streams.drain_message_stream(spark, sf001).collect()
    assert len(drained) == len(decoded) and {tuple(r) for r in drained} == decoded
    again = streams.drain_message_stream(spark, sf001).collect()
    assert len(again) == len(drained)
    batch_counts = {(r.category, r["count"]) for r in
                    text_jobs.labelled_messages(spark, sf001).valid.groupBy("category").count().collect()}
    assert {(r.category, r.n) for r in streams.message_section_counts(spark, sf001).collect()} \
        == batch_counts
    streamed = streams.classify_article_stream(spark, sf001)
    features, classifier = text_jobs.load_models(text_jobs.saved_version(spark, sf001, "logistic"),
                                                 "logistic")
    batch = text.predicted_sections(
        classifier.transform(features.transform(text_jobs.labelled_messages(spark, sf001).valid)),
        text.section_names(features)).select(*text.DOC_KEY, "category", "predicted")
    assert sorted(streamed.collect()) == sorted(batch.collect())
    quality = streams.stream_classifier_quality(spark, sf001).first()
    expected = metrics.f1_and_accuracy(batch, "category", "predicted").first()
    assert quality.n == expected.n and math.isclose(quality.f1, expected.f1)
    assert math.isclose(quality.accuracy, expected.accuracy)


def test_als_beats_the_mean(spark, sf001):
    result = rating_jobs.als_holdout_mse(spark, sf001).first()
    assert result.n_scored + result.n_dropped == result.n_test
    split, _ = rating_jobs.holdout_model(spark, sf001)
    mean = split.where("split = 'train'").agg(F.avg("rating")).first()[0]
    preds = rating_jobs.predict_ratings(spark, sf001)
    baseline = preds.agg(F.avg(F.pow(F.col("rating") - mean, 2))).first()[0]
    assert math.isfinite(result.mse) and result.mse < baseline
    assert math.isclose(metrics.mean_squared_error(preds).first().mse, result.mse)


def test_recommendations_skip_rated_items(spark, sf001):
    recs = rating_jobs.recommend_items_per_user(spark, sf001)
    rated = rating_jobs.inputs.ratings(spark, sf001).valid.select("user_id", "item_id")
    assert recs.join(rated, ["user_id", "item_id"]).count() == 0
    assert recs.groupBy("user_id").count().agg(F.max("count")).first()[0] <= 10


def test_tuning_picks_the_lowest_error(spark, sf001):
    rows = rating_jobs.tune_recommender(spark, sf001, (10, 30), (0.01, 0.1)).collect()
    holdout = rating_jobs.als_holdout_mse(spark, sf001).first()
    assert len(rows) == 4 and {r.n_scored for r in rows} == {holdout.n_scored}
    assert [r.mse for r in rows if r.best] == [min(r.mse for r in rows)]
    same = next(r for r in rows if (r["rank"], r.regularisation) == (30, 0.01))
    assert math.isclose(same.mse, holdout.mse, rel_tol=1e-6)


def test_recommendations_equal_full_scoring(spark):
    rng = np.random.default_rng(2)  # made-up factors in 64ths: sums are exact and scores tie

    def factors(n, scale):
        return (rng.integers(-60, 60, (n, 6)) * rng.choice(scale, (n, 1)) / 64).astype(np.float32)

    users, items = factors(150, [1, 2]), factors(400, [0, 1, 1, 3])
    ratings = [(int(u), int(i)) for u, i in zip(rng.integers(0, 150, 2000), rng.integers(0, 400, 2000))]
    ratings += [(3, i) for i in range(395)]  # few items are left for this user

    def table(rows):
        return spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "id INT, features ARRAY<FLOAT>")

    found = recommend.recommend_unrated_items(
        table(users), table(items), spark.createDataFrame(ratings, "user_id INT, item_id INT"), 10, 40, 30)
    scores, known = users @ items.T, set(ratings)
    expected = {(u, rank + 1, i, float(-s)) for u in range(150) for rank, (s, i) in enumerate(
        sorted((-scores[u, i], i) for i in range(400) if (u, i) not in known)[:10])}
    rows = [tuple(r) for r in found.collect()]
    assert set(rows) == expected and len(rows) == len(expected)


def _naive_cnn(image, w):
    def conv(x, weight, bias):
        c, h, wd = x.shape
        padded = np.pad(x, ((0, 0), (2, 2), (2, 2)))
        out = np.zeros((weight.shape[0], h, wd), dtype=np.float64)
        for o in range(weight.shape[0]):
            for i in range(h):
                for j in range(wd):
                    out[o, i, j] = np.sum(padded[:, i:i + 5, j:j + 5] * weight[o]) + bias[o]
        out = np.maximum(out, 0)
        return out.reshape(out.shape[0], h // 2, 2, wd // 2, 2).max(axis=(2, 4))

    x = conv(image[None], w["conv1.weight"], w["conv1.bias"])
    x = conv(x, w["conv2.weight"], w["conv2.bias"]).reshape(-1)
    x = np.maximum(w["fc1.weight"] @ x + w["fc1.bias"], 0)
    x = np.maximum(w["fc2.weight"] @ x + w["fc2.bias"], 0)
    return w["fc3.weight"] @ x + w["fc3.bias"]


def test_cnn_equals_naive_loop(spark):
    rng = np.random.default_rng(1)
    # Made-up weights and images for the test.
    weights = {k: rng.standard_normal(s).astype(np.float32) * 0.05
               for k, s in images.CNN_SHAPES.items()}
    pixels = rng.integers(0, 256, size=(3, 784)).astype(np.float32)
    df = spark.createDataFrame([(i, False, [float(v) for v in p]) for i, p in enumerate(pixels)],
                               "image_id BIGINT, labeled BOOLEAN, pixels ARRAY<FLOAT>")
    got = {r.image_id: r for r in images.score_images_cnn(df, weights).collect()}
    for i, p in enumerate(pixels):
        expected = _naive_cnn(p.reshape(28, 28), weights)
        assert np.allclose(got[i].scores, expected, rtol=1e-3, atol=1e-2)
        assert got[i].label == int(np.argmax(got[i].scores))


def test_argmax_ties_and_grid(spark):
    df = spark.createDataFrame([(1, [0.0] * 10), (2, [1.0, 3.0, 3.0] + [0.0] * 7)],
                               "image_id BIGINT, scores ARRAY<FLOAT>")
    assert {r.image_id: r.label for r in images.argmax_labels(df).collect()} == {1: 0, 2: 1}
    flat = spark.createDataFrame([(1, True, [float(i) for i in range(784)])],
                                 "image_id BIGINT, labeled BOOLEAN, pixels ARRAY<FLOAT>")
    grid = images.reshape_images(flat).first().grid
    assert len(grid) == 28 and grid[3][5] == 3 * 28 + 5


def test_image_jobs(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    holdout = image_jobs.image_classifier_holdout(spark, folder).first()
    assert holdout.n_train >= 1000 and holdout.accuracy >= 0.6
    history = [r.loss for r in image_jobs.train_image_classifier(spark, folder)
               .orderBy("iteration").collect()]
    assert all(math.isfinite(v) and v > 0 for v in history) and history[-1] < history[0]
    predictions = image_jobs.classify_test_images(spark, folder)
    valid_test = image_jobs.valid_images(spark, folder).where("NOT labeled")
    assert predictions.count() == valid_test.count()
    assert predictions.select("image_id").distinct().count() == predictions.count()


def test_published_messages_round_trip(spark, sf001):
    published = text_jobs.publish_article_messages(spark, sf001)
    articles = text_jobs.articles(spark, sf001).valid
    decoded = message_source.decode_messages(
        published.select("key", "value", F.lit("t").alias("topic"),
                         F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset")))
    assert decoded.rejects.count() == 0
    assert sorted((r.category, r.text) for r in decoded.valid.collect()) == sorted(
        (r.category, r.text) for r in articles.collect())


def test_split_shares(spark, sf001):
    counts = {r.split: r.n for r in text_jobs.text_split_counts(spark, sf001).collect()}
    n = sum(counts.values())
    assert abs(counts["train"] / n - 0.8) <= 3 * math.sqrt(0.16 / n)
    split = rating_jobs.ratings_split(spark, sf001)
    total = split.count()
    share = split.where("split = 'train'").count() / total
    assert abs(share - 0.6) <= 3 * math.sqrt(0.24 / total)


def test_als_factors_fit_the_ratings(spark, sf001):
    factors = rating_jobs.train_als_factors(spark, sf001)
    rows = factors.collect()
    assert all(len(r.factors) == 30 and all(math.isfinite(v) for v in r.factors) for r in rows)
    users = factors.where("kind = 'user'").select(F.col("id").alias("user_id"),
                                                  F.col("factors").alias("u"))
    items = factors.where("kind = 'item'").select(F.col("id").alias("item_id"),
                                                  F.col("factors").alias("i"))
    ratings = rating_jobs.inputs.ratings(spark, sf001).valid
    mean = ratings.agg(F.avg("rating")).first()[0]
    dot = F.aggregate(F.zip_with("u", "i", lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
    scored = ratings.join(users, "user_id").join(items, "item_id").select(
        "rating", dot.alias("prediction"))
    fitted = scored.agg(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).first()[0]
    baseline = ratings.agg(F.avg(F.pow(F.col("rating") - mean, 2))).first()[0]
    assert fitted < baseline


def test_top_k_per_row_orders_ties_by_column():
    from tessera.operators.recommend import top_k_per_row
    rng = np.random.default_rng(0)
    scores = rng.integers(0, 4, size=(50, 30)).astype(np.float32)
    scores[3] = -np.inf
    scores[4, 5:] = -np.inf
    rows, cols = top_k_per_row(scores, 10)
    for row in range(50):
        finite = [(-scores[row, j], j) for j in range(30) if np.isfinite(scores[row, j])]
        assert sorted(finite)[:10] == [(-scores[row, j], j) for j in cols[rows == row]]


def test_drain_resumes_with_new_messages(spark, sf001, tmp_path):
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    raw = pq.read_table(os.path.join(sf001, "messages.parquet"))
    odd_offset = pc.equal(pc.bit_wise_and(raw["offset"], 1), 1)
    topic = tmp_path / "topic"
    topic.mkdir()
    assert streams.drain_message_stream(spark, sf001, topic_dir=str(topic)).count() == 0
    pq.write_table(raw.filter(pc.invert(odd_offset)), str(topic / "part-1.parquet"))
    first = streams.drain_message_stream(spark, sf001, topic_dir=str(topic)).count()
    pq.write_table(raw.filter(odd_offset), str(topic / "part-2.parquet"))
    after = streams.drain_message_stream(spark, sf001, topic_dir=str(topic))
    expected = {tuple(r) for r in text_jobs.labelled_messages(spark, sf001).valid.collect()}
    rows = [tuple(r) for r in after.collect()]
    assert first < len(rows) and len(rows) == len(set(rows)) and set(rows) == expected
