"""News-text jobs: decode the message topic, build bag-of-words features, train and reuse
section classifiers, and score freshly fetched articles.

The fitted feature model and classifier are saved under the checkpoint folder, keyed by the
data folder and settings; later jobs load them instead of fitting again.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel, RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import metrics, text
from tessera.operators.ordering import WIDE_ROW_PARTS, dealt
from tessera.operators.splits import SPLIT_METHOD
from tessera.sources import articles as article_source
from tessera.sources import messages as message_source
from tessera.sources.tables import read_table
from tessera.workspace import latest_models, materialize, run_path, save_models, stable_path

CLASSIFIERS = {
    "logistic": (text.logistic_regression, LogisticRegressionModel,
                 (text.LR_MAX_ITER, text.LR_REG_PARAM)),
    "forest": (text.random_forest, RandomForestClassificationModel,
               (text.RF_TREES, text.RF_DEPTH, text.RF_BINS, text.RF_SEED)),
}


def labelled_messages(spark: SparkSession, data_dir: str):
    """Decoded messages of the whole topic (valid rows and quarantined ones)."""
    return message_source.decode_messages(read_table(spark, data_dir, "messages"))


def articles(spark: SparkSession, data_dir: str):
    return article_source.parse_article_pages(read_table(spark, data_dir, "article_pages"))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole topic decoded into section and text; undecodable messages are quarantined."""
    checked = labelled_messages(spark, data_dir)
    out = run_path(spark, "tables", "messages")
    checked.rejects.write.parquet(f"{out}/rejects")
    return materialize(checked.valid, f"{out}/decoded")


def parse_article_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched pages flattened to one article per id; incomplete articles are quarantined."""
    checked = articles(spark, data_dir)
    out = run_path(spark, "tables", "articles")
    checked.rejects.write.parquet(f"{out}/rejects")
    return materialize(checked.valid, f"{out}/articles")


def publish_article_messages(spark: SparkSession, data_dir: str, sink: str | None = None,
                             sink_format: str = "parquet",
                             options: dict[str, str] | None = None) -> DataFrame:
    """Publish one message per parsed article to a topic or message folder.

    Returns the written messages. Without ``sink``, a new folder under the checkpoint folder
    receives them.
    """
    outgoing = message_source.article_messages(articles(spark, data_dir).valid)
    out = run_path(spark, "topics", "articles")
    saved = materialize(outgoing, f"{out}/published")
    message_source.publish_messages(saved.select("key", "value"), sink or f"{out}/topic",
                                    sink_format, options)
    return saved


def tokenize_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased word tokens of each message text."""
    tokens = text.tokenize(labelled_messages(spark, data_dir).valid)
    return tokens.select(*text.DOC_KEY, "words")


def _filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.remove_stop_words(text.tokenize(labelled_messages(spark, data_dir).valid))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message tokens without English stop words."""
    return _filtered(spark, data_dir).select(*text.DOC_KEY, "filtered")


def term_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent terms found in at least ``min_df`` messages, with their index."""
    return text.term_vocabulary(_filtered(spark, data_dir))


def section_key_terms(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` terms that set each news section apart from all others."""
    return text.section_key_terms(text.tokenize(labelled_messages(spark, data_dir).valid), k)


def document_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of each vocabulary term in each message (sparse bag of words)."""
    filtered = _filtered(spark, data_dir)
    out = run_path(spark, "tables", "vocabulary")
    vocabulary = materialize(text.term_vocabulary(filtered), out)
    return text.document_term_counts(filtered, vocabulary)


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Section labels numbered by falling frequency, as class indices."""
    return text.category_index(labelled_messages(spark, data_dir).valid)


def text_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of the reproducible 80/20 split of the decoded messages."""
    split = text.text_split(labelled_messages(spark, data_dir).valid)
    return split.groupBy("split").agg(F.count(F.lit(1)).alias("n"))


def model_path(spark: SparkSession, data_dir: str, algo: str) -> str:
    """Folder of the saved feature model and classifier for a data folder and settings."""
    settings = CLASSIFIERS[algo][2]
    return stable_path(spark, "models", f"text_{algo}", data_dir, text.VOCAB_SIZE, text.MIN_DF,
                       text.SPLIT_SEED, SPLIT_METHOD, *settings)


def fit_models(spark: SparkSession, data_dir: str, algo: str) -> tuple[DataFrame, str]:
    """Fit to the train part of the messages as they are now; returns the split and the saved version."""
    split = materialize(text.text_split(labelled_messages(spark, data_dir).valid),
                        run_path(spark, "tables", "text_split"))
    train = split.where(F.col("split") == "train")
    features = text.fit_features(train)
    # Only the term counts are dealt, not the texts.
    counted = features.transform(train).select(*text.DOC_KEY, "features", "label")
    # A forest holds a bin for every term of a message, a logistic model only the terms that occur.
    limit = {"most": WIDE_ROW_PARTS} if algo == "forest" else {}
    classifier = CLASSIFIERS[algo][0]().fit(dealt(counted, *text.DOC_KEY, **limit))
    return split, save_models(spark, model_path(spark, data_dir, algo), features=features,
                              classifier=classifier)


def saved_version(spark: SparkSession, data_dir: str, algo: str) -> str:
    """The folder of the newest saved models; they are fitted first where there are none."""
    return (latest_models(spark, model_path(spark, data_dir, algo))
            or fit_models(spark, data_dir, algo)[1])


def load_models(version: str, algo: str) -> tuple[PipelineModel, object]:
    return (PipelineModel.load(f"{version}/features"),
            CLASSIFIERS[algo][1].load(f"{version}/classifier"))


def _holdout(spark: SparkSession, data_dir: str, algo: str) -> DataFrame:
    split, version = fit_models(spark, data_dir, algo)
    features, classifier = load_models(version, algo)
    sizes = split.groupBy().agg(
        F.sum((F.col("split") == "train").cast("long")).alias("n_train"),
        F.sum((F.col("split") == "test").cast("long")).alias("n_test")).first()
    test = split.where(F.col("split") == "test")
    scored = classifier.transform(features.transform(test))
    quality = metrics.f1_and_accuracy(scored)
    return quality.select(F.lit(sizes["n_train"]).cast("long").alias("n_train"),
                          F.lit(sizes["n_test"]).cast("long").alias("n_test"),
                          F.coalesce("f1", F.lit(0.0)).alias("f1"),
                          F.coalesce("accuracy", F.lit(0.0)).alias("accuracy"))


def text_classifier_holdout_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out weighted F1 and accuracy of the logistic-regression section classifier."""
    return _holdout(spark, data_dir, "logistic")


def text_classifier_holdout_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out weighted F1 and accuracy of the random-forest section classifier."""
    return _holdout(spark, data_dir, "forest")


def score_articles(spark: SparkSession, data_dir: str, algo: str) -> DataFrame:
    """Fetched articles scored by the saved models, with the true class index as ``label``."""
    features, classifier = load_models(saved_version(spark, data_dir, algo), algo)
    return classifier.transform(features.transform(articles(spark, data_dir).valid))


def evaluate_saved_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted F1 and accuracy of the saved logistic model on the fetched articles."""
    return metrics.f1_and_accuracy(score_articles(spark, data_dir, "logistic"))


def evaluate_saved_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted F1 and accuracy of the saved forest on the fetched articles."""
    return metrics.f1_and_accuracy(score_articles(spark, data_dir, "forest"))


def with_sections(spark: SparkSession, data_dir: str, texts: DataFrame) -> DataFrame:
    """Add the section that the saved logistic model predicts for each text, and its probability."""
    features, classifier = load_models(saved_version(spark, data_dir, "logistic"), "logistic")
    scored = classifier.transform(features.transform(texts))
    return text.predicted_sections(scored, text.section_names(features))


def classify_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fetched article with the section the saved classifier predicts and its probability."""
    return with_sections(spark, data_dir, articles(spark, data_dir).valid).select(
        "article_id", "category", "predicted",
        F.col("predicted_probability").alias("probability"))


def section_hits_on_saved_pages(spark: SparkSession, data_dir: str, pages: str,
                                one_page_per_file: bool = True) -> DataFrame:
    """Per section of the articles in saved JSON pages: articles, and those given the right section.

    ``pages`` is a folder of responses as the search API returns them. Articles without a section or
    headline are quarantined. The models are those saved for the messages of ``data_dir``.
    """
    checked = article_source.parse_article_pages(
        article_source.read_article_pages_json(spark, pages, one_page_per_file))
    out = run_path(spark, "reports", "section_hits")
    checked.rejects.write.parquet(f"{out}/rejects")
    hit = (F.col("category") == F.col("predicted")).cast("long")
    scored = with_sections(spark, data_dir, checked.valid)
    return materialize(scored.groupBy("category").agg(F.count(F.lit(1)).alias("n"),
                                                      F.sum(hit).alias("n_correct")), f"{out}/table")
