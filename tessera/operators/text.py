"""Bag-of-words text features, section labels and text classifiers (Spark ML).

The feature model is one pipeline: tokenise (lower-case, split at every character that is not
an ASCII letter, digit or underscore), drop English stop words, count the vocabulary terms,
and index the section labels. It is fitted on training rows only, so no test-only term or
label leaks into it. Sections never seen in training share one extra class index.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import CountVectorizerModel, RegexTokenizer, \
    SQLTransformer, StopWordsRemover, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.arrays import argmax
from tessera.operators.ordering import top_k
from tessera.operators.splits import seeded_split

DOC_KEY = ["topic", "partition", "offset"]

# Vocabulary: at most this many terms, each in at least this many messages.
VOCAB_SIZE = 10000
MIN_DF = 5
# Logistic regression: iterations and L2 penalty (no L1 part).
LR_MAX_ITER = 100
LR_REG_PARAM = 0.2
# Random forest: trees, depth, bins and seed.
RF_TREES = 100
RF_DEPTH = 4
RF_BINS = 32
RF_SEED = 7
# Train/test split of the labelled messages.
SPLIT_WEIGHTS = (0.8, 0.2)
SPLIT_SEED = 100


def english_stop_words() -> list[str]:
    """Spark's standard English stop-word list."""
    return StopWordsRemover.loadDefaultStopWords("english")


def tokenizer() -> PipelineModel:
    """Lower-cased word tokens ``words`` of ``text``.

    The dotted capital I is replaced first: its full lower case has an accent, which would split words.
    """
    dotted = SQLTransformer(statement="SELECT *, replace(text, '\u0130', 'i') AS plain_text FROM __THIS__")
    words = RegexTokenizer(inputCol="plain_text", outputCol="words", pattern="\\W", gaps=True,
                           minTokenLength=1, toLowercase=True)
    return PipelineModel(stages=[dotted, words])


def stop_word_remover(stop_words: list[str] | None = None) -> StopWordsRemover:
    return StopWordsRemover(inputCol="words", outputCol="filtered",
                            stopWords=stop_words or english_stop_words(),
                            caseSensitive=False, locale="en_US")


def fit_features(train: DataFrame) -> PipelineModel:
    """Tokens, stop words, term counts and class index, fitted to ``category, text`` rows.

    The vocabulary is that of :func:`term_vocabulary`, where terms with equal counts have a fixed
    order, so the same rows always get the same features.
    """
    words = remove_stop_words(tokenize(train))
    terms = [r.term for r in term_vocabulary(words).orderBy("index").collect()]
    counter = CountVectorizerModel.from_vocabulary(terms, inputCol="filtered",
                                                   outputCol="features")
    indexer = StringIndexer(inputCol="category", outputCol="label", handleInvalid="keep",
                            stringOrderType="frequencyDesc").fit(train)
    return PipelineModel(stages=[tokenizer(), stop_word_remover(), counter, indexer])


def tokenize(texts: DataFrame) -> DataFrame:
    return tokenizer().transform(texts)


def remove_stop_words(tokens: DataFrame, stop_words: list[str] | None = None) -> DataFrame:
    return stop_word_remover(stop_words).transform(tokens)


def term_statistics(filtered: DataFrame, key: list[str] = DOC_KEY) -> DataFrame:
    """``term, doc_freq, total_count`` over all documents."""
    per_doc = filtered.select(*key, F.explode("filtered").alias("term")) \
        .groupBy(*key, "term").agg(F.count(F.lit(1)).alias("n"))
    return per_doc.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"),
                                       F.sum("n").alias("total_count"))


def term_vocabulary(filtered: DataFrame, vocab_size: int = VOCAB_SIZE, min_df: int = MIN_DF,
                    key: list[str] = DOC_KEY) -> DataFrame:
    """The ``vocab_size`` most frequent terms found in at least ``min_df`` documents.

    ``index`` is 0-based in descending total count; equal counts go by ascending term.
    """
    stats = term_statistics(filtered, key).where(F.col("doc_freq") >= min_df)
    best = top_k(stats, vocab_size, [F.desc("total_count"), F.col("term")], "rank")
    return best.select("term", "doc_freq", "total_count", (F.col("rank") - 1).alias("index"))


def section_key_terms(tokens: DataFrame, k: int = 20, min_df: int = MIN_DF,
                      key: list[str] = DOC_KEY) -> DataFrame:
    """``category, rank, term, n_in, n_out, lead``: the terms that set each section apart.

    ``tokens`` has ``category, words``. A term's lead is the share of a section's documents that hold
    it minus the share of all others. Terms found in fewer than ``min_df`` documents are left out.
    """
    sizes = tokens.groupBy("category").agg(F.count(F.lit(1)).alias("size"))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    held = tokens.select("category", F.explode(F.array_distinct("words")).alias("term")).groupBy(
        "term", "category").agg(F.count(F.lit(1)).alias("n_in"))
    everywhere = Window.partitionBy("term")  # a row per section
    counted = held.withColumn("df", F.sum("n_in").over(everywhere)).where(F.col("df") >= min_df)
    others = F.lit(total) - F.col("size")
    outside = F.when(others > 0, F.col("n_out") / others).otherwise(F.lit(0.0))
    led = (counted.join(sizes, "category").withColumn("n_out", F.col("df") - F.col("n_in"))
           .withColumn("lead", F.col("n_in") / F.col("size") - outside).where("lead > 0"))
    order = Window.partitionBy("category").orderBy(F.desc("lead"), "term")
    return (led.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
            .select("category", "rank", "term", "n_in", "n_out", "lead"))


def document_term_counts(filtered: DataFrame, vocabulary: DataFrame,
                         key: list[str] = DOC_KEY) -> DataFrame:
    """``key..., term, n`` for every vocabulary term present in a document."""
    terms = F.broadcast(vocabulary.select("term"))  # at most vocab_size rows
    per_doc = filtered.select(*key, F.explode("filtered").alias("term")) \
        .join(terms, "term", "left_semi")
    return per_doc.groupBy(*key, "term").agg(F.count(F.lit(1)).cast("int").alias("n"))


def category_index(labelled: DataFrame) -> DataFrame:
    """``category, n, label``: labels numbered by falling frequency, ties by category.

    Runs on the per-category counts, one row per distinct label.
    """
    counts = labelled.groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    order = Window.orderBy(F.desc("n"), F.col("category"))
    return counts.withColumn("label", (F.row_number().over(order) - 1).cast("double"))


def text_split(labelled: DataFrame, seed: int = SPLIT_SEED, key: list[str] = DOC_KEY) -> DataFrame:
    return seeded_split(labelled, SPLIT_WEIGHTS, ["train", "test"], seed, key)


def logistic_regression() -> LogisticRegression:
    return LogisticRegression(maxIter=LR_MAX_ITER, regParam=LR_REG_PARAM, elasticNetParam=0.0,
                              family="multinomial")


def random_forest() -> RandomForestClassifier:
    return RandomForestClassifier(numTrees=RF_TREES, maxDepth=RF_DEPTH, maxBins=RF_BINS,
                                  seed=RF_SEED)


def section_names(features: PipelineModel) -> list[str]:
    """Section labels in class-index order (the fitted indexer's metadata)."""
    return list(features.stages[-1].labelsArray[0])


def predicted_sections(scored: DataFrame, names: list[str]) -> DataFrame:
    """Add ``predicted`` (a section seen in training) and its ``probability``.

    The extra class of unseen sections is never predicted: the best of the known classes is.
    """
    known = F.slice(vector_to_array("probability"), 1, len(names))
    best = argmax(F.col("_known"))
    lookup = F.array(*[F.lit(n) for n in names])
    return scored.withColumn("_known", known).select(
        "*", F.element_at(lookup, best + 1).alias("predicted"),
        F.array_max("_known").alias("predicted_probability")).drop("_known")
