"""Learning a post's author language from its text.

A complement naive Bayes model (Spark MLlib) over hashed features: the
lower-cased whitespace words of the text and its character trigrams. Words
separate the invented vocabularies of Latin-script languages; trigrams
carry scripts and spelling. The complement form keeps the largest
language from absorbing posts whose words were rarely seen. Training is a distributed aggregation of
per-language feature counts, so the model's size depends on the number of
hashed features, not on the data. Prediction is a per-row map.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import tokens

# The author languages the model is trained to tell apart.
LANGUAGES = ["en", "es", "ja", "pt", "fr", "ar", "ko", "de", "tr", "it"]
NUM_FEATURES = 1 << 15


def with_features(posts: DataFrame) -> DataFrame:
    """Adds ``_terms``: lower-cased words plus character trigrams of ``text``."""
    low = F.lower(F.col("text"))
    return posts.withColumn("_words", F.filter(tokens(low), lambda w: w != "")).withColumn(
        "_chars", F.split(low, "")
    )


def labelled_posts(posts: DataFrame, min_tokens: int = 3) -> DataFrame:
    """Posts usable for training and evaluation: original (not reposts), enough words, known language."""
    return posts.filter(
        F.col("text").isNotNull()
        & ~F.col("text").startswith("RT @")
        & (F.size(tokens("text")) >= min_tokens)
        & F.col("lang").isin(LANGUAGES)
    )


def _pipeline() -> Pipeline:
    trigrams = NGram(n=3, inputCol="_chars", outputCol="_trigrams")
    words_tf = HashingTF(numFeatures=NUM_FEATURES, inputCol="_words", outputCol="_wf")
    grams_tf = HashingTF(numFeatures=NUM_FEATURES, inputCol="_trigrams", outputCol="_gf")
    features = VectorAssembler(inputCols=["_wf", "_gf"], outputCol="_features")
    label = StringIndexer(inputCol="lang", outputCol="_label", stringOrderType="alphabetAsc")
    nb = NaiveBayes(featuresCol="_features", labelCol="_label", predictionCol="_pred", modelType="complement", smoothing=0.3)
    return Pipeline(stages=[trigrams, words_tf, grams_tf, features, label, nb])


def train(labelled: DataFrame) -> PipelineModel:
    """Fit the model on labelled posts (one row per distinct feed position)."""
    return _pipeline().fit(with_features(labelled))


def predict(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """Adds ``predicted_lang`` to every post with text."""
    indexer = model.stages[4]
    feats = with_features(posts.filter(F.col("text").isNotNull()))
    # Labels are not needed to predict; run the feature and model stages only.
    out = feats
    for i, stage in enumerate(model.stages):
        if i == 4:
            continue
        out = stage.transform(out)
    back = IndexToString(inputCol="_pred", outputCol="predicted_lang", labels=indexer.labels)
    return back.transform(out).drop("_words", "_chars", "_trigrams", "_wf", "_gf", "_features", "_pred", "rawPrediction", "probability")


def accuracy(predicted: DataFrame) -> DataFrame:
    """Share of rows whose ``predicted_lang`` equals ``lang`` (one-row frame)."""
    return predicted.agg(
        F.avg((F.col("predicted_lang") == F.col("lang")).cast("double")).alias("accuracy"),
        F.count(F.lit(1)).alias("n_rows"),
    )
