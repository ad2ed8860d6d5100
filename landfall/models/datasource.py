"""Predict a file's datasource from the words in its URL, display names and filenames."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    ElementwiseProduct,
    HashingTF,
    IndexToString,
    StringIndexer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are hashed into a fixed number of features, which bounds the size of an example.
N_FEATURES = 2**13

# The model has one weight per label and feature and is sent to every executor. Cap it at 512 MiB.
MAX_WEIGHTS = 2**26

# Files tend to be named after their datasource, so upweight words found in any datasource name.
_NAME_WORD_WEIGHT = 6


def build_examples(ledger: DataFrame) -> DataFrame:
    """Return one example per URL, with its hashed ``words`` and a nullable ``label``."""
    name_word = F.explode_outer(F.concat(_words("display_name"), _words("filename")))
    return (
        ledger.where(F.col("url") != "")
        .select("url", "datasource", name_word.alias("word"))
        .groupBy("url")
        .agg(
            F.min(F.nullif("datasource", F.lit(""))).alias("label"),
            F.array_union(F.collect_set("word"), _words("url")).alias("words"),
        )
    )


def fit(labelled: DataFrame, n_features: int = N_FEATURES) -> PipelineModel | None:
    """Fit a naive Bayes classifier on all examples in one pass, or return None if there are none.

    Raises ``ValueError`` if there are too many labels for ``n_features``. Reducing the feature
    count lowers accuracy, so that decision is left to the caller.
    """
    indexer = StringIndexer(
        inputCol="label", outputCol="label_no", stringOrderType="alphabetAsc"
    )
    indexer_model = indexer.fit(labelled)
    labels = indexer_model.labels
    if not labels:
        return None
    if len(labels) * n_features > MAX_WEIGHTS:
        max_features = MAX_WEIGHTS // len(labels)
        raise ValueError(
            f"{len(labels)} labels leave room for {max_features} features, not {n_features}"
        )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="present", numFeatures=n_features, binary=True
    )
    scaler = _build_name_word_scaler(labelled, hashing_tf)
    features = scaler.transform(hashing_tf.transform(indexer_model.transform(labelled)))
    classifier = NaiveBayes(labelCol="label_no", smoothing=0.01).fit(features)
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=labels
    )
    return PipelineModel([hashing_tf, scaler, classifier, label_converter])


def predict(model: PipelineModel | None, examples: DataFrame) -> DataFrame:
    """Return each example's ``url``, ``label``, ``predicted`` label and ``confidence``."""
    if model is None:
        null = F.lit(None)
        scored = examples.withColumns(
            {"predicted": null.cast("string"), "confidence": null.cast("double")}
        )
    else:
        confidence = F.array_max(vector_to_array(F.col("probability")))
        scored = model.transform(examples).withColumn("confidence", confidence)
    return scored.select("url", "label", "predicted", "confidence")


def _build_name_word_scaler(
    labelled: DataFrame, hashing_tf: HashingTF
) -> ElementwiseProduct:
    words = (
        labelled.select("label")
        .distinct()
        .select(F.explode(_words("label")).alias("word"))
    )
    name_word_mask = hashing_tf.transform(
        words.agg(F.collect_set("word").alias("words"))
    ).first()["present"]
    weights = Vectors.dense(1 + (_NAME_WORD_WEIGHT - 1) * name_word_mask.toArray())
    return ElementwiseProduct(
        scalingVec=weights, inputCol="present", outputCol="features"
    )


def _words(column: str) -> Column:
    """Tokenize the column and hash each word. Tokens with digits are treated as IDs and dropped."""
    text = F.lower(F.coalesce(column, F.lit("")))
    words = F.regexp_extract_all(text, F.lit(r"(?<![\p{L}\d])\p{L}++(?!\d)"), 0)
    return F.transform(words, lambda word: F.pmod(F.hash(word), F.lit(N_FEATURES)))
