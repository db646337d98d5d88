"""Predict an event's type from its notes, to fill in missing types and detect mislabelled events.

The model is complement naive Bayes over hashed tokens, which suits a few highly imbalanced classes.
Training is count-based and deterministic, and the model stores `N_FEATURES` weights per class
regardless of the number of rows.
"""

from typing import Self

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.measures import total
from daybook.functions.text import tokenize_lowercase
from daybook.models.saved import SavedModel

N_FEATURES = 1 << 15


class EventTypeModel(SavedModel):
    """Predicts one of the event types seen in training, or null if there was no training data."""

    @classmethod
    def fit(cls, events: DataFrame) -> Self:
        """Train on the `events` that have both notes and a type."""
        labelled = events.select("notes", "event_type").dropna()
        if labelled.isEmpty():
            return cls(None)
        stages = [
            StringIndexer(
                inputCol="event_type", outputCol="label", stringOrderType="alphabetAsc"
            ),
            # Use binary term frequencies so that repeated words do not overweight long notes.
            HashingTF(
                inputCol="words",
                outputCol="features",
                numFeatures=N_FEATURES,
                binary=True,
            ),
            NaiveBayes(modelType="complement", smoothing=0.1),
        ]
        return cls(Pipeline(stages=stages).fit(_with_words(labelled)))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `predicted_type` column based on `notes`, which must be non-null."""
        if not self.pipeline:
            return df.withColumn("predicted_type", F.lit(None).cast("string"))
        indexer, hashing_tf, classifier = self.pipeline.stages
        scored = classifier.transform(hashing_tf.transform(_with_words(df)))
        predicted = F.get(F.lit(indexer.labels), F.col("prediction").cast("int"))
        return scored.select(*df.columns, predicted.alias("predicted_type"))


def _with_words(df: DataFrame) -> DataFrame:
    return df.withColumn("words", tokenize_lowercase(F.col("notes")))


def predict_event_types(model: EventTypeModel, events: DataFrame) -> DataFrame:
    """Return each distinct note with its row count and predicted type."""
    with_notes = events.filter(F.col("notes").isNotNull())
    return model.predict(with_notes.groupBy("notes").agg(F.count("*").alias("n_rows")))


def accuracy(model: EventTypeModel, events: DataFrame) -> DataFrame:
    """Return one row with the count of `events` with notes and a type, and the accuracy on them."""
    labelled = events.select("notes", "event_type").dropna()
    is_correct = (F.col("predicted_type") == F.col("event_type")).cast("int")
    return model.predict(labelled).agg(
        F.count("*").alias("n_rows"),
        F.try_divide(total(is_correct), F.count("*")).alias("accuracy"),
    )
