"""Estimate the probability that an event is fatal, to score events with a missing fatality count.

All four features are categorical, so events are first aggregated into counts per combination.
Logistic regression then iterates over those weighted combinations rather than individual events.
"""

from typing import Self

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.measures import total
from daybook.models.saved import SavedModel
from daybook.schema import DOUBLE, LONG, build_schema
from daybook.session import materialize, scratch, small_frame, new_work_path

INPUTS = ("event_type", "sub_event_type", "admin1", "geo_precision")
N_FEATURES = 1 << 14

# Regularization strength, in rows, of the prior that shrinks each coefficient towards zero.
PRIOR_ROWS = 4.0

QUALITY_SCHEMA = build_schema(
    n_rows=LONG, fatal_share=DOUBLE, mean_probability=DOUBLE, auc=DOUBLE
)


class FatalityRiskModel(SavedModel):
    """Predicts a probability for any combination of `INPUTS`. Unseen values have no effect."""

    @classmethod
    def fit(cls, events: DataFrame) -> Self:
        """Train on the `events` with a known fatality count."""
        with scratch(events.sparkSession):
            outcomes = materialize(_count_outcomes(events))
            n_rows = outcomes.agg(total("weight")).first()[0]
            if not n_rows:
                return cls(None)
            stages = [
                HashingTF(
                    inputCol="categories", outputCol="features", numFeatures=N_FEATURES
                ),
                LogisticRegression(
                    weightCol="weight",
                    probabilityCol="probabilities",
                    regParam=PRIOR_ROWS / n_rows,
                    standardization=False,
                    maxIter=50,
                    tol=1e-4,
                ),
            ]
            # Save and reload to drop the training summary. It references the session, which
            # cannot be serialized to tasks once it has observed a write.
            path = new_work_path(events.sparkSession, "model")
            Pipeline(stages=stages).fit(_with_category_tokens(outcomes)).save(path)
            return cls(PipelineModel.load(path))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the fatality `probability`, which is 0.5 if there was no training data."""
        if not self.pipeline:
            return df.withColumn("probability", F.lit(0.5))
        scored = self.pipeline.transform(_with_category_tokens(df))
        probability = F.coalesce(F.get(vector_to_array("probabilities"), 1), F.lit(0.0))
        return scored.select(*df.columns, probability.alias("probability"))


def _with_category_tokens(df: DataFrame) -> DataFrame:
    """Encode each feature as a token with its column name, keeping null distinct from strings."""
    tokens = [
        F.to_json(F.struct(name), {"ignoreNullFields": "false"}) for name in INPUTS
    ]
    return df.withColumn("categories", F.array(*tokens))


def _count_outcomes(events: DataFrame) -> DataFrame:
    label = (F.col("fatalities") > 0).cast("double").alias("label")
    labelled = events.filter(F.col("fatalities").isNotNull())
    return labelled.groupBy(*INPUTS, label).agg(F.count("*").alias("weight"))


def predict_fatality_risk(model: FatalityRiskModel, events: DataFrame) -> DataFrame:
    """Return each combination of `INPUTS` in `events` with its row count and probability."""
    return model.predict(events.groupBy(*INPUTS).agg(F.count("*").alias("n_rows")))


def quality(model: FatalityRiskModel, events: DataFrame) -> DataFrame:
    """Return one row of calibration and ROC AUC metrics for `events` with known fatality counts."""
    with scratch(events.sparkSession):
        scored = materialize(model.predict(_count_outcomes(events)))
        weight = F.col("weight")
        weighted_means = [
            F.try_divide(F.sum(weight * F.col(name)), F.sum(weight))
            for name in ("label", "probability")
        ]
        n_rows, fatal_share, mean_probability = scored.agg(
            total(weight), *weighted_means
        ).first()
        auc = None
        if n_rows and 0 < fatal_share < 1:
            evaluator = BinaryClassificationEvaluator(
                rawPredictionCol="probability", weightCol="weight"
            )
            auc = evaluator.evaluate(scored)
    return small_frame(
        events.sparkSession,
        [(n_rows, fatal_share, mean_probability, auc)],
        QUALITY_SCHEMA,
    )
