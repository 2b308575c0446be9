"""Train, apply and evaluate a binary classifier. The label is the boolean column ``outcome``."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

logger = logging.getLogger(__name__)


def train(
    examples: DataFrame,
    features: Sequence[str],
    prior_strength: float = 3.0,
    num_features: int = 2**12,
    max_iter: int = 100,
) -> PipelineModel:
    """Fit a logistic regression. String and boolean features are categorical, and null values are ignored.

    Laplace smoothing adds one example per class with all features null, so a model can be fitted even when a class
    is missing from the training data.

    Args:
        prior_strength: The precision of a Gaussian prior on each weight (L2 regularization). It prevents overfitting
            to rare categories, and its effect shrinks as the training set grows.
        num_features: The size of the hashed feature vector, regardless of the cardinality of the string features.
        max_iter: The iteration limit. If it is reached, a warning is logged and the model is still returned.
    """
    laplace_prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label"
    )
    labelled = examples.selectExpr(*features, "double(outcome) AS label")
    labelled = labelled.unionByName(laplace_prior, allowMissingColumns=True)
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=num_features
    )
    reg_param = prior_strength / labelled.count()
    regression = LogisticRegression(
        regParam=reg_param,
        standardization=False,
        maxIter=max_iter,
        tol=1e-5,
        family="binomial",
    )
    model = Pipeline(stages=[hasher, regression]).fit(labelled)
    if model.stages[-1].summary.totalIterations >= max_iter:
        logger.warning("the regression hasn't converged after %d steps", max_iter)
    return model


def build_rule_based_model(score_expr: str) -> PipelineModel:
    """Build a model that scores with a SQL expression over the features, as a fallback when training isn't possible."""
    return PipelineModel(
        [SQLTransformer(statement=f"SELECT *, {score_expr} AS score FROM __THIS__")]
    )


def has_both_classes(examples: DataFrame) -> bool:
    """Return whether there are both positive and negative examples."""
    return examples.select("outcome").distinct().count() == 2


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add ``score``, the predicted probability of the positive class."""
    scored = model.transform(examples)
    if "probability" in scored.columns:
        scored = scored.withColumn("score", vector_to_array("probability")[1])
    return scored.select(*examples.columns, "score")


def area_under_roc(scored: DataFrame) -> float | None:
    """Return the area under the ROC curve, or ``None`` if either class is missing."""
    if not has_both_classes(scored):
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    return evaluator.evaluate(scored.selectExpr("score", "double(outcome) AS label"))
