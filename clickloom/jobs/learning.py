"""Jobs that train a model, save it, and apply it to unseen data."""

from __future__ import annotations

import logging
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.time import DAY, timestamp
from clickloom.jobs.options import DEFAULTS, Options
from clickloom.learning import (
    classifier,
    gap_mixture,
    next_action,
    propensity,
    segments,
)
from clickloom.operators.relational import filter_not_null
from clickloom.sources import Exports
from clickloom.storage import Warehouse, materialize

MODEL_METRICS = "model_metrics"
RETURN_HORIZON = 28 * DAY

logger = logging.getLogger(__name__)


def conversion_propensity(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Train a conversion classifier on sessions before the cutoff, and score later ones as of their first pageview."""
    exports = Exports(spark, input_dir)
    cutoff = timestamp(options.trained_before)
    examples = propensity.build_session_examples(
        exports.events(), exports.pageviews(), options.funnel, options.rules
    )
    examples = materialize(examples, "examples")
    model = classifier.train(
        examples.where(F.col("session_end_time") < cutoff), propensity.SESSION_FEATURES
    )
    test_examples = examples.where(F.col("session_start_time") >= cutoff)
    scores = _store_classifier(
        options.warehouse(spark), "conversion_propensity", model, test_examples
    )
    return scores.selectExpr("session_id", "outcome AS converted", "score")


def return_propensity(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Predict which users will be active in the four weeks after the cutoff, based on earlier retention."""
    cutoff = options.returns_from
    activity = materialize(
        propensity.aggregate_daily_activity(
            Exports(spark, input_dir).events(), options.funnel
        ),
        "activity",
    )
    horizon = propensity.compute_training_horizon(activity, cutoff, RETURN_HORIZON)
    train_examples = materialize(
        propensity.build_user_examples(activity, cutoff - horizon, horizon), "examples"
    )
    if classifier.has_both_classes(train_examples):
        logger.info("learning from returns within %d days", horizon.days)
        model = classifier.train(train_examples, propensity.USER_FEATURES)
    else:
        logger.warning(
            "the history doesn't show both outcomes, so users are scored by recency"
        )
        model = classifier.build_rule_based_model(propensity.RECENCY_RULE)
    test_examples = propensity.build_user_examples(activity, cutoff, RETURN_HORIZON)
    scores = _store_classifier(
        options.warehouse(spark), "return_propensity", model, test_examples
    )
    return scores.selectExpr("user_id", "outcome AS returned", "score")


def user_segments(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Cluster users into four segments by action distribution, and write each segment's mean profile."""
    segmentation = segments.segment_users(
        segments.build_action_profiles(Exports(spark, input_dir).events())
    )
    options.warehouse(spark).store("segment_profiles", segmentation.means)
    return segmentation.members


def session_gap_fit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a mixture model of short and long pageview gaps per source, to validate the inactivity timeouts."""
    return gap_mixture.fit_gap_mixtures(
        gap_mixture.compute_log_gaps(Exports(spark, input_dir).pageviews())
    )


def next_event_model(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Train on in-session action transitions before the cutoff, and predict each later action from preceding ones."""
    warehouse = options.warehouse(spark)
    is_training = F.col("event_time") < timestamp(options.trained_before)
    actions = materialize(
        next_action.with_previous_actions(Exports(spark, input_dir).events()), "actions"
    )
    model_table = warehouse.table("next_event_rules").overwrite(
        next_action.train(actions.where(is_training))
    )
    predictions = next_action.predict(
        model_table.read(),
        filter_not_null(actions.where(~is_training), "previous_name"),
    )
    predictions = predictions.select(
        "event_id", "previous_name", "event_name", "predicted_name"
    )
    predictions = warehouse.store("next_event_predictions", predictions)
    accuracy = predictions.selectExpr(
        "avg(int(event_name <=> predicted_name))"
    ).first()[0]
    _log_model_metric(
        warehouse, "next_event_model", model_table.path, "accuracy", accuracy
    )
    return predictions


def _store_classifier(
    warehouse: Warehouse, name: str, model: PipelineModel, examples: DataFrame
) -> DataFrame:
    """Save the model, write its scores for the examples, log the ROC AUC, and return the scores."""
    model_path = warehouse.path(f"_models/{name}-{uuid4().hex[:12]}")
    model.save(model_path)
    scores = warehouse.store(f"{name}_scores", classifier.score(model, examples))
    _log_model_metric(
        warehouse, name, model_path, "area_under_roc", classifier.area_under_roc(scores)
    )
    return scores


def _log_model_metric(
    warehouse: Warehouse, name: str, model_path: str, metric: str, value: float | None
) -> None:
    logger.info("%s: %s is %s", name, metric, value)
    warehouse.table(MODEL_METRICS).append_line(
        {
            "model": F.lit(name),
            "path": F.lit(model_path),
            "metric": F.lit(metric),
            "value": F.lit(value).cast("double"),
        }
    )
