"""Fit a two-component log-normal mixture to pageview gaps: short within-session and long between-session gaps.

The gaps are aggregated into a histogram with exact moments per bin. Expectation-maximisation runs on that histogram,
one task per source, and the fitted model is then evaluated on every gap.
"""

from __future__ import annotations

import logging
import math
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.time import MINUTE, interval, seconds_between
from clickloom.operators.ordered import Ordering, with_lags
from clickloom.operators.relational import filter_not_null, join_lookup
from clickloom.operators.sessionize import TIMELINE_KEY, filter_sessionizable_pageviews
from clickloom.storage import materialize

MIN_STDDEV = 0.01
PARAMETERS = ("short_weight", "short_mean", "short_sd", "long_mean", "long_sd")

# Gaps from a microsecond to ten thousand years span about 40,000 bins of this width.
_BIN_WIDTH = 0.001
_TOLERANCE = 1e-9

logger = logging.getLogger(__name__)


def compute_log_gaps(
    pageviews: DataFrame, initial_threshold: timedelta = 30 * MINUTE
) -> DataFrame:
    """Return one row per positive gap in a timeline, with ``library``, ``x`` (log seconds) and ``is_short``."""
    times = (
        filter_sessionizable_pageviews(pageviews)
        .select(*TIMELINE_KEY, "pageview_time")
        .distinct()
    )
    gaps = with_lags(
        times,
        Ordering.in_time(TIMELINE_KEY, "pageview_time"),
        {"previous_time": ("pageview_time", 1)},
    )
    return filter_not_null(gaps, "previous_time").select(
        F.col("session_source").alias("library"),
        F.log(seconds_between("previous_time", "pageview_time")).alias("x"),
        (
            F.col("pageview_time") - F.col("previous_time")
            <= interval(initial_threshold)
        ).alias("is_short"),
    )


def fit_gap_mixtures(
    gaps: DataFrame, min_gaps: int = 20, max_iter: int = 2_000
) -> DataFrame:
    """Return the fitted mixture parameters and ``mean_log_likelihood`` for each library.

    A library needs at least ``min_gaps`` short gaps and ``min_gaps`` long gaps. If a fit hasn't converged after
    ``max_iter`` iterations, a warning is logged and the fit is still returned.
    """
    gaps = materialize(gaps, "gaps")
    histogram = gaps.groupBy(
        "library", "is_short", F.floor(F.col("x") / _BIN_WIDTH).alias("bin")
    ).agg(
        F.count("*").alias("gaps"),
        F.avg("x").alias("centre"),
        F.var_pop("x").alias("variance"),
    )
    minority_count = F.expr(
        "least(sum(IF(is_short, gaps, 0)), sum(IF(is_short, 0, gaps))) AS fewest"
    )
    eligible = (
        histogram.groupBy("library")
        .agg(minority_count)
        .where(F.col("fewest") >= min_gaps)
    )

    # Nested so that it is pickled by value and executors don't need this package installed.
    def fit_mixture(bins: pd.DataFrame) -> pd.DataFrame:
        counts, centres, variances = (
            bins[name].to_numpy(float) for name in ("gaps", "centre", "variance")
        )
        responsibilities = np.stack([bins["is_short"], ~bins["is_short"]]).astype(float)
        log_likelihood = -math.inf
        for _ in range(max_iter):
            soft_counts = responsibilities * counts
            totals = soft_counts.sum(axis=1, keepdims=True)
            weights = totals / counts.sum()
            means = (soft_counts * centres).sum(axis=1, keepdims=True) / totals
            sq_errors = (centres - means) ** 2 + variances
            stddevs = np.maximum(
                np.sqrt((soft_counts * sq_errors).sum(axis=1, keepdims=True) / totals),
                MIN_STDDEV,
            )
            log_densities = np.log(weights / stddevs) - sq_errors / (2 * stddevs**2)
            log_mixture = np.logaddexp(*log_densities)
            responsibilities = np.exp(log_densities - log_mixture)
            prev_log_likelihood = log_likelihood
            log_likelihood = np.average(log_mixture, weights=counts)
            if converged := log_likelihood - prev_log_likelihood < _TOLERANCE:
                break
        short_params, long_params = np.hstack([weights, means, stddevs])[
            np.argsort(means.ravel())
        ]
        row = bins["library"].iloc[0], converged, *short_params, *long_params[1:]
        return pd.DataFrame([row], columns=["library", "converged", *PARAMETERS])

    schema = ", ".join(
        [
            "library string",
            "converged boolean",
            *(f"{name} double" for name in PARAMETERS),
        ]
    )
    mixtures = (
        histogram.join(eligible, "library", "left_semi")
        .groupBy("library")
        .applyInPandas(fit_mixture, schema)
    )
    mixtures = materialize(mixtures, "mixtures")
    if unconverged_count := mixtures.where("NOT converged").count():
        logger.warning(
            "the fits of %d sources haven't converged after %d steps",
            unconverged_count,
            max_iter,
        )
    return (
        join_lookup(gaps, mixtures, ["library"])
        .groupBy("library", *PARAMETERS)
        .agg(
            F.count("*").alias("gap_count"),
            F.avg(_log_density()).alias("mean_log_likelihood"),
        )
        .select("library", "gap_count", *PARAMETERS, "mean_log_likelihood")
    )


def _log_density() -> Column:
    log_short, log_long = (
        F.expr(
            f"ln(({weight}) / ({prefix}_sd * sqrt(2 * pi()))) - pow((x - {prefix}_mean) / {prefix}_sd, 2) / 2"
        )
        for prefix, weight in (("short", "short_weight"), ("long", "1 - short_weight"))
    )
    return F.greatest(log_short, log_long) + F.log1p(
        F.exp(-F.abs(log_short - log_long))
    )
