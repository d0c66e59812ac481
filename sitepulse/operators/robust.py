"""A robust statistical fault model: quartile fences learned per series.

Mean and deviation are pulled by the very spikes they should expose.  This
model learns each series' quartiles from history with a mergeable percentile
sketch (one aggregation pass, partial aggregates per task), and flags readings
outside Tukey's far-out fences ``Q1 - k * IQR`` and ``Q3 + k * IQR``.  The
score is ``(value - median) / (IQR / 1.349)``, which is close to a z-score for
normal data but ignores the outliers themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.operators.joins import join_small

SERIES = ("device_type", "sensor")
FENCE = 3.0
# Interquartile range of the standard normal distribution.
NORMAL_IQR = 1.349


def train_quartile_model(readings: DataFrame, by: Sequence[str] = SERIES, k: float = FENCE,
                         accuracy: int = 10_000) -> DataFrame:
    """Per series: n, q1, median, q3 and the lower and upper fences."""
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    model = readings.groupBy(*by).agg(F.count("*").alias("n"), q.alias("q"))
    iqr = F.col("q3") - F.col("q1")
    return (model.select(*by, "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                         F.col("q")[2].alias("q3"))
            .withColumn("lower_fence", F.col("q1") - iqr * k)
            .withColumn("upper_fence", F.col("q3") + iqr * k))


def apply_quartile_model(readings: DataFrame, model: DataFrame, by: Sequence[str] = SERIES,
                         flagged_only: bool = True) -> DataFrame:
    """Score readings against a trained model; series unknown to the model are not flagged."""
    scored = join_small(readings, model.select(*by, "median", "q1", "q3", "lower_fence", "upper_fence"),
                        list(by), how="left", name="quartile-model")
    spread = (F.col("q3") - F.col("q1")) / NORMAL_IQR
    # a series whose middle half is one value has no scale to judge others by
    direction = (F.when((spread > 0) & (F.col("value") > F.col("upper_fence")), F.lit("spike"))
                 .when((spread > 0) & (F.col("value") < F.col("lower_fence")), F.lit("dip")))
    out = scored.select(*readings.columns,
                        F.when(spread > 0, (F.col("value") - F.col("median")) / spread).alias("robust_score"),
                        direction.alias("direction"), "lower_fence", "upper_fence")
    return out.where(F.col("direction").isNotNull()) if flagged_only else out
