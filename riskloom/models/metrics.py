"""Exact model evaluation metrics, computed per group.

Binary classification metrics expect ``score`` and a 0/1 ``label``; the others expect ``actual`` and ``predicted``.
MLlib's evaluators are not used because they lack grouping, bin their curves, and weight F1 by class size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    count,
    desc,
    greatest,
    lit,
    posexplode,
    rint,
    sqrt,
    var_pop,
    when,
)
from pyspark.sql.functions import col

from riskloom.functions.numeric import fill_null, safe_divide
from riskloom.operators.ordering import with_preceding_aggregates
from riskloom.operators.skew import HotKeys, adaptive_skew_join
from riskloom.sources.scratch import materialize


def regression_metrics() -> list[Column]:
    """Return aggregate expressions for mean residual, MAE, RMSE and R-squared (null for a constant target)."""
    residual = col("actual") - col("predicted")
    mse = avg(residual * residual)
    return [
        avg(residual).alias("mean_residual"),
        avg(F.abs(residual)).alias("mae"),
        sqrt(mse).alias("rmse"),
        when(
            F.max("actual") > F.min("actual"), 1 - safe_divide(mse, var_pop("actual"))
        ).alias("r2"),
    ]


def macro_f1(df: DataFrame) -> DataFrame:
    """Return one row with ``scored_rows`` and ``f1_macro``, the unweighted mean F1 over the classes in ``actual``."""
    confusion = df.groupBy("actual", "predicted").count()
    exploded = confusion.select(
        "*", posexplode(array("actual", "predicted")).alias("side", "class")
    )
    class_metrics = exploded.groupBy("class").agg(
        F.sum(when(col("side") == 0, col("count"))).alias("occurrences"),
        (
            F.sum(when(col("actual") == col("predicted"), col("count")).otherwise(0))
            / F.sum("count")
        ).alias("f1"),
    )
    observed_classes = class_metrics.filter(col("occurrences") > 0)
    return observed_classes.agg(
        fill_null(F.sum("occurrences"), 0).alias("scored_rows"),
        avg("f1").alias("f1_macro"),
    )


def positive_class_weight(positive_rate: Column) -> Column:
    """Return the positive-class weight that balances the classes, or 1 if positives are not a minority."""
    return when(
        (positive_rate > 0) & (positive_rate < 0.5),
        safe_divide(1 - positive_rate, positive_rate),
    ).otherwise(1.0)


def compute_threshold_curve(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute cumulative counts, precision and recall per group at each distinct score (``threshold``), highest first."""
    score_counts = df.groupBy(*group_cols, col("score").alias("threshold")).agg(
        count("*").alias("tied"), F.sum("label").alias("hits")
    )
    score_counts = materialize(score_counts)
    totals = score_counts.groupBy(*group_cols).agg(F.sum("hits").alias("positives"))
    sum_exprs = {
        "thresholds_above": lit(1),
        "rows_above": col("tied"),
        "hits_above": col("hits"),
    }
    cumulative = with_preceding_aggregates(
        score_counts,
        group_cols,
        [desc("threshold")],
        sums=sum_exprs,
        hot=HotKeys.find(score_counts, group_cols),
    )
    predicted_positives = col("rows_above") + col("tied")
    true_positives = col("hits_above") + col("hits")
    return adaptive_skew_join(cumulative, totals, group_cols).withColumns(
        {
            "threshold_no": (col("thresholds_above") + 1).cast("int"),
            "flagged": predicted_positives,
            "true_positives": true_positives,
            "precision": true_positives / predicted_positives,
            "recall": safe_divide(true_positives, "positives"),
        }
    )


def precision_recall_curve(curve: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return curve.select(
        *group_cols,
        "threshold_no",
        "threshold",
        "flagged",
        "true_positives",
        "precision",
        "recall",
    )


def compute_discrimination_metrics(
    curve: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute ROC AUC, PR AUC and the Brier score from the output of ``compute_threshold_curve``."""
    score = col("threshold")
    positives = col("hits")
    negatives = col("tied") - col("hits")
    total_rows = F.sum("tied")
    total_positives = F.sum(positives)
    # For each negative, count the positives with a higher score. Ties count as half.
    concordant_pairs = F.sum(negatives * (col("hits_above") + positives / 2))
    previous_precision = fill_null(safe_divide("hits_above", "rows_above"), 1.0)
    return curve.groupBy(*group_cols).agg(
        total_rows.alias("scored_rows"),
        total_positives.alias("positives"),
        safe_divide(
            concordant_pairs, total_positives.cast("double") * F.sum(negatives)
        ).alias("roc_auc"),
        safe_divide(
            F.sum(positives * (col("precision") + previous_precision) / 2),
            total_positives,
        ).alias("pr_auc"),
        (
            F.sum(positives * (1 - score) * (1 - score) + negatives * score * score)
            / total_rows
        ).alias("brier"),
    )


def reliability(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the calibration curve: mean score and observed positive rate in ten right-inclusive bins."""
    # Round first so that floating-point error does not push a score such as 1 - 0.7 into the next bin.
    bin_no = greatest(ceil(rint(col("score") * 1e9) / 1e8) - 1, lit(0)).cast("int")
    return df.groupBy(*group_cols, bin_no.alias("bin_no")).agg(
        count("*").alias("scored_rows"),
        F.sum("label").alias("positives"),
        avg("score").alias("mean_score"),
        avg("label").alias("positive_rate"),
    )


def fit_calibration(df: DataFrame) -> IsotonicRegressionModel | None:
    """Fit an isotonic regression that maps ``score`` to ``calibrated``. Return ``None`` for empty input."""
    score_stats = df.groupBy("score").agg(
        avg("label").alias("label"), count("*").alias("weight")
    )
    model = IsotonicRegression(
        featuresCol="score", weightCol="weight", predictionCol="calibrated"
    ).fit(score_stats)
    return model if len(model.boundaries) else None


def calibrate(
    df: DataFrame, model: IsotonicRegressionModel | None, fallback: Column
) -> DataFrame:
    return model.transform(df) if model else df.withColumn("calibrated", fallback)
