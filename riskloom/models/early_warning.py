"""Early-warning model that uses prior months to predict which loans will move to a worse stage next month.

The model is saved with its preprocessing artifacts, and scoring always uses the saved model.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    asinh,
    avg,
    concat,
    count,
    lead,
    lit,
    months_between,
    signum,
    trunc,
    when,
)
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from riskloom.functions.labels import first_match
from riskloom.models import metrics
from riskloom.models.preparation import FeaturePreprocessor
from riskloom.models.splits import TRAIN, is_train
from riskloom.plans import formulas
from riskloom.session import create_small_df
from riskloom.sources.schemas import RUN, STRESS_FEED
from riskloom.sources.scratch import materialize, create_scratch_dir
from riskloom.sources.sinks import AppendOnlyTable, RunPartitionedTable, write_report
from riskloom.sources.tables import InputTables

NUMERIC_FEATURES = """
    account_balance interest_rate credit_score lvr age arrears_amount arrears_days
    stress_score macro_volatility_index withdrawal_history
""".split()
CATEGORICAL_FEATURES = [
    "stage",
    "currency",
    "geographic_region",
    "collateral_category",
    "amortization_type",
]
_MODELS_SCHEMA = "folder string, numbers array<string>, categories array<string>, is_fitted boolean, positive_share double"
_SCORE_COLUMNS = [
    "month_start",
    "account_id",
    RUN,
    "stage_of_ecl",
    "currency_code",
    "probability",
]


def build_monthly_states(tables: InputTables) -> DataFrame:
    """Return each loan's latest record per month, with a ``label`` indicating whether its stage worsens next month."""
    loans = tables.loans(STRESS_FEED).withColumns(
        {
            "month_start": trunc("date_of_portfolio", "month"),
            "stage_of_ecl": formulas.impairment_stage(),
            "stage": formulas.impairment_stage().cast("string"),
            "lvr": formulas.loan_to_value(),
        }
    )
    account_window = Window.partitionBy("account_id").orderBy("month_start", RUN)
    is_restated = (
        lead("month_start").over(account_window).eqNullSafe(col("month_start"))
    )
    states = loans.withColumn("is_restated", is_restated).filter(~col("is_restated"))
    has_next_month = lead("month_start").over(account_window) == add_months(
        "month_start", 1
    )
    label = when(
        has_next_month, lead("stage_of_ecl").over(account_window) > col("stage_of_ecl")
    ).cast("int")
    return states.select(
        *_SCORE_COLUMNS[:4],
        label.alias("label"),
        *NUMERIC_FEATURES,
        *CATEGORICAL_FEATURES,
    )


def _get_model_ledger(spark: SparkSession, output_dir: str) -> AppendOnlyTable:
    """Return the table of saved models. The latest entry is the active model."""
    return AppendOnlyTable(
        spark,
        f"{output_dir}/early_warning/models",
        StructType.fromDDL(_MODELS_SCHEMA),
        file_format="json",
    )


def _with_features(states: DataFrame, preprocessor: FeaturePreprocessor) -> DataFrame:
    # asinh grows logarithmically far from the median, so outliers such as data entry errors cannot dominate.
    scaled_medians = {
        name: median / preprocessor.deviations[name]
        for name, median in preprocessor.medians.items()
    }
    centred_values = [
        col(f"{name}_scaled") - scaled_median
        for name, scaled_median in scaled_medians.items()
    ]
    numeric_array = array(
        *[signum(value) * asinh(F.abs(value)) for value in centred_values]
    )
    feature_array = concat(
        numeric_array, *[f"{name}_one_hot" for name in preprocessor.codes]
    )
    return preprocessor.apply(states).withColumn(
        "features", array_to_vector(feature_array)
    )


def train_and_save_model(train: DataFrame, output_dir: str) -> None:
    """Fit a logistic regression on labelled states, and register it only after all artifacts are written."""
    spark = train.sparkSession
    model_dir = f"early_warning/fitted/{uuid.uuid4().hex}"
    preprocessor = FeaturePreprocessor.fit(
        train, NUMERIC_FEATURES, CATEGORICAL_FEATURES
    )
    preprocessor.save(spark, f"{output_dir}/{model_dir}/preparation")
    positive_rate = train.agg(avg("label")).first()[0]
    if is_fitted := positive_rate not in (None, 0, 1):
        LogisticRegression(regParam=1e-3).fit(_with_features(train, preprocessor)).save(
            f"{output_dir}/{model_dir}/model"
        )
    _get_model_ledger(spark, output_dir).append(
        create_small_df(
            spark,
            [
                (
                    model_dir,
                    NUMERIC_FEATURES,
                    CATEGORICAL_FEATURES,
                    is_fitted,
                    positive_rate,
                )
            ],
            _MODELS_SCHEMA,
        )
    )


def score_with_saved_model(states: DataFrame, output_dir: str) -> DataFrame:
    """Add category codes and ``probability`` using the latest saved model.

    If the training data had a single class, ``probability`` is that label. If it was empty, ``probability`` is null.
    """
    spark = states.sparkSession
    ledger = _get_model_ledger(states.sparkSession, output_dir)
    model_metadata = ledger.read(list(ledger.batches())[-1:]).first()
    if model_metadata is None:
        raise FileNotFoundError(f"No early-warning model is stored in {output_dir}")
    df = _with_features(
        states,
        FeaturePreprocessor.load(
            spark, f"{output_dir}/{model_metadata.folder}/preparation"
        ),
    )
    probability = lit(model_metadata.positive_share).cast("double")
    if model_metadata.is_fitted:
        df = LogisticRegressionModel.load(
            f"{output_dir}/{model_metadata.folder}/model"
        ).transform(df)
        probability = vector_to_array("probability")[1]
    code_cols = [f"{name}_code" for name in model_metadata.categories]
    return df.select(*states.columns, *code_cols, probability.alias("probability"))


def _write_scores(scored: DataFrame, output_dir: str) -> None:
    scores_table = RunPartitionedTable(
        scored.sparkSession,
        f"{output_dir}/early_warning/scores",
        run_column="month_start",
    )
    scores_table.write(scored.select(_SCORE_COLUMNS))


def score_month(tables: InputTables, output_dir: str, month_start: date) -> DataFrame:
    """Score one month with the saved model, without retraining, and overwrite that month's scores."""
    states = build_monthly_states(tables).filter(col("month_start") == month_start)
    scored = materialize(score_with_saved_model(states, output_dir))
    _write_scores(scored, output_dir)
    return scored.select(_SCORE_COLUMNS)


def early_warning_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the early-warning model, then score every month with the saved model.

    The latest month is only scored, and the previous month is the validation set. Also writes reports of
    validation metrics and of category values not seen in training.
    """
    output_dir = output_dir or create_scratch_dir(spark, "models")
    states = materialize(build_monthly_states(InputTables(spark, data_dir)))
    months_ago = months_between(
        lit(states.agg(F.max("month_start")).first()[0]), "month_start"
    )
    split_name = first_match(
        [(months_ago == 0, "score"), (months_ago == 1, "validation")], TRAIN
    )
    states = states.withColumn("split_name", split_name)
    train_and_save_model(
        states.filter(is_train() & col("label").isNotNull()), output_dir
    )

    scored = materialize(score_with_saved_model(states, output_dir))
    _write_scores(scored, output_dir)
    validation_df = scored.filter("split_name = 'validation'").withColumnRenamed(
        "probability", "score"
    )
    curve = metrics.compute_threshold_curve(
        validation_df.dropna(subset=["label", "score"]), ["split_name"]
    )
    write_report(
        metrics.compute_discrimination_metrics(curve, ["split_name"]),
        f"{output_dir}/early_warning/validation",
    )
    unseen_df = scored.select(
        [
            when(col(f"{name}_code") == -1, col(name)).alias(name)
            for name in CATEGORICAL_FEATURES
        ]
    )
    unseen_groups = (
        unseen_df.unpivot([], CATEGORICAL_FEATURES, "feature", "value")
        .dropna()
        .groupBy("feature", "value")
    )
    write_report(
        unseen_groups.agg(count("*").alias("loans")),
        f"{output_dir}/early_warning/unseen_categories",
    )
    return scored.select(
        *_SCORE_COLUMNS[:4], "label", "split_name", *_SCORE_COLUMNS[4:]
    )
