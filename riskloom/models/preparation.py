"""Feature preprocessing and encoding. All statistics are fitted on training data only, and no rows are dropped."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    collect_set,
    expr,
    lit,
    posexplode,
    stddev_pop,
    struct,
    when,
)
from pyspark.sql.functions import col

from riskloom.functions.numeric import finite_or_null, fill_null
from riskloom.models.blocks import is_cacheable
from riskloom.models.splits import is_train, with_time_split
from riskloom.operators.ordering import exact_quantile, number_rows
from riskloom.operators.skew import adaptive_skew_join
from riskloom.plans import formulas
from riskloom.session import run_concurrently
from riskloom.sources import files
from riskloom.sources.schemas import KEY
from riskloom.sources.scratch import checkpoint, materialize
from riskloom.sources.tables import InputTables

# SQL templates that convert a column to a feature vector element. For trees, missing values map to a sentinel
# below every valid value, so that a split can isolate them.
_TREE_FEATURE_SQL = "if(abs(double({0})) < 1e30D, double({0}), -1e30D)"
_NETWORK_FEATURE_SQL = (
    "coalesce(nanvl(signum({0}) * least(log1p(abs(double({0}))), 50), 0), 0)"
)


def encode(
    df: DataFrame, feature_exprs: Sequence[Column], passthrough_cols: Sequence[str]
) -> DataFrame:
    """Select ``passthrough_cols`` and assemble ``feature_exprs`` into a ``slots`` array and a ``features`` vector.

    Small inputs are checkpointed because MLlib makes many passes over them. Large inputs are only read for
    packing and scoring, so a checkpoint is not worth the cost.
    """
    encoded = df.select(
        *passthrough_cols, array(*feature_exprs).alias("slots")
    ).withColumn("features", array_to_vector("slots"))
    return checkpoint(encoded) if is_cacheable(df) else encoded


def collect_category_values(
    train: DataFrame, features: Sequence[str]
) -> dict[str, list[str]]:
    """Collect the sorted distinct training values of each string feature. Feature screening keeps cardinality low."""
    dtypes = dict(train.dtypes)
    string_cols = [name for name in features if dtypes[name] == "string"]
    distinct_values = (
        train.agg(*map(collect_set, string_cols)).first() if string_cols else []
    )
    return {name: sorted(values) for name, values in zip(string_cols, distinct_values)}


def encode_tree_features(
    df: DataFrame,
    features: Sequence[str],
    categories: Mapping[str, Sequence[str]],
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Encode features for tree models, with one vector element per feature.

    The fitted ``categories`` are indexed from 1 and marked as nominal; missing or unseen values map to 0.
    """

    def encode_feature(name: str) -> Column:
        if name not in categories:
            return expr(_TREE_FEATURE_SQL.format(name))
        return fill_null(
            array_position(
                lit(list(categories[name])).cast("array<string>"), col(name)
            ),
            0.0,
        )

    nominal_attrs = [
        {"idx": features.index(name), "num_vals": len(values) + 1}
        for name, values in categories.items()
    ]
    metadata = {
        "ml_attr": {"num_attrs": len(features), "attrs": {"nominal": nominal_attrs}}
    }
    return encode(
        df, [encode_feature(name) for name in features], passthrough_cols
    ).withMetadata("features", metadata)


def build_network_feature_exprs(train: DataFrame, features: Sequence[str]) -> list[str]:
    """Build SQL expressions that apply a signed log to numeric features and one-hot encode the categories in ``train``.

    Feature screening keeps cardinality low.
    """
    dtypes = dict(train.dtypes)
    string_cols = [name for name in features if dtypes[name] == "string"]
    categories = (
        train.select(posexplode(array(*map(F.hash, string_cols)))).distinct().collect()
    )
    one_hot_exprs = [
        f"double(hash({string_cols[position]}) = {value_hash})"
        for position, value_hash in sorted(categories)
    ]
    numeric_exprs = [
        _NETWORK_FEATURE_SQL.format(name)
        for name in features
        if name not in string_cols
    ]
    return [*numeric_exprs, *one_hot_exprs]


def _compute_stddevs(df: DataFrame, numeric_cols: Sequence[str]) -> dict[str, float]:
    """Return each column's population standard deviation, or 1 if it is 0 or undefined."""
    # Floating-point error can give a constant column a standard deviation slightly above zero.
    stddevs = df.agg(
        *[when(F.max(name) > F.min(name), stddev_pop(name)) for name in numeric_cols]
    ).first()
    return {name: stddev or 1.0 for name, stddev in zip(numeric_cols, stddevs)}


def scale_features(df: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    return df.withColumns(
        {
            name: col(name) / stddev
            for name, stddev in _compute_stddevs(df, numeric_cols).items()
        }
    )


def _build_vocabulary(train: DataFrame, name: str) -> tuple[DataFrame, int, str | None]:
    """Return a categorical column's value-to-code lookup table, cardinality and mode in the training data."""
    numbered, cardinality = number_rows(
        train.filter(col(name).isNotNull()).groupBy(name).count(), [name], "position"
    )
    mode = numbered.agg(F.min(struct(-col("count"), name))[name]).first()[0]
    return (
        numbered.select(name, (col("position") - 1).cast("int").alias(f"{name}_code")),
        cardinality,
        mode,
    )


@dataclass(frozen=True)
class FeaturePreprocessor:
    """Imputes, scales and encodes features using exact training statistics.

    Category codes are stored as DataFrames because their cardinality is unbounded.
    """

    medians: Mapping[str, float]
    deviations: Mapping[str, float]
    modes: Mapping[str, str | None]
    sizes: Mapping[str, int]
    codes: Mapping[str, DataFrame]

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
    ) -> FeaturePreprocessor:
        numeric_df = train.select(
            [
                finite_or_null(col(name).cast("double")).alias(name)
                for name in numeric_cols
            ]
        )
        raw_medians, *vocabularies = run_concurrently(
            train.sparkSession,
            [
                partial(exact_quantile, numeric_df, numeric_cols, 0.5),
                *[partial(_build_vocabulary, train, name) for name in categorical_cols],
            ],
        )
        medians = {name: median or 0.0 for name, median in raw_medians.items()}
        codes, sizes, modes = (
            dict(zip(categorical_cols, values)) for values in zip(*vocabularies)
        )
        return cls(
            medians,
            _compute_stddevs(numeric_df.fillna(medians), numeric_cols),
            modes,
            sizes,
            codes,
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Impute missing values and add ``<numeric>_scaled``, ``<category>_code`` (-1 if unseen) and ``<category>_one_hot``."""
        imputed = {
            name: fill_null(finite_or_null(col(name).cast("double")), median)
            for name, median in self.medians.items()
        }
        df = df.withColumns(
            {
                f"{name}_scaled": value / self.deviations[name]
                for name, value in imputed.items()
            }
        )
        for name, codes in self.codes.items():
            indexed = adaptive_skew_join(
                df.withColumn(name, fill_null(name, self.modes[name])),
                codes,
                [name],
                "left",
            )
            one_hot_expr = f"transform(array_repeat(0, {self.sizes[name]}), (zero, position) -> int(position = {name}_code))"
            df = indexed.fillna({f"{name}_code": -1}).withColumn(
                f"{name}_one_hot", expr(one_hot_expr)
            )
        return df

    def save(self, spark: SparkSession, path: str) -> None:
        run_concurrently(
            spark,
            [
                partial(codes.write.parquet, f"{path}/{name}")
                for name, codes in self.codes.items()
            ],
        )
        statistics = {
            name: value for name, value in vars(self).items() if name != "codes"
        }
        files.write_text(spark, f"{path}/statistics.json", json.dumps(statistics))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeaturePreprocessor:
        statistics = json.loads(files.read_text(spark, f"{path}/statistics.json"))
        return cls(
            **statistics,
            codes={
                name: spark.read.parquet(f"{path}/{name}")
                for name in statistics["modes"]
            },
        )


def prepare_features(
    df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    """Impute missing values, scale ``numeric_cols`` and encode ``categorical_cols`` using exact 'train' split statistics."""
    return FeaturePreprocessor.fit(
        df.filter(is_train()), numeric_cols, categorical_cols
    ).apply(df)


def feature_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute, scale and encode the main features of every account, fitting only on the time-based training split."""
    numeric_cols = ["account_balance", "interest_rate", "credit_score", "lvr"]
    categorical_cols = ["geographic_region", "currency"]
    accounts = (
        InputTables(spark, data_dir)
        .accounts()
        .withColumn("lvr", formulas.loan_to_value())
    )
    inputs = materialize(
        accounts.select(*KEY, "date_of_portfolio", *numeric_cols, *categorical_cols)
    )
    return prepare_features(
        with_time_split(inputs), numeric_cols, categorical_cols
    ).select(
        *KEY,
        "split_name",
        *[f"{name}_scaled" for name in numeric_cols],
        *[
            f"{name}_{suffix}"
            for suffix in ("code", "one_hot")
            for name in categorical_cols
        ],
    )
