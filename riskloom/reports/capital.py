"""Capital adequacy reports per run: requirements and ratios by scenario, and risk-weighted asset (RWA) breakdowns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    greatest,
    inline,
    lit,
    row_number,
    struct,
)
from pyspark.sql.functions import col

from riskloom.functions.numeric import (
    clip_lower,
    clip,
    finite_or_null,
    fill_null,
    safe_divide,
)
from riskloom.plans import formulas, valuation
from riskloom.sources.schemas import PARAMETERS_FEED, RUN
from riskloom.sources.tables import InputTables

DEFAULT_RISK_WEIGHT = 0.5
DIMENSIONS = (
    "regulatory_asset_class",
    "exposure_group",
    "geographic_region",
    "vintage",
)


@dataclass(frozen=True)
class Scenario:
    """Capital scenario parameters: available capital, required ratios and an RWA stress add-on."""

    name: str
    cet1: float = 6.5e9
    additional_tier1: float = 1.5e9
    tier2: float = 1.0e9
    min_capital_ratio: float = formulas.MIN_CAPITAL_RATIO
    conservation_buffer: float = formulas.CONSERVATION_BUFFER
    countercyclical_buffer: float = 0.0
    systemic_buffer: float = 0.0
    supervisory_buffer: float = 0.0
    stress_add_on: float = 0.0

    def terms(self) -> Column:
        buffers = (
            self.conservation_buffer
            + self.countercyclical_buffer
            + self.systemic_buffer
            + self.supervisory_buffer
        )
        fields = {
            "factor": 1 + max(self.stress_add_on, 0),
            "min_capital_ratio": self.min_capital_ratio,
            "buffers_ratio": buffers,
            # The ratios are decimal values, so round the sum to remove floating-point error.
            "required_ratio": round(self.min_capital_ratio + buffers, 12),
            "cet1": self.cet1,
            "tier1": self.cet1 + self.additional_tier1,
            "total_capital": self.cet1 + self.additional_tier1 + self.tier2,
        }
        return struct(
            lit(self.name).alias("scenario"),
            *[lit(float(x)).alias(name) for name, x in fields.items()],
        )


STANDARD_SCENARIOS = (Scenario("Base"), Scenario("Mild_Stress", stress_add_on=0.1))


def _numeric_or_default(accounts: DataFrame, name: str, default: float = 0.0) -> Column:
    """Cast a column to double, using ``default`` if it is missing, null, non-numeric or non-finite."""
    if name not in accounts.columns:
        return lit(default)
    return fill_null(finite_or_null(col(name).try_cast("double")), default)


def with_capital_inputs(accounts: DataFrame) -> DataFrame:
    """Add on- and off-balance-sheet exposure and RWA. Missing inputs use defaults, so no account is excluded."""
    risk_weight = clip_lower(
        _numeric_or_default(accounts, "risk_weight", DEFAULT_RISK_WEIGHT), 0.0
    )
    conversion_factor = clip(
        _numeric_or_default(accounts, "credit_conversion_factor"), 0.0, 1.0
    )
    exposures = accounts.withColumns(
        {
            "ead_on": greatest(
                _numeric_or_default(accounts, "exposure_at_default"), lit(0.0)
            ),
            "undrawn": greatest(
                _numeric_or_default(accounts, "off_bal_amount"), lit(0.0)
            ),
        }
    ).withColumn("ead_off", col("undrawn") * conversion_factor)
    return exposures.withColumns(
        {"rwa_on": col("ead_on") * risk_weight, "rwa_off": col("ead_off") * risk_weight}
    )


def capital_position(
    accounts: DataFrame,
    scenarios: Sequence[Scenario] = STANDARD_SCENARIOS,
    leverage_columns: Sequence[str] = ("account_principal",),
) -> DataFrame:
    """Compute the capital position per run and scenario, aggregating accounts only once for all scenarios."""
    drawn = sum(F.abs(_numeric_or_default(accounts, name)) for name in leverage_columns)
    run_totals = (
        with_capital_inputs(accounts)
        .groupBy(RUN)
        .agg(
            F.sum(col("rwa_on") + col("rwa_off")).alias("base_rwa"),
            F.sum(drawn + col("undrawn")).alias("leverage_exposure"),
        )
    )
    rwa = col("factor") * col("base_rwa")
    return run_totals.select(
        "*", inline(array(*[scenario.terms() for scenario in scenarios]))
    ).select(
        RUN,
        "scenario",
        rwa.alias("total_rwa"),
        "min_capital_ratio",
        "buffers_ratio",
        "required_ratio",
        (rwa * col("required_ratio")).alias("required_capital"),
        "cet1",
        "tier1",
        "total_capital",
        *[
            safe_divide(capital, rwa).alias(f"{capital}_ratio")
            for capital in ("cet1", "tier1", "total_capital")
        ],
        "leverage_exposure",
        safe_divide("tier1", "leverage_exposure").alias("leverage_ratio"),
    )


def rwa_breakdown(
    accounts: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Break down unstressed RWA by each of the ``dimensions`` present in ``accounts``, in a single aggregation."""
    dimension_structs = [
        struct(
            lit(name).alias("dimension"), col(name).cast("string").alias("group_value")
        )
        for name in dimensions
        if name in accounts.columns
    ]
    measures = ["ead_on", "ead_off", "rwa_on", "rwa_off"]
    exploded = with_capital_inputs(accounts).select(
        RUN, *measures, inline(array(*dimension_structs))
    )
    totals = exploded.groupBy(RUN, "dimension", "group_value").agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    total_rwa = col("rwa_on") + col("rwa_off")
    # Window partitions stay small: they hold one row per class, region or year rather than per account.
    rank = row_number().over(
        Window.partitionBy(RUN, "dimension").orderBy(
            total_rwa.desc(), asc_nulls_last("group_value")
        )
    )
    return totals.withColumns(
        {
            "rwa_total": total_rwa,
            "rwa_density": safe_divide(total_rwa, col("ead_on") + col("ead_off")),
            "rwa_rank": rank,
        }
    ).withColumn("in_top_ten", col("rwa_rank") <= 10)


def capital_scenarios(
    spark: SparkSession,
    data_dir: str,
    scenarios: Sequence[Scenario] = STANDARD_SCENARIOS,
) -> DataFrame:
    """Compute the capital requirement, capital ratios and leverage for each run and scenario."""
    accounts = InputTables(spark, data_dir).accounts(PARAMETERS_FEED)
    return capital_position(
        valuation.derive(accounts, *valuation.RISK_WEIGHT), scenarios
    )


def capital_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate and rank risk-weighted assets by asset class, exposure group, region and origination year."""
    accounts = InputTables(spark, data_dir).accounts(PARAMETERS_FEED)
    valued = valuation.derive(accounts, *valuation.RISK_WEIGHT)
    return rwa_breakdown(valued.withColumn("vintage", formulas.origination_year()))
