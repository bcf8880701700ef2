import math

from riskloom.quality.profiles import (
    column_cardinality,
    compact_accounts,
    risk_quantiles,
)
from riskloom.sources.schemas import ACCOUNT_TABLES
from riskloom.statements import load_statement
from tests.builders import loan
from tests.compare import run_query


def test_cardinality_estimates_are_close_to_exact_counts(
    spark, medium_dir, awkward_dir
):
    for data_dir in (medium_dir, awkward_dir):
        tables = {name: run_query(data_dir, f"from {name}") for name in ACCOUNT_TABLES}
        rows = column_cardinality(spark, data_dir).collect()
        assert len(rows) == sum(len(table[0]) for table in tables.values())
        for row in rows:
            values = [
                record[row.field_name]
                for record in tables[row.table_name]
                if record[row.field_name] is not None
            ]
            assert (row.row_count, row.non_null_count) == (
                len(tables[row.table_name]),
                len(values),
            )
            assert abs(row.distinct_count - len(set(values))) <= max(
                2, 0.05 * len(set(values))
            )


def test_compact_types_are_suggested(spark, inputs):
    inputs.add(retail_loans=[loan(i, customer_id=2**31 - i) for i in range(300)])
    rows = (
        column_cardinality(spark, inputs.path)
        .filter("table_name = 'retail_loans'")
        .collect()
    )
    expected = {
        "account_id": "int",
        "customer_id": "bigint",
        "currency": "dictionary",
        "number_id": "string",
        "market_value": "float",
    }
    assert {
        row.field_name: row.suggested_type for row in rows if row.field_name in expected
    } == expected


def test_integer_columns_are_downcast_only_when_all_values_fit(spark, inputs):
    loans = [loan(1, customer_id=2**31, market_value=None), loan(2, market_value=0.5)]
    compact_df = compact_accounts(
        spark, inputs.add(retail_loans=loans * 2).path
    ).select("account_id", "customer_id", "market_value")
    assert [data_type for _, data_type in compact_df.dtypes] == [
        "int",
        "bigint",
        "float",
    ]
    assert sorted(map(tuple, compact_df.collect())) == [(1, 2**31, None), (2, 2, 0.5)]


def test_approximate_quantiles_are_within_rank_error_bound(
    spark, medium_dir, awkward_dir
):
    sql = f"""
        select run_timestamp, account_type, measure, list(value order by value) as sorted
        from (
            select *, abs(account_balance) as account_principal, account_balance / nullif(market_value, 0) as lvr
            from ({load_statement("distinct_accounts")})
        ) unpivot (value for measure in (account_principal, interest_rate, credit_score, lvr))
        group by all
    """
    for data_dir in (medium_dir, awkward_dir):
        values_by_group = {
            tuple(row.values())[:3]: row["sorted"] for row in run_query(data_dir, sql)
        }
        estimates = risk_quantiles(spark, data_dir).collect()
        assert {row[:3]: row.value_count for row in estimates} == {
            key: len(values) for key, values in values_by_group.items()
        }
        for row in estimates:
            values, count = values_by_group[row[:3]], row.value_count
            for quantile, estimate in ((0.5, row.median), (0.99, row.p99)):
                min_rank = max(math.floor((quantile - 0.001) * count), 1)
                max_rank = min(math.ceil((quantile + 0.001) * count + 1), count)
                assert values[min_rank - 1] <= estimate <= values[max_rank - 1]
