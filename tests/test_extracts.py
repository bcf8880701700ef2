import csv
import re
from datetime import date
from pathlib import Path

from riskloom.sources.export import export_portfolio, extract_export, get_extract_table
from riskloom.sources.load import extract_load, parse_lines
from riskloom.sources.schemas import SCHEMAS, to_ddl
from riskloom.sources.tables import InputTables
from tests.builders import NOVEMBER, OCTOBER, make_csv_lines, deposit, loan
from tests.compare import assert_same_rows, run_query, records

# Synthetic names covering common CSV quoting, escaping and encoding edge cases.
NAMES = [
    *[
        "a,b",
        '"',
        '""',
        'say "hi"',
        "back\\",
        '\\"',
        " padded ",
        " ",
        "two\nlines",
        "dos\r\nlines",
        "mac\rlines",
    ],
    *[
        "\n",
        "ends\r",
        "#hash",
        "tab\t",
        "nul\0byte",
        "\ufeffmark",
        "名前 📈",
        "null",
        "x" * 20_000,
    ],
]


def test_names_round_trip_through_csv_export(spark, inputs, output_dir):
    deposits = [deposit(i, full_name=name) for i, name in enumerate(NAMES)]
    extract_export(
        spark,
        inputs.add(retail_deposits=[*deposits, deposit(99, full_name="")]).path,
        output_dir,
    )

    exported_df = get_extract_table(spark, output_dir, "retail_deposits").read(
        to_ddl(SCHEMAS["retail_deposits"])
    )
    assert_same_rows(exported_df, [*deposits, deposit(99, full_name=None)])
    csv_rows = []
    for path in Path(output_dir, "retail_deposits", f"run={OCTOBER}").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            csv_rows += csv.DictReader(file)
    assert sorted(row["full_name"] for row in csv_rows) == sorted([*NAMES, ""])


def test_reexport_overwrites_only_that_run_and_omits_missing_columns(
    spark, inputs, output_dir
):
    inputs.add(
        retail_loans=[loan(1), loan(1, NOVEMBER)],
        retail_deposits=[deposit(2), deposit(2, NOVEMBER)],
    )
    portfolio_df = InputTables(spark, inputs.path).accounts().drop("currency")
    export_portfolio(portfolio_df, output_dir)
    summary_df = export_portfolio(
        portfolio_df.filter(f"run_timestamp = '{NOVEMBER}' and is_loan"), output_dir
    )

    retail_summary_df = summary_df.filter("extract_name like 'retail%'").select(
        "run_timestamp", "extract_name", "row_count", "column_count"
    )
    assert sorted(map(tuple, retail_summary_df.collect())) == [
        (OCTOBER, "retail_deposits", 1, 16),
        (OCTOBER, "retail_loans", 1, 25),
        (NOVEMBER, "retail_loans", 1, 25),
    ]


def test_lines_are_parsed_and_cast_strictly(spark, inputs):
    header = '"Full_Name",ACCOUNTID,RunTimestamp,CreditScore,AccountBalance,DateOfOrigination'
    # Intentionally corrupted lines, mapped to their expected status, name, score, balance and date.
    cases = {
        '"a, ""b""",1,r,700.0,-1.5e2,2024-02-29': (
            "loaded",
            'a, "b"',
            700,
            -150.0,
            date(2024, 2, 29),
        ),
        ' a\\"b ,1.0,r,-7,.5,2023-02-29': ("loaded", ' a\\"b ', -7, 0.5, None),
        '"",1,r,700.5,NaN,2024-2-9': ("loaded", None, None, None, None),
        ",1,r,2147483648,1e999,2024-01-01 ": ("loaded", None, None, None, None),
        ',"1",r, 7,"1,204.50",0000-01-01': ("loaded", None, None, None, None),
        ",1,r,+7,1d,": ("loaded", None, None, None, None),
        '"' + 'x""' * 9_000 + '",1,r,,,': ("loaded", 'x"' * 9_000, None, None, None),
        "a,one,r,7,,": ("no_key", "a", 7, None, None),
        "a,1,,7,,": ("no_key", "a", 7, None, None),
        **dict.fromkeys(
            [
                "",
                "a,1,r,7,",
                "a,1,r,7,,,",
                'a,1,r,7,,"open',
                'a,1,r,7,,"open""',
                'a,1,r,7,,,"',
            ],
            ("malformed", *[None] * 4),
        ),
    }
    inputs.add(baseline_lines=make_csv_lines(1, "retail_loans", header, *cases))
    parsed_df = parse_lines(
        InputTables(spark, inputs.path).read("baseline_lines")
    ).orderBy("line_no")
    actual = parsed_df.select(
        "status", "full_name", "credit_score", "account_balance", "date_of_origination"
    ).collect()
    assert list(map(tuple, actual)) == list(cases.values())


def test_rerun_skips_already_loaded_files(spark, inputs, output_dir):
    inputs.add(
        baseline_lines=make_csv_lines(
            1, "retail_loans", "AccountID,RunTimestamp,Branch", "1,r,x", "1,r,x", "cut"
        )
    )
    extract_load(spark, inputs.path, output_dir)
    inputs.add(
        baseline_lines=make_csv_lines(
            2, "retail_loans", "RunTimestamp,AccountID", "r,2", "r,"
        )
    )
    extract_load(spark, inputs.path, output_dir)

    def collect_table(name):
        return spark.read.parquet(f"{output_dir}/{name}").orderBy("file_id").collect()

    assert [row.account_id for row in collect_table("retail_loans")] == [1, 1, 2]
    quarantined = [
        (row.line_no, row.line_text, row.reason) for row in collect_table("quarantine")
    ]
    assert quarantined == [(4, "cut", "malformed"), (3, "r,", "no_key")]
    header_issues = [
        (row.unknown_columns, len(row.missing_columns))
        for row in collect_table("header_report")
    ]
    assert header_issues == [(["BRANCH"], 24), ([], 24)]


def split_baselines(data_dir):
    """Yield each data line with its fields keyed by normalized header name, or an empty dict if it is malformed."""
    headers = {}
    for line in run_query(data_dir, "from baseline_lines order by file_id, line_no"):
        try:
            fields = next(csv.reader([line["line_text"]], strict=True))
        except csv.Error:
            fields = []
        column_names = headers.setdefault(
            line["file_id"], [name.replace("_", "").upper() for name in fields]
        )
        if line["line_no"] > 1:
            yield line, (
                dict(zip(column_names, fields))
                if len(fields) == len(column_names)
                else {}
            )


def _parse_value(text, data_type):
    try:
        if data_type in ("int", "bigint"):
            return (
                int(text.removesuffix(".0"))
                if re.fullmatch(r"-?\d+(\.0)?", text)
                else None
            )
        return (
            {"double": float, "date": date.fromisoformat, "string": str}[data_type](
                text
            )
            if text
            else None
        )
    except ValueError:
        return None


def test_load_matches_python_csv_reader(spark, medium_dir):
    actual = records(extract_load(spark, medium_dir))
    dtypes = {name: SCHEMAS["retail_loans"][name] for name in list(actual[0])[4:]}
    expected = []
    for line, fields in split_baselines(medium_dir):
        values = {
            name: _parse_value(fields.get(name.replace("_", "").upper(), ""), dtype)
            for name, dtype in dtypes.items()
        }
        status = (
            "loaded"
            if values["account_id"] and values["run_timestamp"]
            else "no_key" if fields else "malformed"
        )
        expected.append(
            {name: line[name] for name in ("file_id", "line_no", "table_name")}
            | {"status": status}
            | values
        )
    assert_same_rows(actual, expected)
