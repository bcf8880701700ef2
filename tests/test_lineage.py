import random

import pytest
from riskloom.lineage.sql_text import FINAL_STEP, lineage_from_sql
from tests.builders import snapshot
from tests.compare import records

MODEL = """
{{ config(materialized='table') }}
-- a comment, with a (bracket and a decoy: select x.y as z
with loans as (
    select * from {{ source('landing', 'loans_raw') }}
), rates as (select distinct id, rate::double pct, date '2024-01-01' as since from {{ ref("rate_card") }} as r),
priced as (
    select
        l.id,
        'it''s, (not) a column' as note, /* nor, this */
        coalesce(cast(l.amount as decimal(10, 2)), 0) * r.pct / 1e2 as "Cost",
        case when l.amount is distinct from 0 then extract(year from r.since) end as opened,
        sum(l.amount) over (partition by r.id order by r.since desc rows unbounded preceding) total,
        count(*) as n
    from loans l left join rates as r on r.id = l.id
    where l.amount > (select 0)
),
both_kinds as (select id, amount as value from loans union all select id, pct from rates)
select value as final_value from both_kinds;
"""


def columns(model, **tables):
    table_columns = [
        (table, name) for table, names in tables.items() for name in names.split()
    ]
    return [
        {
            "workspace_id": 1,
            "model": model,
            "item_no": item_no,
            "step": table,
            "kind": "column",
            "field_name": name,
        }
        for item_no, (table, name) in enumerate(table_columns)
    ]


def sources_by_field(edges):
    sources = {}
    for edge in edges:
        source = edge.source_step and f"{edge.source_step}.{edge.source_field}"
        sources.setdefault(f"{edge.step}.{edge.field_name}", set()).add(source)
    return sources


def test_extracts_column_lineage_from_varied_sql_syntax(spark, inputs):
    files = snapshot(1, "r1", {"models/mart/m.sql": "select 1 as stale"})
    # The last file is intentionally invalid SQL.
    files += snapshot(
        1,
        "r2",
        {
            "models/mart/m.sql": MODEL,
            "models/mart/e.sql": "",
            "models/mart/x.sql": ')) as ( "',
        },
    )
    inputs.add(workspace_files=files, model_fields=columns("m", LOANS_RAW="ID AMOUNT"))
    actual = sources_by_field(lineage_from_sql(spark, inputs.path).collect())
    assert actual == {
        "LOANS.ID": {"LOANS_RAW.ID"},
        "LOANS.AMOUNT": {"LOANS_RAW.AMOUNT"},
        "RATES.ID": {"RATE_CARD.ID"},
        "RATES.PCT": {"RATE_CARD.RATE"},
        "RATES.SINCE": {None},
        "PRICED.ID": {"LOANS.ID"},
        "PRICED.NOTE": {None},
        "PRICED.COST": {"LOANS.AMOUNT", "RATES.PCT"},
        "PRICED.OPENED": {"LOANS.AMOUNT", "RATES.SINCE"},
        "PRICED.TOTAL": {"LOANS.AMOUNT", "RATES.ID", "RATES.SINCE"},
        "PRICED.N": {None},
        "BOTH_KINDS.ID": {"LOANS.ID", "RATES.ID"},
        "BOTH_KINDS.VALUE": {"LOANS.AMOUNT", "RATES.PCT"},
        f"{FINAL_STEP}.FINAL_VALUE": {"BOTH_KINDS.VALUE"},
    }


# Each case defines CTE J over tables L (id, amount) and R (id, pct, fee): (SQL, expected edges, unresolved reasons).
EDGE_CASES = [
    (
        "j as (select amount * pct as cost from l join r on l.id = r.id)",
        {"J.COST": {"L.AMOUNT", "R.PCT"}},
        set(),
    ),
    (
        "j as (select l.amount + fee as gross from l, r)",
        {"J.GROSS": {"L.AMOUNT", "R.FEE"}},
        set(),
    ),
    (
        "j as (select datediff(day, p.id, p.amount) as d from l p)",
        {"J.D": {"L.ID", "L.AMOUNT"}},
        set(),
    ),
    (
        "j (x, y) as (select id, amount + 1 from l)",
        {"J.X": {"L.ID"}, "J.Y": {"L.AMOUNT"}},
        set(),
    ),
    (
        "j as (select amount as a, a * 2 as b from l)",
        {"J.A": {"L.AMOUNT"}, "J.B": {"J.A"}},
        set(),
    ),
    ("j as (select j.id from l j)", {"J.ID": {"L.ID"}}, set()),
    (
        "j as (select s.c as d from (select id + amount as c from l) s)",
        {},
        {"fits no known source"},
    ),
    (
        "j as (select c, fee from r, (select id as c from l) s)",
        {"J.FEE": {"R.FEE"}},
        {"fits no known source"},
    ),
    (
        "j as (select id + fee as x from l, r)",
        {"J.X": {"R.FEE"}},
        {"fits several sources"},
    ),
    ("j as (select (select max(pct) from r) as top from l)", {}, {"subquery"}),
    ("j as (select * from (select id from l))", {}, {"subquery"}),
    ("j as (select * exclude (amount) from l)", {}, {"modified wildcard"}),
    ("j as (select l.* except (amount) from l)", {}, {"modified wildcard"}),
    ("j (x, y) as (select * from l)", {}, {"renamed wildcard"}),
    ("j as (select id + 1 from l)", {}, {"no name"}),
]


def test_lineage_is_resolved_correctly_or_reported_as_unresolved(
    spark, inputs, output_dir
):
    sql_files = {
        f"models/mart/m{i}.sql": f"with {cte} select * from j"
        for i, (cte, _, _) in enumerate(EDGE_CASES)
    }
    model_fields = [
        row
        for i in range(len(EDGE_CASES))
        for row in columns(f"m{i}", L="ID AMOUNT", R="ID PCT FEE")
    ]
    inputs.add(workspace_files=snapshot(1, "r1", sql_files), model_fields=model_fields)
    edges = lineage_from_sql(spark, inputs.path, output_dir).collect()
    unresolved = spark.read.csv(f"{output_dir}/unresolved/*", header=True).collect()
    for i, (cte, expected_sources, expected_reasons) in enumerate(EDGE_CASES):
        assert (
            sources_by_field(edge for edge in edges if edge.model == f"m{i}")
            == expected_sources
        ), cte
        assert {
            row.reason for row in unresolved if row.model == f"m{i}"
        } == expected_reasons, cte
