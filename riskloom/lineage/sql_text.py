"""Extract lineage directly from the templated SQL in model files.

Each file is tokenized, and window functions assign every token to a step (CTE), clause and select item.
This yields the same items as ``model_fields``, from which edges are built as usual. All windows are
partitioned by file, so each file is shuffled once and no task needs more than one file at a time.

Supports chained CTEs with column lists, joins, unions, wildcards, and arbitrarily nested expressions.
This is not a full SQL parser and does not guess: subqueries, wildcards with modifiers, and unresolved or
ambiguous column references produce no edge, and are reported with their file, step and reason instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    bool_or,
    coalesce,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    explode_outer,
    first,
    get,
    inline,
    lag,
    last,
    lead,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    right,
    row_number,
    rtrim,
    size,
    split,
    struct,
    translate,
    try_element_at,
    upper,
    when,
)
from pyspark.sql.functions import col

from riskloom.functions.labels import first_match, binary_flag
from riskloom.governance.snapshots import is_model_file, model_name
from riskloom.lineage.edges import (
    EDGE,
    MODEL,
    model_items,
    passed_on,
    step_fields,
    write_edges,
)
from riskloom.operators.skew import adaptive_skew_join, repartition_for_compute
from riskloom.sources.scratch import materialize, create_scratch_dir
from riskloom.sources.sinks import write_report
from riskloom.sources.tables import InputTables, union_by_name

# Step name for a model's final SELECT, unless it is just a passthrough of the last step.
FINAL_STEP = "FINAL_SELECT"

_FILE_KEYS = [*MODEL, "file_path"]

# SQL keywords that start a clause, plus other keywords that are never treated as column or table names.
_CLAUSES = (
    "SELECT FROM WHERE GROUP HAVING QUALIFY WINDOW ORDER UNION INTERSECT EXCEPT".split()
)
_KEYWORDS = _CLAUSES + """
    ALL AND AS ASC BETWEEN BY CASE CROSS CURRENT CURRENT_DATE CURRENT_TIMESTAMP DESC DISTINCT ELSE END FALSE FIRST
    FOLLOWING FULL ILIKE IN INNER INTERVAL IS JOIN LAST LEFT LIKE LIMIT NOT NULL NULLS ON OR OUTER OVER PARTITION
    PRECEDING RANGE RIGHT ROW ROWS THEN TRUE UNBOUNDED USING WHEN WITH
""".split()

# Functions that take a date part as their first argument, and the recognized date parts.
_DATE_FUNCTIONS = "DATEADD DATEDIFF DATE_PART DATE_TRUNC EXTRACT TIMEADD TIMEDIFF TIMESTAMPADD TIMESTAMPDIFF".split()
_DATE_PARTS = """
    YEAR QUARTER MONTH WEEK DAY DAYOFWEEK DAYOFYEAR DOW DOY HOUR MINUTE SECOND MILLISECOND MICROSECOND NANOSECOND EPOCH
""".split()

_TABLE_TEMPLATE_PATTERN = r"""\{\{\s*(?:source|ref)\s*\((?:\s*['"][^'"]*['"]\s*,)?\s*['"]([^'"]*)['"]\s*\)\s*\}\}"""
_IGNORED_PATTERN = r"--[^\n]*+|/\*.*?\*/|\{\{.*?\}\}|\{%.*?%\}|\{#.*?#\}"
_IDENTIFIER_PATTERN = r'(?:"[^"]*+"|[\p{L}_][\p{L}\p{N}_$]*+)'
_LITERAL_PATTERN = r"'(?:[^']++|'')*+'|[0-9][0-9.]*+(?:[eE][+-]?[0-9]++)?"
_TOKEN_PATTERN = rf"(?s){_IGNORED_PATTERN}|({_LITERAL_PATTERN}|{_IDENTIFIER_PATTERN}(?:\.(?:{_IDENTIFIER_PATTERN}|\*))*+|::|[^\s;])"


def _tokenize(model_files_df: DataFrame) -> DataFrame:
    """Return one row per uppercased token, with its adjacent tokens and parenthesis nesting ``depth``."""
    sql_text = regexp_replace("file_content", _TABLE_TEMPLATE_PATTERN, '"$1"')
    exploded_tokens = posexplode(
        regexp_extract_all(upper(sql_text), lit(_TOKEN_PATTERN), 1)
    ).alias("position", "token")
    tokens_df = (
        repartition_for_compute(model_files_df, *_FILE_KEYS)
        .select(*_FILE_KEYS, exploded_tokens)
        .filter(col("token") != "")
    )
    token = col("token")
    file_window = Window.partitionBy(_FILE_KEYS).orderBy("position")
    flagged_df = tokens_df.withColumn(
        "is_name", token.rlike(r'\A["\p{L}_]') & ~token.isin(_KEYWORDS)
    )
    return flagged_df.withColumns(
        {
            "depth": F.sum(binary_flag(token == "(") - binary_flag(token == ")")).over(
                file_window
            ),
            "before": lag(token, 1, "").over(file_window),
            "second_before": lag(token, 2, "").over(file_window),
            "follows_name": lag("is_name", 1, False).over(file_window),
            "after": lead(token, 1, "").over(file_window),
            "precedes_name": lead("is_name", 1, False).over(file_window),
            "second_after": lead(token, 2, "").over(file_window),
        }
    )


def _place(tokens_df: DataFrame) -> DataFrame:
    """Annotate each token with its ``step``, ``clause``, ``select_no`` and ``item_no``.

    A step's column list gets the pseudo-clause NAMES, and any other tokens before its first SELECT get AS.
    """
    token = col("token")
    is_top_level = col("depth") == 0
    file_window = Window.partitionBy(_FILE_KEYS).orderBy("position")
    has_column_list = (col("after") == "(") & col("before").isin(
        "WITH", "RECURSIVE", ","
    )
    has_cte_body = (col("after") == "AS") & (col("second_after") == "(")
    in_final_select = bool_or(is_top_level & (token == "SELECT")).over(file_window)
    starts_step = is_top_level & col("is_name") & (has_column_list | has_cte_body)
    step = when(in_final_select, FINAL_STEP).otherwise(
        last(when(starts_step, _name_part_from_end(token)), True).over(file_window)
    )

    in_cte = col("step") != FINAL_STEP
    is_outermost = col("depth") == binary_flag(in_cte)
    continues_item = concat_ws(" ", right(col("before"), lit(1)), token) == "* EXCEPT"
    continues_item |= (token == "FROM") & (col("before") == "DISTINCT")
    starts_clause = is_outermost & token.isin(_CLAUSES) & ~continues_item
    starts_clause |= in_cte & is_top_level & (token == "AS")
    clause = first_match([(starts_clause, token), (in_cte & starts_step, "NAMES")])
    return (
        tokens_df.withColumn("step", step)
        .withColumns(
            {
                "is_outermost": is_outermost,
                "clause": last(clause, ignorenulls=True).over(file_window),
                "select_no": count_if(
                    starts_clause & (token == "SELECT") | in_cte & starts_step
                ).over(file_window),
                "item_no": count_if(is_outermost & token.isin("SELECT", ","))
                .over(file_window)
                .cast("int"),
            }
        )
        .filter(col("step").isNotNull() & (~is_top_level | ~in_cte))
    )


def _name_part_from_end(identifier: Column, position: int = 1) -> Column:
    return try_element_at(split(translate(identifier, '"', ""), r"\."), lit(-position))


def parse_select_items(model_files_df: DataFrame) -> DataFrame:
    """Parse select items from rows with ``workspace_id``, ``model``, ``file_path`` and ``file_content``.

    ``uses`` lists the columns an item references, each with its candidate sources. An item that cannot be
    traced has a ``problem`` instead.
    """
    items_df = _assign_item_names(
        _aggregate_select_items(_with_source_tables(_place(_tokenize(model_files_df))))
    )
    is_star = col("star_sources").isNotNull()
    naming_rules = [
        (is_star & col("is_renamed"), "renamed wildcard"),
        (~is_star & col("field_name").isNull(), "no name"),
    ]
    validated_df = items_df.withColumn(
        "problem", coalesce("problem", first_match(naming_rules))
    )
    return _drop_passthrough_select(validated_df).select(
        *_FILE_KEYS,
        "item_no",
        "step",
        when(is_star, "star").otherwise("field").alias("kind"),
        "field_name",
        explode_outer(when(col("problem").isNull(), col("star_sources"))).alias(
            "star_source"
        ),
        when(col("problem").isNull(), col("uses")).alias("uses"),
        "problem",
    )


def _with_source_tables(tokens_df: DataFrame) -> DataFrame:
    """Return select-item tokens with the source ``tables`` of their SELECT and a ``reads_subquery`` flag."""
    token = col("token")
    next_token = col("after")
    in_from = col("clause") == "FROM"
    is_table = (
        in_from
        & col("is_name")
        & col("is_outermost")
        & col("before").isin("FROM", "JOIN", ",")
        & (next_token != "(")
    )
    alias = _name_part_from_end(
        first_match(
            [
                (next_token == "AS", col("second_after")),
                (col("precedes_name"), next_token),
            ],
            token,
        )
    )
    table_ref = when(
        is_table, struct(alias.alias("alias"), _name_part_from_end(token).alias("name"))
    )
    is_derived_table = (
        in_from
        & (token == "(")
        & (col("before").isin("FROM", "JOIN", ",") | (next_token == "SELECT"))
    )
    is_nested_select = (token == "SELECT") & col("clause").isin(
        "AS", "UNION", "INTERSECT", "EXCEPT"
    )

    select_window = Window.partitionBy(*_FILE_KEYS, "select_no")
    filtered_df = tokens_df.filter(
        is_table
        | is_derived_table
        | is_nested_select
        | col("clause").isin("SELECT", "NAMES")
    )
    source_columns = {
        "tables": collect_list(table_ref).over(select_window),
        "reads_subquery": bool_or(is_derived_table).over(select_window),
    }
    return filtered_df.withColumns(source_columns).filter(~in_from)


def _aggregate_select_items(tokens_df: DataFrame) -> DataFrame:
    token = col("token")
    prev_token = col("before")
    next_token = col("after")
    name = _name_part_from_end(token)
    qualifier = _name_part_from_end(token, 2)
    matching_tables = F.filter(
        "tables",
        lambda table: qualifier.isNull()
        | qualifier.isin(table["alias"], table["name"]),
    )["name"]
    is_self_reference = (size(matching_tables) == 0) & (qualifier == col("step"))
    sources = when(is_self_reference, array("step")).otherwise(
        array_distinct(matching_tables)
    )

    starts_item = col("is_outermost") & prev_token.isin(
        "SELECT", "DISTINCT", "ALL", ","
    )
    ends_item = col("is_outermost") & next_token.isin(",", ")", "", *_CLAUSES)
    follows_value = (
        col("follows_name")
        | prev_token.isin(")", "END", "NULL")
        | prev_token.rlike(r"\A[0-9']")
    )
    is_alias = ends_item & (
        (prev_token == "AS")
        | (col("is_name") & (follows_value | (col("clause") == "NAMES")))
    )
    is_star = token.endswith(".*") | ((token == "*") & starts_item)
    expects_date_part = col("second_before").isin(*_DATE_FUNCTIONS, "INTERVAL")
    is_date_part = expects_date_part & rtrim(token, lit("S")).isin(_DATE_PARTS)
    is_non_column = (
        is_star
        | is_alias
        | is_date_part
        | (next_token == "(")
        | next_token.startswith("'")
        | prev_token.isin("AS", "::")
    )
    is_column = col("is_name") & ~is_non_column

    # If FROM has both a table and a subquery, resolving an unqualified column requires the table's schema.
    is_unambiguous = (size(sources) == 1) & (
        qualifier.isNotNull() | ~col("reads_subquery")
    )
    ref_fields = {
        "source_field": name,
        "prefix": qualifier,
        "sources": sources,
        "is_certain": is_unambiguous,
    }
    column_ref = struct(
        *[value.alias(field_name) for field_name, value in ref_fields.items()]
    )
    problem_rules = [
        ((token == "SELECT") & ~col("is_outermost"), "subquery"),
        (
            is_star & ((size(sources) == 0) | (token == "*") & col("reads_subquery")),
            "subquery",
        ),
        (is_star & (~ends_item | (next_token == "EXCEPT")), "modified wildcard"),
    ]
    return tokens_df.groupBy(*_FILE_KEYS, "step", "select_no", "item_no", "clause").agg(
        F.max(when(is_alias | (is_column & starts_item & ends_item), name)).alias(
            "field_name"
        ),
        collect_set(when(is_column, column_ref)).alias("uses"),
        F.max(when(is_star & starts_item, sources)).alias("star_sources"),
        F.max(first_match(problem_rules)).alias("problem"),
    )


def _assign_item_names(items_df: DataFrame) -> DataFrame:
    """Name items by position from the step's column list, falling back to the first SELECT of a union."""
    ordinal = row_number().over(
        Window.partitionBy(*_FILE_KEYS, "select_no").orderBy("item_no")
    )
    positional_name = first("field_name").over(
        Window.partitionBy(*_FILE_KEYS, "step", "place").orderBy("select_no")
    )
    name_columns = {
        "field_name": coalesce(positional_name, "field_name"),
        "is_renamed": positional_name.isNotNull(),
    }
    return (
        items_df.withColumn("place", ordinal)
        .withColumns(name_columns)
        .filter(col("clause") != "NAMES")
    )


def _drop_passthrough_select(items_df: DataFrame) -> DataFrame:
    """Drop a final SELECT that is just ``SELECT *`` from one of the file's steps, since it adds no lineage."""
    is_final = col("step") == FINAL_STEP
    file_window = Window.partitionBy(_FILE_KEYS)
    is_single_step_star = arrays_overlap(
        "star_sources", collect_set("step").over(file_window)
    ) & (size("star_sources") == 1)
    is_passthrough = (
        is_final
        & (count_if(is_final).over(file_window) == 1)
        & is_single_step_star
        & col("problem").isNull()
    )
    return items_df.withColumn("is_plain", is_passthrough).filter(
        "is_plain IS NOT TRUE"
    )


def _resolve_column_sources(items_df: DataFrame, fields_df: DataFrame) -> DataFrame:
    """Return one row per column reference with its ``source_step``, or a ``problem`` if it is unknown or ambiguous."""
    refs_df = items_df.select(
        *_FILE_KEYS, "step", "item_no", "field_name", inline("uses")
    )
    is_resolved = col("is_certain") & col("prefix").isNotNull()
    resolved_df = refs_df.filter(is_resolved).withColumn(
        "source_step", col("sources")[0]
    )

    # An unqualified name may also be a lateral column alias defined by an earlier item in the same step.
    grouped_fields = items_df.filter(col("kind") == "field").groupBy(
        *MODEL, "step", col("field_name").alias("source_field")
    )
    definitions_df = grouped_fields.agg(F.min("item_no").alias("defined_at"))
    source_fields_df = fields_df.selectExpr(
        *MODEL, "step AS candidate", "field_name AS source_field", "true AS has_it"
    )
    candidates_df = refs_df.filter(~is_resolved).withColumn(
        "candidate", explode_outer("sources")
    )
    joined_df = adaptive_skew_join(
        candidates_df, source_fields_df, [*MODEL, "candidate", "source_field"], "left"
    )
    matches_df = joined_df.groupBy(refs_df.columns).agg(
        collect_set(when(col("has_it"), col("candidate"))).alias("having")
    )

    match_count = size("having")
    is_lateral_alias = col("prefix").isNull() & (col("defined_at") < col("item_no"))
    fallback_source = first_match(
        [(is_lateral_alias, col("step")), (col("is_certain"), get("sources", 0))]
    )
    source = first_match(
        [(match_count == 1, get("having", 0)), (match_count == 0, fallback_source)]
    )
    problem = first_match(
        [
            (match_count > 1, "fits several sources"),
            (source.isNull(), "fits no known source"),
        ]
    )
    lookup_results_df = adaptive_skew_join(
        matches_df, definitions_df, [*MODEL, "step", "source_field"], "left"
    )
    return union_by_name(
        [
            resolved_df,
            lookup_results_df.withColumns({"source_step": source, "problem": problem}),
        ]
    ).select(
        *_FILE_KEYS, "step", "field_name", "source_step", "source_field", "problem"
    )


def lineage_from_sql(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the lineage table from every workspace's current model files, and write it as CSV.

    ``model_fields`` is used only for the columns of a model's source tables, which its SQL does not list.
    Untraceable items are written to ``unresolved``. Only constants produce an edge without a source.
    """
    tables = InputTables(spark, data_dir)
    output_dir = output_dir or create_scratch_dir(spark, "lineage")
    snapshots_df = tables.read("workspace_files")
    latest_runs_df = snapshots_df.groupBy("workspace_id").agg(
        F.max("run_id").alias("run_id")
    )
    model_files_df = adaptive_skew_join(
        snapshots_df.filter(is_model_file()),
        latest_runs_df,
        latest_runs_df.columns,
        "left_semi",
    )
    items_df = materialize(
        parse_select_items(model_files_df.withColumn("model", model_name()))
    )
    fields_df = materialize(
        step_fields(
            union_by_name(
                [items_df, model_items(tables).filter(col("kind") == "column")]
            )
        )
    )
    refs_df = materialize(_resolve_column_sources(items_df, fields_df))

    problems_df = union_by_name([items_df, refs_df]).filter(col("problem").isNotNull())
    unresolved_df = problems_df.select(
        *_FILE_KEYS,
        "step",
        "field_name",
        "source_field",
        col("problem").alias("reason"),
    )
    write_report(unresolved_df.distinct(), f"{output_dir}/unresolved", "csv")
    constants_df = items_df.filter((col("kind") == "field") & (size("uses") == 0))
    explicit_edges_df = union_by_name(
        [refs_df.filter(col("problem").isNull()), constants_df]
    )
    return write_edges(
        explicit_edges_df.select(EDGE).union(passed_on(fields_df)).distinct(),
        output_dir,
    )
