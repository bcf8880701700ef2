"""Reports that can be expressed in SQL must exactly match their reference queries."""

import duckdb
import pytest
from pyspark.sql.functions import col, when

from riskloom.llm import queries
from tests.compare import assert_matches_statement

TABLES = {
    "documents": "from '{0}'",
    "labels": "from '{0}'",
    # The sample tables have no near-duplicate vectors or duplicate pages, so derive some from the existing rows.
    "embeddings": """
        from '{0}' union all
        select vec_id + 10000 * step, list_transform(embedding, lambda x: (x + 0.03 * step)::float), label
        from '{0}', range(1, 4) as steps(step) where vec_id % 25 = 0
    """,
    "pages": "from '{0}' union all select page_id + 10000, upper(url), if(page_id % 2 = 0, html, null) from '{0}'",
}


@pytest.fixture(scope="module")
def folder(small_dir, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    for name, query in TABLES.items():
        duckdb.sql(query.format(f"{small_dir}/{name}.parquet")).write_parquet(
            f"{path}/{name}.parquet"
        )
    return str(path)


@pytest.mark.parametrize(
    "report",
    [
        queries.near_duplicate_documents,
        queries.near_duplicate_embeddings,
        queries.nearest_vectors,
        queries.archived_pages,
    ],
)
def test_report_matches_reference_sql(spark, folder, report):
    assert_matches_statement(report(spark, folder), report.__name__, folder)


def test_matching_rules_determine_url_verdicts(spark, folder):
    verdicts_df = queries.url_verdicts(spark, folder)
    rule_verdict = when(col("rule").isNotNull(), col("verdict")).alias("verdict")
    assert_matches_statement(
        verdicts_df.select("page_id", "host", "path", "rule", rule_verdict),
        "fitting_url_rules",
        folder,
    )
    assert {row.verdict for row in verdicts_df.collect()} == {"allow", "block"}


def test_deleting_removed_spans_reproduces_output_text(spark, folder):
    texts = dict(
        queries.read_table(spark, folder, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = queries.repeated_passages(spark, folder).collect()
    assert (
        len(rows) == len(texts)
        and 0 < sum(row.has_repeats for row in rows) < len(rows) / 2
    )
    for row in rows:
        text_bytes = bytearray(texts[row.doc_id].encode())
        assert len(text_bytes) - row.removed_bytes == len(row.text.encode())
        for start, stop in reversed(row.removed_spans):
            del text_bytes[start:stop]
        assert text_bytes.decode() == row.text
