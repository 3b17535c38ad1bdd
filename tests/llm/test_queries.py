import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from furrow.llm import queries, statements
from furrow.llm.__main__ import main
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_classes, statements.NEAR_DUPLICATE_CLASSES_SQL),
        (queries.archived_pages, statements.ARCHIVED_PAGES_SQL),
    ],
    ids=["near duplicates", "archives"],
)
def test_query_matches_reference_sql_on_sample_data(spark, data_root, query, statement):
    conn = duckdb.connect()
    for table_name in ("documents", "pages"):
        conn.read_parquet(
            str(data_root / "sf0.01" / f"{table_name}.parquet")
        ).create_view(table_name)
    actual_df = query(spark, str(data_root / "sf0.01"))
    expected = conn.sql(statement)
    expected_types = [
        str(dtype).lower().replace("varchar", "string") for dtype in expected.types
    ]
    assert actual_df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(actual_df, expected.fetchall())


def load_fuzzed_table(data_root, data_dir, table_name, columns, fragments):
    """Write the sample table plus a null and fuzzed strings, and return a DuckDB connection with a view of it."""
    rng = random.Random(0)
    texts = [
        None,
        *("".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5_000)),
    ]
    fuzzed = pa.table([[-n for n in range(1, len(texts) + 1)], texts], columns)
    sample = pq.read_table(
        data_root / "sf0.01" / f"{table_name}.parquet", columns=columns
    ).cast(fuzzed.schema)
    pq.write_table(
        pa.concat_tables([sample, fuzzed, fuzzed[:50]]),
        data_dir / f"{table_name}.parquet",
    )
    conn = duckdb.connect()
    conn.read_parquet(str(data_dir / f"{table_name}.parquet")).create_view(table_name)
    return conn


def test_site_rules_match_reference_sql_on_sample_and_fuzzed_urls(
    spark, data_root, tmp_path
):
    fragments = [
        *":// :// ://WWW. example. example.com com .net / /en/ /es/ /fr ? # É İ @".split(),
        "\n",
    ]
    conn = load_fuzzed_table(
        data_root, tmp_path, "pages", ["page_id", "url"], fragments
    )
    verdicts_df = queries.url_verdicts(spark, str(tmp_path))
    actual_df = verdicts_df.selectExpr(
        "page_id", "host", "path", "rule", "IF(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_same_rows(actual_df, conn.sql(statements.SITE_RULINGS_SQL).fetchall())


def test_base_phrases_match_reference_sql_on_sample_and_fuzzed_texts(
    spark, data_root, tmp_path
):
    fragments = [
        "Under the ",
        "MIT_",
        "license",
        "Apache License, Version 2",
        "cc-BY ",
        "nc",
        *" \n\0.0É\xa0\u212a",
    ]
    conn = load_fuzzed_table(
        data_root, tmp_path, "documents", ["doc_id", "text"], fragments
    )
    expected = conn.sql(statements.BASE_PHRASE_POSITIONS_SQL)
    assert_same_rows(
        queries.license_findings(spark, str(tmp_path)).select(expected.columns),
        expected.fetchall(),
    )


def test_cli_writes_query_output(spark, data_root, tmp_path):
    main(
        [
            "url_verdicts",
            "--data-dir",
            str(data_root / "sf0.01"),
            "--output",
            str(tmp_path),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).select("verdict").distinct(),
        [("allow",), ("block",)],
    )
