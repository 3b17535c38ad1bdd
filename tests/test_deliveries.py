import csv
import io
import gzip
import os
import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest

from furrow.jobs.inputs import read_deliveries
from furrow.operators import deliveries
from furrow.sources.csv_files import read_delivery_folder
from furrow.sources.tables import create_small_dataframe
from tests.awkward_data import YIELD_FILES
from tests.support import TABLE_SCHEMAS, YIELD_SCHEMA, assert_same_rows, collect_tuples

START = datetime(2024, 1, 1)


def make_files_df(spark, contents):
    return create_small_dataframe(
        spark,
        [(n, f"{n}.csv", START, text) for n, text in enumerate(contents)],
        TABLE_SCHEMAS["yield_files"],
    )


def test_headers_are_matched_exactly(spark):
    expected = {
        '\ufeff\r\n"Value",Extra,State,Year\r\n1,2,3,4': (
            True,
            "",
            "Value|Extra|State|Year",
        ),
        'year, State,Value,"a,""b"""': (False, "Year|State", 'year| State|Value|a,"b"'),
        "Year,State,": (False, "Value", "Year|State|"),
        "\n\n": (False, "Year|State|Value", ""),
        None: (False, "Year|State|Value", ""),
    }
    header_checks_df = deliveries.check_headers(make_files_df(spark, expected)).orderBy(
        "file_id"
    )
    assert [row[2:] for row in collect_tuples(header_checks_df)] == list(
        expected.values()
    )


def test_records_round_trip_through_standard_csv_writer(spark):
    rng = random.Random(4)
    fragments = [
        "a",
        "É",
        "\U0001f33d",
        " ",
        ",",
        '"',
        "\n",
        "\r\n",
        "\\",
        "1",
        "NA",
        "null",
    ]
    contents, expected = [], []
    for file_id in range(60):
        header = rng.sample(["Year", "State", "Value", "Note"], 4)
        records = [
            ["".join(rng.choices(fragments, k=rng.randrange(4))) for _ in header]
            for _ in range(file_id % 9)
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        line_ending = rng.choice(["\n", "\r\n"])
        csv.writer(buffer, quoting=quoting, lineterminator=line_ending).writerows(
            [header, *records]
        )
        contents.append(buffer.getvalue())
        for record_no, record in enumerate(records, 1):
            fields = [record[header.index(name)] for name in ("Year", "State", "Value")]
            expected.append(
                (
                    file_id,
                    record_no,
                    *(None if f in deliveries.MISSING_TOKENS else f for f in fields),
                )
            )
    assert_same_rows(deliveries.scan_records(make_files_df(spark, contents)), expected)


def test_long_fields_and_large_files_are_not_truncated(spark):
    long_field = 'a ""b"",\n' * 20_000
    contents = [
        f'Year,State,Value\n1,"{long_field}",2',
        "Year,State,Value\n" + "1,A,2\n" * 30_000,
    ]
    records_df = deliveries.scan_records(make_files_df(spark, contents))
    assert records_df.count() == 30_001
    assert records_df.filter("file_id = 0").first().state == long_field.replace(
        '""', '"'
    )


def test_malformed_quoting_does_not_affect_other_files(spark):
    # The first file is corrupted on purpose.
    contents = [
        'Year,State,Value\n2020,"A,1\n2021,5" B,2',
        "Year,State,Value\n2020,C,3",
    ]
    assert collect_tuples(deliveries.scan_records(make_files_df(spark, contents)))[
        -1
    ] == (1, 1, "2020", "C", "3")


def test_folder_input_matches_table_input(spark, tmp_path):
    file_rows = [row for row in YIELD_FILES if row[3]]
    for _, name, _, content in file_rows:
        (tmp_path / name).write_bytes(content.encode())
        os.utime(tmp_path / name, (0, 86_400))
    folder_df = read_delivery_folder(spark, str(tmp_path))
    table_df = create_small_dataframe(spark, file_rows, TABLE_SCHEMAS["yield_files"])
    assert_same_rows(
        *(deliveries.scan_records(df, ["file_name"]) for df in (folder_df, table_df))
    )
    assert_same_rows(
        *(deliveries.check_headers(df).drop("file_id") for df in (folder_df, table_df))
    )
    assert collect_tuples(folder_df.select("received_at").distinct()) == [
        (datetime(1970, 1, 2),)
    ]


def test_reads_all_files_in_folder_and_breaks_ties_by_path(spark, tmp_path):
    names = ["a/rev.csv", "b/rev.csv", "c.csv.gz", "d+e.txt", "rev_3", "rev_4"]
    for value, name in enumerate(names):
        content = (
            f"Year,State,Value\n2020,A,{value}\n{2000 + value // 2},A,{value}".encode()
        )
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
        os.utime(tmp_path / name, (0, 86_400))
    (tmp_path / "notes.md").write_text("no table")
    files_df = read_deliveries(spark, str(tmp_path))
    assert files_df.select("file_id").distinct().count() == files_df.count() == 7
    assert collect_tuples(
        deliveries.get_rejected_files(files_df).select("file_name")
    ) == [("notes.md",)]
    empty_yields_df = deliveries.init_revised_yields(
        create_small_dataframe(spark, [], YIELD_SCHEMA)
    )
    latest_df = deliveries.get_newer_revisions(
        empty_yields_df, deliveries.extract_delivered_yields(files_df)
    )
    assert_same_rows(
        latest_df.select("year", "corn_yield_bu_acre"),
        [(2000, 1.0), (2001, 3.0), (2002, 5.0), (2020, 5.0)],
    )


def test_quoted_header_allows_newlines_but_requires_closing_quote(spark):
    contents = [
        '"a\r\n""b""",Year,State,Value\n0,2020,A,1',
        'Year,State,Value,"open\n2020,A,1',
        '2" x,Year\n"',
    ]
    actual = collect_tuples(
        deliveries.check_headers(make_files_df(spark, contents)).select(
            "accepted", "found_columns"
        )
    )
    assert actual == [
        (True, 'a\r\n"b"|Year|State|Value'),
        (False, ""),
        (False, '2" x|Year'),
    ]
    assert collect_tuples(deliveries.scan_records(make_files_df(spark, contents))) == [
        (0, 1, "2020", "A", "1")
    ]


def test_empty_file_in_folder_is_rejected(spark, tmp_path):
    (tmp_path / "late 100%.csv").write_text("Year,State,Value")
    (tmp_path / "cut off.csv").touch()
    header_checks_df = deliveries.check_headers(
        read_delivery_folder(spark, str(tmp_path))
    )
    assert_same_rows(
        header_checks_df.select("file_name", "accepted"),
        [("late 100%.csv", True), ("cut off.csv", False)],
    )


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize(
    "max_group_rows", [100, 1000], ids=["across tasks", "in one window"]
)
def test_revision_history_collapses_consecutive_duplicates_for_hot_key(
    spark, max_group_rows
):
    rng = random.Random(5)
    values = (
        [float(rng.randrange(3)) for _ in range(60)] + [7.0] * 150 + [1.0, 1.0, 2.0]
    )
    rows = [
        ("HOT", 2020, START + timedelta(days=n // 3), n, value)
        for n, value in enumerate(values)
    ]
    runs = [list(run) for _, run in groupby(rows, key=lambda row: row[4])]
    end_times = [run[0][2] for run in runs[1:]] + [None]
    expected = [
        ("HOT", 2020, version, run[0][4], run[0][3], run[0][2], end_time, len(run))
        for version, (run, end_time) in enumerate(zip(runs, end_times), 1)
    ]
    schema = "state string, year int, received_at timestamp_ntz, file_id long, corn_yield_bu_acre double"
    revisions_df = create_small_dataframe(spark, rng.sample(rows, len(rows)), schema)
    assert_same_rows(
        deliveries.build_revision_history(revisions_df, max_group_rows), expected
    )
