import csv
import io
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from furrow.session import default_settings, get_shared_folder
from furrow.sources.csv_files import (
    read_csv,
    with_line_numbers,
    write_csv,
    write_single_csv,
)
from furrow.sources.csv_records import SPLIT_COLUMNS
from furrow.sources.folders import Folder
from furrow.sources.stored_table import StoredTable
from furrow.sources.tables import read_path, create_small_dataframe, write_parquet
from tests.support import assert_same_rows, read_csv_lines, get_physical_plan


def make_key_value_df(spark, **values):
    return create_small_dataframe(spark, list(values.items()), "key string, value int")


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    names = [
        " padded ",
        'say "hi"',
        "a,b",
        "two\nlines",
        "a\rb",
        "a\r\nb",
        "back\\slash",
        "É\xa0",
        "NA",
        "#1",
        None,
    ]
    df = create_small_dataframe(
        spark,
        [(name, str(n)) for n, name in enumerate(names)],
        "name string, number string",
    )
    write_csv(df, str(tmp_path / "out"))
    assert_same_rows(read_path(spark, str(tmp_path / "out")), df)


@pytest.mark.usefixtures("spread_out")
def test_write_csv_sorts_across_part_files_and_overwrites_previous_output(
    spark, tmp_path
):
    write_csv(spark.range(500, 600), str(tmp_path / "out.csv"))
    write_csv(spark.range(99, -1, -1), str(tmp_path / "out.csv"), sort_by=["id"])
    assert read_csv_lines(tmp_path / "out.csv") == ["id", *map(str, range(100))]


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize("note", ['"one, ""line"""', '2" hail', '"two\nlines"'])
def test_line_numbers_follow_file_order_across_splits(spark, tmp_path, note):
    for filename, numbers in {"b.csv": range(501, 551), "a.csv": range(1, 501)}.items():
        (tmp_path / filename).write_text(
            "number,note\n" + "".join(f"{number},{note}\n" for number in numbers)
        )
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        df = read_csv(spark, str(tmp_path), keep_split=True).drop("note")
        assert df.select(F.spark_partition_id()).distinct().count() > 1
        assert ("Exchange" not in get_physical_plan(df)) and df.select(
            SPLIT_COLUMNS
        ).distinct().count() > 5
        assert_same_rows(
            with_line_numbers(df), [(str(number), number) for number in range(1, 551)]
        )


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize("split_bytes", ["150", "128m"])
@pytest.mark.parametrize(
    "has_breaks", [False, True], ids=["a record on each line", "line breaks in fields"]
)
def test_read_csv_matches_stdlib_parser_at_any_split_size(
    spark, tmp_path, split_bytes, has_breaks
):
    rng, line_endings = random.Random(1), ["\n", "\r\n", "\r\n\n"]
    fields = [
        "é",
        "",
        '2" hail',
        '"a,b"',
        '""',
        '"say ""hi"""',
        '"closed"after',
        ' "padded',
        "x",
    ]
    if has_breaks:
        fields += [
            '"a\nb"',
            '"\r\n"',
            '"\n"",""\n"',
            '"' + "long\n" * 90 + '"',
            '"a\rb"',
        ]
        line_endings += ["\r", "\nA,B,C\n"]
    lines = (
        ",".join(rng.choices(fields, k=rng.randint(2, 4))) + rng.choice(line_endings)
        for _ in range(80)
    )
    text = "A,B,C\r\n" + "".join(lines) + "no,line,end"
    (tmp_path / "export.csv").write_bytes(text.encode("utf-8-sig"))
    _, *records = filter(None, csv.reader(io.StringIO(text, newline="")))
    expected = [
        (*(field or None for field in [*record, ""][:3]), line_no)
        for line_no, record in enumerate(records, 1)
    ]
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        assert_same_rows(
            with_line_numbers(read_csv(spark, str(tmp_path), keep_split=True)), expected
        )


@pytest.mark.parametrize(
    ("other", "complaint"),
    [("B,A\n1,2", "different headers"), ('A,B\n"1,2\n3,4', "quoted")],
)
def test_read_csv_rejects_mismatched_headers_and_unclosed_quotes(
    spark, tmp_path, other, complaint
):
    (tmp_path / "a.csv").write_text("A,B\n1,2")
    (tmp_path / "b.csv").write_text(other)
    with pytest.raises(ValueError, match=complaint):
        read_csv(spark, str(tmp_path))


@pytest.mark.parametrize("header", ["Year,State", '"Year","State"'])
def test_reads_csv_with_byte_order_mark(spark, tmp_path, header):
    (tmp_path / "export.csv").write_bytes(
        f"{header}\r\n2020,A\r\n\r\n2021\r\n".encode("utf-8-sig")
    )
    df = read_path(spark, str(tmp_path / "export.csv"))
    assert df.columns == ["Year", "State"]
    assert_same_rows(df, [("2020", "A"), ("2021", None)])


@pytest.mark.parametrize("write", [write_csv, write_parquet])
def test_write_does_not_overwrite_unrelated_files(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"

    spark.range(1).write.parquet(str(tmp_path / "table"))
    with pytest.raises(FileExistsError, match="part-0"):
        write(spark.range(1), str(tmp_path / "table"))


@pytest.mark.parametrize("name", [".git", "_commits"])
def test_write_does_not_overwrite_hidden_files(spark, tmp_path, name):
    (tmp_path / name).write_text("keep me")
    with pytest.raises(FileExistsError, match=name):
        write_parquet(spark.range(1), str(tmp_path))
    assert (tmp_path / name).read_text() == "keep me"


def test_add_note_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "notes"))
    folder.add_note("one", {"text": "é"})
    with pytest.raises(FileExistsError):
        folder.add_note("one", {})
    assert (folder.names(), folder.read_note("one")) == (["one"], {"text": "é"})


def test_stored_table_merges_changes_in_commit_order(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["key"], max_changes=3)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(make_key_value_df(spark, a=1, b=1))
    initial_df = table.read()
    table.upsert(make_key_value_df(spark, b=2, c=2))
    table.append(make_key_value_df(spark, d=3))
    table.upsert(make_key_value_df(spark, c=None, d=4))
    assert_same_rows(table.read(), make_key_value_df(spark, a=1, b=2, c=None, d=4))
    assert table.unused_folders() == []

    table.upsert(make_key_value_df(spark, a=5), {"step": 5})
    assert len(table.unused_folders()) == 5
    assert table.progress() == {"step": 5}
    assert_same_rows(
        spark.read.parquet(table.compact()),
        make_key_value_df(spark, a=5, b=2, c=None, d=4),
    )
    assert_same_rows(initial_df, make_key_value_df(spark, a=1, b=1))


def test_compacts_small_changes_without_rewriting_snapshot(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["key"], max_changes=2)
    table.replace(
        spark.range(20_000).select(
            F.col("id").cast("string").alias("key"), F.lit(0).alias("value")
        )
    )
    (snapshot_path,) = (tmp_path / "data").iterdir()
    table.upsert(make_key_value_df(spark, a=1, **{"7": 1}))
    table.append(make_key_value_df(spark, b=2, c=2))
    table.upsert(make_key_value_df(spark, a=3, c=3), {"step": 3})
    assert (
        len(table.unused_folders()) == 3
        and str(snapshot_path) not in table.unused_folders()
    )
    assert_same_rows(
        table.read().filter("value > 0"), [("7", 1), ("a", 3), ("b", 2), ("c", 3)]
    )
    assert (table.read().count(), table.progress()) == (20_003, {"step": 3})


def test_failed_write_leaves_stored_table_unchanged(spark, tmp_path, monkeypatch):
    table = StoredTable(spark, str(tmp_path), ["key"])
    table.replace(make_key_value_df(spark, a=1), {"step": 1})
    with pytest.raises(Exception, match="executor lost"):
        table.upsert(
            spark.range(1).select(
                F.lit("a").alias("key"), F.raise_error("executor lost").cast("int")
            )
        )
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Folder, "add_note")
        table.upsert(make_key_value_df(spark, a=2), {"step": 2})
    assert_same_rows(table.read(), [("a", 1)])
    assert table.progress() == {"step": 1}

    table.upsert(make_key_value_df(spark, a=2))
    assert_same_rows(table.read(), [("a", 2)])


def test_commit_cost_does_not_grow_with_commit_history(spark, tmp_path, monkeypatch):
    table = StoredTable(spark, str(tmp_path), ["key"])
    exists_calls = []
    table.replace(make_key_value_df(spark, a=1))
    original_exists = Folder.exists
    monkeypatch.delattr(Folder, "names")
    monkeypatch.setattr(
        Folder, "exists", lambda *args: exists_calls.append(1) or original_exists(*args)
    )

    def count_exists_calls_in_next_commit(num_commits):
        for version in range(len(list(tmp_path.glob("commits/*.json"))), num_commits):
            (tmp_path / f"commits/{version:010d}.json").write_text(
                (tmp_path / "commits/0000000000.json").read_text()
            )
        table.progress()
        exists_calls.clear()
        table.upsert(make_key_value_df(spark, a=num_commits))
        return len(exists_calls)

    assert count_exists_calls_in_next_commit(10) == count_exists_calls_in_next_commit(
        1000
    )
    assert_same_rows(StoredTable(spark, str(tmp_path), ["key"]).read(), [("a", 1000)])


def test_writer_deletes_only_its_own_superseded_folders(spark, tmp_path):
    StoredTable(spark, str(tmp_path), ["key"]).replace(make_key_value_df(spark, a=0))
    table = StoredTable(spark, str(tmp_path), ["key"], keep_versions=2)
    for value in range(1, 5):
        table.replace(make_key_value_df(spark, a=value))
    assert sorted(
        int(folder.name[:10]) for folder in (tmp_path / "data").iterdir()
    ) == [0, 3, 4]
    for value in range(5, 8):
        table.upsert(make_key_value_df(spark, b=value))
    assert_same_rows(table.read(), [("a", 4), ("b", 7)])


def test_fingerprint_detects_edit_with_same_file_size(spark, tmp_path):
    (tmp_path / "part.csv").write_text("177")
    original_fingerprint = Folder(spark, str(tmp_path)).fingerprint()
    assert Folder(spark, str(tmp_path)).fingerprint() == original_fingerprint
    (tmp_path / "part.csv").write_text("199")
    assert Folder(spark, str(tmp_path)).fingerprint() != original_fingerprint


def test_shared_folder_uses_configured_checkpoint_dir(spark):
    assert Path(spark.conf.get("spark.checkpoint.dir")).as_posix() in get_shared_folder(
        spark
    )


def test_default_settings_respect_session_config_and_revert_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.streaming.minBatchesToRetain"
    original_value = spark.conf.get(configured_key)
    with default_settings(spark, {configured_key: "77", unset_key: "7"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            original_value,
            "7",
        )
    assert spark.conf.get(unset_key, None) is None


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_write_single_csv_does_not_overwrite_unrelated_file(spark, tmp_path):
    (tmp_path / "notes.csv").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_single_csv(spark.range(1), str(tmp_path / "notes.csv"), ["id"])
    assert (tmp_path / "notes.csv").read_text() == "keep me"
