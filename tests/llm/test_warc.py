import gzip
import hashlib
import io
from datetime import datetime, timezone

import pytest

from furrow.llm import queries
from furrow.llm.warc_reader import _read_frame_at, read_archives
from furrow.llm.warc_writer import write_archives
from tests.llm.support import PAGE_SCHEMA, generate_text, table
from tests.support import assert_same_rows, collect_tuples

NOON = datetime(2026, 1, 1, 12, tzinfo=timezone.utc)


def record(block):
    header = (
        b"WARC/1.0\r\nwarc-type: resource\r\nNote: one\r\n two\r\nContent-Length: %d\r\n\r\n"
        % len(block)
    )
    return header + block + b"\r\n\r\n"


@pytest.mark.parametrize("range_bytes", [None, 333])
def test_archives_nested_in_payloads_are_not_parsed_as_records(
    spark, tmp_path, range_bytes
):
    expected = []
    # Compression level 0 stores a nested gzip archive verbatim, so its records look like top-level records.
    for name, encode_record in {
        "a b.warc": record,
        "c.warc.gz": lambda block: gzip.compress(record(block), 0),
    }.items():
        nested_archive = b"".join(encode_record(b"decoy %d" % n) for n in range(12))
        blocks = [
            b"",
            nested_archive,
            b"WARC/1.1\r\n" * 9,
            record(b"ends with its host")[:-4],
            bytes(range(256)),
            b"last",
        ]
        members = [encode_record(block) for block in blocks]
        (tmp_path / name).write_bytes(b"".join(members))
        expected += [
            (len(b"".join(members[:n])), "resource", "one two", block)
            for n, block in enumerate(blocks)
        ]
    records_df = read_archives(spark, str(tmp_path), range_bytes)
    assert_same_rows(
        records_df.select("offset", "record_type", "fields.note", "payload"), expected
    )


def test_non_warc_gzip_is_not_fully_decompressed():
    compressed = gzip.compress(bytes(2**26), 1)
    stream = io.BytesIO(compressed)
    assert (
        _read_frame_at(stream, "a.warc.gz", 0, len(compressed), with_block=False)
        is None
    )
    assert stream.tell() < len(compressed) / 10


def test_corrupt_records_are_reported_as_damaged(spark, tmp_path):
    # These files are corrupted on purpose.
    valid_record = record(b"x" * 50)
    gzip_record = gzip.compress(record(b"y"))
    files = {
        "cut.warc": valid_record * 2 + valid_record[:-9],
        "junk.warc": b"junk" + valid_record,
        "cut.gz": gzip_record + gzip_record[:-3],
        "none": b"",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    expected_valid = [(offset, "resource") for offset in (0, 0, len(valid_record))]
    expected_damaged = [
        (offset, "damaged") for offset in (0, 2 * len(valid_record), len(gzip_record))
    ]
    assert_same_rows(
        read_archives(spark, str(tmp_path), 200).select("offset", "record_type"),
        expected_valid + expected_damaged,
    )


def test_written_record_conforms_to_warc_spec(spark, tmp_path):
    pages_df = table(spark, [(7, "http://example.org/a\r\nb", "é")], PAGE_SCHEMA)
    for compress in (False, True):
        write_archives(pages_df, str(tmp_path / str(compress)), NOON, compress=compress)
    digest = hashlib.sha256("é".encode()).hexdigest()
    expected = (
        f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:7:2026-01-01T12:00:00Z:{digest}>\r\n"
        "WARC-Date: 2026-01-01T12:00:00Z\r\nWARC-Target-URI: http://example.org/a%0D%0Ab\r\n"
        f"WARC-Payload-Digest: sha256:{digest}\r\nContent-Type: application/http; msgtype=response\r\n"
        "Content-Length: 80\r\n\r\n"
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 2\r\n\r\né\r\n\r\n"
    )
    (plain_path,), (gzip_path,) = tmp_path.glob("*/*.warc"), tmp_path.glob(
        "*/*.warc.gz"
    )
    assert (
        plain_path.read_bytes()
        == gzip.decompress(gzip_path.read_bytes())
        == expected.encode()
    )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(tmp_path), NOON)


@pytest.mark.usefixtures("spread_out")
def test_pages_round_trip_and_duplicates_become_revisit_records(spark, tmp_path):
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    long_html = generate_text(1, 400_000) + record(b"decoy").decode()
    responses = [
        (1, None),
        (2, ""),
        (3, below_threshold),
        (4, below_threshold),
        (-5, at_threshold),
        (-5, at_threshold),
        (None, at_threshold),
        (6, long_html),
    ]
    revisits = [(7, long_html, 6), *((n, at_threshold, -5) for n in range(10, 300))]
    rows = [(page_id, None, html) for page_id, html, *_ in revisits + responses]
    table(spark, rows, PAGE_SCHEMA).repartition(3).write.parquet(
        str(tmp_path / "pages.parquet")
    )

    def make_expected_row(page_id, html, original_id=None):
        payload = (html or "").encode()
        record_type = "response" if original_id is None else "revisit"
        return (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            record_type,
            original_id,
        )

    assert_same_rows(
        queries.archived_pages(spark, str(tmp_path)),
        [make_expected_row(*row) for row in responses + revisits],
    )


def test_empty_input_produces_no_files_or_records(spark, tmp_path):
    assert (
        collect_tuples(
            write_archives(table(spark, [], PAGE_SCHEMA), str(tmp_path / "out"), NOON)
        )
        == []
    )
    assert collect_tuples(read_archives(spark, str(tmp_path / "out"))) == []
