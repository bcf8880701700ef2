import gzip
import hashlib
from datetime import UTC, datetime

import pytest

from riskloom.llm.warc import build_page_records, read_archive, write_archive
from riskloom.llm.warc_files import read_warc_files, write_warc_files
from riskloom.session import create_small_df
from tests.llm.corpora import generate_text, with_extra_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
CAPTURED_AT = datetime(2025, 1, 2, 3, 4, 5, tzinfo=UTC)


def parse_warc_record(raw_record):
    """Validate a record's version and Content-Length, and return its WARC header fields and HTTP body."""
    header, _, rest = raw_record.partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    assert (
        version == "WARC/1.1" and rest[int(fields["Content-Length"]) :] == b"\r\n\r\n"
    )
    return fields, rest[:-4].partition(b"\r\n\r\n")[2]


def record(block, *fields, length=None):
    lines = [
        b"WARC/1.0",
        *fields,
        b"content-length:\t%d" % (len(block) if length is None else length),
    ]
    return b"\r\n".join([*lines, b"", block, b"", b""])


def make_records_df(spark, records):
    return create_small_df(spark, [(data,) for data in records], "record binary")


def test_pages_round_trip_exactly_with_deduplicated_payloads(
    spark, as_if_large, output_dir
):
    shared_html = "é" * 48 + "\r\n\r\n"
    short_html = "x" * 99
    rows = [
        (page_id, f"http://a.test/{page_id}", shared_html)
        for page_id in range(40, 9, -1)
    ]
    rows += [
        (1, None, short_html),
        (2, "http://a.test/\r\nWARC-Type: forged", short_html),
        (3, "", None),
        (4, "u", ""),
    ]
    rows += [
        (5, "u", generate_text(0, 200_000)),
        (None, "u", shared_html),
        (10, "http://a.test/10", shared_html),
        rows[0],
    ]
    records_df = build_page_records(
        with_extra_columns(create_small_df(spark, rows, PAGES_SCHEMA), "digest", "id"),
        CAPTURED_AT,
    )
    write_archive(records_df, output_dir)
    archived_rows = read_archive(spark, output_dir).collect()
    assert sorted(row.record for row in archived_rows) == sorted(
        row.record for row in records_df.collect()
    )
    assert spark.read.parquet(f"{output_dir}/payloads").count() == 4

    parsed = [(*parse_warc_record(row.record), row.payload) for row in archived_rows]
    record_ids = {
        fields.get("Page-ID"): fields["WARC-Record-ID"] for fields, _, _ in parsed
    }
    expected_payloads = {
        str(page_id): (html or "").encode() for page_id, _, html in rows
    }
    assert len(parsed) == len(rows) and len(set(record_ids.values())) == len(
        expected_payloads
    )
    for fields, body, payload in parsed:
        assert (
            payload == expected_payloads[fields.get("Page-ID", "None")]
            and fields["WARC-Date"] == "2025-01-02T03:04:05Z"
        )
        assert (
            fields["WARC-Payload-Digest"]
            == f"sha256:{hashlib.sha256(payload).hexdigest()}"
        )
        expected = (
            ("revisit", record_ids["10"], b"")
            if int(fields.get("Page-ID", 0)) > 10
            else ("response", None, payload)
        )
        assert (fields["WARC-Type"], fields.get("WARC-Refers-To"), body) == expected


def test_third_party_records_preserve_exact_headers(spark, output_dir):
    records = [
        record(
            b"software: test",
            b"WARC-Type: warcinfo",
            b"X-Odd:   \xff spaced  ",
            b"X-Odd: twice",
        ),
        record(
            bytes(range(256)),
            b"warc-type: resource",
            b"WARC-Payload-Digest: sha1:UNCHECKED",
        ),
        record(
            b"HTTP/1.0 200 \xe9\r\n\r\n" + bytes(range(256)),
            b"Content-Type: application/http",
        ),
        record(b"HTTP/1.0 500 cut off", b"Content-Type: application/http"),
        record(b"", b"WARC-Type: revisit", b"WARC-Payload-Digest: sha256:" + b"0" * 64),
    ]
    write_archive(make_records_df(spark, [*records, None]), output_dir)
    payloads = {
        row.record: row.payload for row in read_archive(spark, output_dir).collect()
    }
    assert payloads == dict(
        zip(
            records,
            [b"software: test", bytes(range(256)), bytes(range(256)), b"", None],
        )
    )


# These records are intentionally corrupted.
@pytest.mark.parametrize(
    ("broken", "complaint"),
    [
        (record(b"abc", length=2), "Malformed"),
        (b"no header", "Malformed"),
        (
            record(b"abc", b"WARC-Payload-Digest: sha256:" + b"0" * 64),
            "Wrong payload digest",
        ),
    ],
)
def test_write_archive_rejects_corrupt_records(spark, output_dir, broken, complaint):
    with pytest.raises(Exception, match=complaint):
        write_archive(make_records_df(spark, [broken]), output_dir)


@pytest.mark.parametrize(
    ("stored", "complaint"), [([b"abd"], "Damaged payload"), ([], "Missing payload")]
)
def test_read_archive_detects_corrupt_or_missing_payloads(
    spark, output_dir, stored, complaint
):
    write_archive(make_records_df(spark, [record(b"abc")]), f"{output_dir}/intact")
    spark.read.parquet(f"{output_dir}/intact/headers").write.parquet(
        f"{output_dir}/damaged/headers"
    )
    payloads = [(hashlib.sha256(b"abc").hexdigest(), payload) for payload in stored]
    create_small_df(spark, payloads, "digest string, payload binary").write.parquet(
        f"{output_dir}/damaged/payloads"
    )
    with pytest.raises(Exception, match=complaint):
        read_archive(spark, f"{output_dir}/damaged").collect()


def test_empty_input_produces_empty_archive(spark, output_dir):
    write_archive(
        build_page_records(create_small_df(spark, [], PAGES_SCHEMA), CAPTURED_AT),
        output_dir,
    )
    assert read_archive(spark, output_dir).collect() == []


def test_warc_files_round_trip_through_archive(spark, tmp_path):
    records = [
        record(block)
        for block in (b"", b"WARC/1.0\r\n\r\n", b"\xff" * 9_000_000, b"same", b"same")
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/first crawl.warc").write_bytes(b"".join(records[:2]))
    (tmp_path / "in/second.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[2:]))
    )
    write_archive(read_warc_files(spark, f"{tmp_path}/in"), f"{tmp_path}/archive")
    write_warc_files(read_archive(spark, f"{tmp_path}/archive"), f"{tmp_path}/out")

    assert sorted(
        row.record for row in read_warc_files(spark, f"{tmp_path}/out").collect()
    ) == sorted(records)
    assert sum(
        len(gzip.decompress(file.read_bytes())) for file in tmp_path.glob("out/*")
    ) == sum(map(len, records))
    # This file is intentionally truncated.
    (tmp_path / "in/third.warc").write_bytes(records[3][:-5])
    with pytest.raises(Exception, match="third.warc holds a malformed record"):
        read_warc_files(spark, f"{tmp_path}/in").count()
