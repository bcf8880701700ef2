"""A content-addressed web archive of WARC 1.1 records (ISO 28500).

An archive is a directory with two tables. ``payloads`` stores deduplicated payloads, keyed by SHA-256. ``headers``
stores the exact bytes preceding each record's payload, along with the payload's digest. Joining the two reconstructs
the original records byte for byte. Digests are verified on both write and read.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    count,
    decode,
    endswith,
    get,
    instr,
    length,
    lit,
    lower,
    md5,
    nullif,
    octet_length,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    struct,
    substring,
    when,
)
from pyspark.sql.functions import col

from riskloom.llm.relations import first_row_per_key, named, split_possible_duplicates
from riskloom.operators.skew import lookup_join
from riskloom.sources.scratch import ScratchTables, materialize

RESPONSE, REVISIT = "response", "revisit"
# The standard profile URI for a revisit whose payload is identical to an earlier one.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HEADER_TERMINATOR = b"\r\n\r\n"
_HEADERS_SCHEMA = "header binary, digest string, holds_payload boolean"
_PAYLOADS_SCHEMA = "digest string, payload binary"


def build_page_records(
    pages: DataFrame,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Build one binary ``record`` per page, with the UTF-8 HTML as its payload and the id in a ``Page-ID`` field.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the lowest id becomes a response and the
    rest become revisits that refer to it. Rows tied for the lowest id are all responses, as are pages with a null
    id. Null HTML gives an empty payload, and the field for a null id or URL is omitted. Line breaks in a URL are
    percent-encoded. Duplicate rows produce identical records. Other columns are ignored.
    """
    uri = replace(
        replace(named(url_column), lit("\r"), lit("%0D")), lit("\n"), lit("%0A")
    )
    payload = coalesce(named(html_column), lit("")).cast("binary")
    captures = pages.select(
        named(id_column).cast("bigint").alias("id"),
        uri.alias("uri"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    eligible = captures.filter(
        col("id").isNotNull() & (length("payload") >= min_revisit_bytes)
    )
    groups = eligible.groupBy("digest").agg(
        F.min(struct("id", "uri")).alias("first"), count("*").alias("pages")
    )
    originals = materialize(groups.filter("pages > 1").drop("pages"))
    row_bytes = 80 + coalesce(octet_length("first.uri"), lit(0))
    joined = lookup_join(captures, originals, ["digest"], "left", extra_bytes=row_bytes)

    is_revisit = coalesce(col("id") > col("first.id"), lit(False))
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": length("payload"),
    }
    http_header = _format_header("HTTP/1.1 200 OK", http_fields)
    blocks = joined.withColumn(
        "block", when(is_revisit, http_header).otherwise(concat(http_header, "payload"))
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    warc_fields = {
        "WARC-Type": when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": _record_id(date, "id", "uri"),
        "WARC-Date": date,
        "WARC-Target-URI": col("uri"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(date, "first.id", "first.uri")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("first.uri")),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Page-ID": col("id"),
        "Refers-To-Page-ID": when(is_revisit, col("first.id")),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": length("block"),
    }
    return blocks.select(
        concat(
            _format_header("WARC/1.1", warc_fields), "block", lit(_HEADER_TERMINATOR)
        ).alias("record")
    )


def write_archive(records: DataFrame, path: str) -> None:
    """Write complete WARC records of any type from the binary ``record`` column to a new archive.

    Null records are skipped. The job fails if a record does not match its declared length, or if its payload does
    not match its declared hexadecimal SHA-256 digest.
    """
    with ScratchTables(records.sparkSession) as scratch:
        parsed = scratch.table(_split_records(records.select("record").dropna()))
        parsed.select("header", "digest", "holds_payload").write.parquet(
            f"{path}/headers", compression="zstd"
        )

        payloads = parsed.filter("holds_payload").select("digest", "payload")
        # Payloads that occur only once skip deduplication and are written directly.
        unique, candidates = split_possible_duplicates(
            payloads, "digest", payloads.groupBy("digest").count().filter("count > 1")
        )
        deduplicated = unique.unionByName(
            first_row_per_key(candidates, ["digest"], ["digest"])
        )
        deduplicated.write.parquet(f"{path}/payloads", compression="zstd")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read each original ``record`` from an archive, with its ``header`` and the ``payload`` it contains or revisits.

    A revisit whose payload is not in the archive has a null ``payload``. Any other missing payload, or a digest
    mismatch, fails the job.
    """
    headers = spark.read.schema(_HEADERS_SCHEMA).parquet(f"{path}/headers")
    raw_payloads = spark.read.schema(_PAYLOADS_SCHEMA).parquet(f"{path}/payloads")
    digest_matches = sha2("payload", 256) == col("digest")
    payloads = raw_payloads.withColumn(
        "payload",
        _value_or_raise(col("payload"), digest_matches, "Damaged payload", "digest"),
    )
    body = when(col("holds_payload"), col("payload")).otherwise(lit(b""))
    record = concat(
        "header",
        _value_or_raise(body, body.isNotNull(), "Missing payload", "digest"),
        lit(_HEADER_TERMINATOR),
    )
    return headers.join(payloads.hint("merge"), "digest", "left").select(
        record.alias("record"), "header", "payload"
    )


def extract_warc_header(record: Column) -> Column:
    """Extract the bytes of a record's WARC header, including the terminating blank line."""
    return substring(record, 1, _header_length(record))


def field(header: Column, name: str) -> Column:
    """Return the first value of a WARC header field, or null if the field is absent."""
    pattern = lit(rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r\n]*)")
    return get(regexp_extract_all(header.cast("string"), pattern), 0)


def _format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Format the header lines followed by a blank line, omitting fields with null values."""
    lines = [
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return concat(
        concat_ws("\r\n", lit(first_line), *lines).cast("binary"),
        lit(_HEADER_TERMINATOR),
    )


def _header_length(data: Column) -> Column:
    """Return the number of bytes up to and including the first blank line, or null if there is none."""
    return (
        nullif(instr(decode(data, "ISO-8859-1"), _HEADER_TERMINATOR.decode()), lit(0))
        + len(_HEADER_TERMINATOR)
        - 1
    )


def _record_id(date: str, id_column: str, uri_column: str) -> Column:
    """Build a name-based UUID, so record ids are deterministic across reruns and task retries."""
    name_hash = md5(concat_ws(" ", lit(date), id_column, uri_column, "digest"))
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _value_or_raise(
    value: Column, condition: Column, message: str, identifier: Column | str
) -> Column:
    return when(condition, value).otherwise(
        raise_error(concat_ws(" ", lit(message), identifier))
    )


def _split_records(records: DataFrame) -> DataFrame:
    """Split each record into its ``header`` (WARC and HTTP) and ``payload``, and validate both."""
    record, warc_header = col("record"), col("warc")
    with_header = records.withColumn(
        "warc", substring(record, 1, _header_length(record))
    )
    block_length = length(record) - length(warc_header) - len(_HEADER_TERMINATOR)
    block = substring(record, length(warc_header) + 1, block_length)
    has_payload = ~lower(field(warc_header, "WARC-Type")).eqNullSafe(REVISIT)
    is_http = lower(field(warc_header, "Content-Type")).startswith("application/http")
    preamble_length = when(~has_payload, block_length).when(
        is_http, coalesce(_header_length(block), block_length)
    )
    length_matches = (
        field(warc_header, "Content-Length").try_cast("bigint") == block_length
    )
    is_well_formed = length_matches & endswith(record, lit(_HEADER_TERMINATOR))
    record_id = field(warc_header, "WARC-Record-ID")
    payload_offset = _value_or_raise(
        length(warc_header) + preamble_length.otherwise(0),
        is_well_formed,
        "Malformed WARC record",
        record_id,
    )

    payload = substring(
        record, col("cut") + 1, length(record) - col("cut") - len(_HEADER_TERMINATOR)
    )
    declared_digest = get(
        regexp_extract_all(
            lower(field(warc_header, "WARC-Payload-Digest")), lit("^sha-?256:(.{64})$")
        ),
        0,
    )
    parsed = with_header.withColumn("cut", payload_offset).withColumns(
        {"payload": payload, "declared": declared_digest, "holds_payload": has_payload}
    )
    digest = when(col("holds_payload"), sha2("payload", 256)).otherwise(col("declared"))
    with_digest = parsed.withColumn("digest", digest)
    digest_matches = col("declared").isNull() | (col("digest") == col("declared"))
    return with_digest.select(
        substring(record, 1, col("cut")).alias("header"),
        _value_or_raise(
            col("digest"),
            digest_matches,
            "Wrong payload digest in WARC record",
            record_id,
        ).alias("digest"),
        "holds_payload",
        "payload",
    )
