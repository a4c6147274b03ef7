"""Write indexed WARC archives and read them back with byte-range requests.

Each record is a separate gzip member, so it can be fetched independently. The index is a Parquet
table that is written last and references only complete files, so partial output from failed tasks
is never read. Tasks access the archive folder through `pyarrow.fs`, so it must be a URI that both
PyArrow and Spark support.
"""

import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerward.llm.tables import utf8_bytes
from ledgerward.llm.texts import iter_text_chunks
from ledgerward.operators.joins import lookup_join
from ledgerward.workspace import qualify_path

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_GZIP_LEVEL = 3
# Reading through a gap of up to this size is cheaper than issuing another request.
# The other two limits bound the bytes per read and per task.
_MAX_GAP_BYTES = 1 << 16
_MAX_READ_BYTES = 1 << 22
_TASK_BYTES = 1 << 25

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "target_uri": pa.string(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archive(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per (`page_id`, `url`, `html`) row to a new `folder` and return the index.

    Payloads of at least `min_revisit_bytes` are deduplicated: the row with the largest id becomes
    a `response` and its duplicates become `revisit` records with no body. Rows tied for the largest
    id and rows with a null id are always responses. Null HTML is written as an empty payload.

    The index keeps the original URL; the record stores it percent-encoded, or `about:blank` if null.
    Files roll over after reaching `file_bytes`, and records are never split, so a file can exceed
    that size. Empty input produces an empty index. Other columns are ignored.
    """
    spark = pages_df.sparkSession
    folder = qualify_path(spark, folder)
    warc_date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    df = pages_df.select(
        F.col("page_id").cast("bigint"), "url", utf8_bytes("html").alias("text")
    )
    # SHA-1 is the WARC convention but is vulnerable to collision attacks, so also match on a second hash.
    df = df.withColumns({"payload_digest": F.sha1("text"), "check": F.xxhash64("text")})
    dedup_keys = ["payload_digest", "check"]
    payload_groups = df.where(F.length("text") >= min_revisit_bytes).groupBy(
        *dedup_keys
    )
    originals_df = payload_groups.agg(
        F.max("page_id").alias("original"), F.min("page_id").alias("lowest")
    )
    duplicates_df = originals_df.where(F.col("lowest") < F.col("original")).drop(
        "lowest"
    )
    refers_to = F.when(F.col("page_id") < F.col("original"), F.col("original"))
    records_df = lookup_join(df, duplicates_df, dedup_keys, "left").withColumn(
        "refers_to", refers_to
    )
    index_df = records_df.drop("check", "original").mapInArrow(
        lambda batches: _write_files(batches, folder, warc_date, file_bytes),
        from_arrow_schema(_INDEX_SCHEMA),
    )
    index_df.write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive index: each record's metadata and its `file`, `offset` and `length`."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def read_records(
    spark: SparkSession, folder: str, predicate: Column | str = "true"
) -> DataFrame:
    """Fetch the records whose index rows match `predicate`, coalescing nearby ranges into one read.

    All columns are parsed from the records: `page_id`, `target_uri`, `record_type`, `payload_digest`,
    `refers_to`, `payload_bytes` and `payload`. A revisit has a null payload, but reports the payload
    size and the page it refers to. A length or digest mismatch raises an error.
    """
    return _fetch_records(read_index(spark, folder).where(predicate), folder)


def read_pages(
    spark: SparkSession, folder: str, predicate: Column | str = "true"
) -> DataFrame:
    """Return `page_id`, `url` and `html` for the index rows matching `predicate`, resolving revisits."""
    index_df = read_index(spark, folder)
    response_key = F.struct(
        "payload_digest", F.coalesce("refers_to", "page_id").alias("id")
    ).alias("holder")
    pages_df = index_df.where(predicate).select("page_id", "url", response_key)
    responses_df = (
        index_df.where(F.isnull("refers_to"))
        .select("*", response_key)
        .join(pages_df, "holder", "left_semi")
    )
    payloads_df = _fetch_records(
        responses_df.dropDuplicates(["holder"]), folder
    ).select(response_key, "payload")
    html = F.col("payload").cast("string").alias("html")
    return pages_df.join(payloads_df, "holder").select("page_id", "url", html)


def coalesce_ranges(
    ranges: Iterable[Mapping],
    max_gap: int = _MAX_GAP_BYTES,
    max_read: int = _MAX_READ_BYTES,
) -> Iterator[list[Mapping]]:
    """Group nearby byte ranges into single reads. The input must be sorted by `file` and `offset`."""
    group = []
    for byte_range in ranges:
        if group and (
            byte_range["file"] != group[-1]["file"]
            or byte_range["offset"] - _end_offset(group[-1]) > max_gap
            or _end_offset(byte_range) - group[0]["offset"] > max_read
        ):
            yield group
            group = []
        group.append(byte_range)
    if group:
        yield group


def _fetch_records(index_df: DataFrame, folder: str) -> DataFrame:
    spark = index_df.sparkSession
    ranges_df = index_df.select("file", "offset", "length")
    folder = qualify_path(spark, folder)
    # Repartition explicitly: AQE would size tasks by the index rows, not by the bytes they reference.
    n_bytes = ranges_df.agg(F.sum("length")).first()[0] or 0
    n_tasks = max(-(-n_bytes // _TASK_BYTES), spark.sparkContext.defaultParallelism)
    partitioned_df = ranges_df.repartition(
        n_tasks, "file", F.floor(F.col("offset") / _MAX_READ_BYTES)
    )
    sorted_df = partitioned_df.sortWithinPartitions("file", "offset")
    return sorted_df.mapInArrow(
        lambda batches: _read_ranges(batches, folder), from_arrow_schema(_RECORD_SCHEMA)
    )


def _end_offset(byte_range: Mapping) -> int:
    return byte_range["offset"] + byte_range["length"]


def _resolve_records_folder(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    scheme, _, path = folder.partition(":")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), f"{path}/records"
    scheme = "s3" if scheme == "s3a" else scheme
    return pyarrow.fs.FileSystem.from_uri(f"{scheme}:{quote(path, '/:@')}/records")


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, warc_date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    filesystem, path = _resolve_records_folder(folder)
    filesystem.create_dir(path)
    pages = chain.from_iterable(
        chunk.to_pylist() for chunk in iter_text_chunks(batches)
    )
    for first_page in pages:
        filename = f"{uuid.uuid4().hex}.warc.gz"
        index_entries = []
        with filesystem.open_output_stream(
            f"{path}/{filename}", compression=None, buffer_size=1 << 20
        ) as file:
            offset = file.write(_build_warcinfo_record(filename, warc_date))
            for page in chain([first_page], pages):
                page["record_type"] = (
                    "response" if page["refers_to"] is None else "revisit"
                )
                length = file.write(
                    _build_page_record(page, page.pop("text"), warc_date)
                )
                index_entries.append(
                    {**page, "file": filename, "offset": offset, "length": length}
                )
                offset += length
                if offset >= file_bytes:
                    break
        yield pa.RecordBatch.from_pylist(index_entries, _INDEX_SCHEMA)


def _build_warcinfo_record(filename: str, warc_date: str) -> bytes:
    warc_headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(filename),
        "WARC-Date": warc_date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(warc_headers, b"format: WARC/1.1\r\n")


def _build_page_record(page: Mapping, payload: bytes, warc_date: str) -> bytes:
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    warc_headers = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _record_id(page["page_id"], page["payload_digest"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URL_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{page['payload_digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if page["refers_to"] is None:
        return _build_gzip_member(
            warc_headers, http_headers.encode() + _BLANK_LINE + payload
        )
    warc_headers["WARC-Profile"] = _REVISIT_PROFILE
    warc_headers["WARC-Refers-To"] = _record_id(
        page["refers_to"], page["payload_digest"]
    )
    warc_headers["Refers-To-Page-ID"] = page["refers_to"]
    return _build_gzip_member(warc_headers, http_headers.encode() + _BLANK_LINE)


def _record_id(*parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts))}>"


def _build_gzip_member(warc_headers: Mapping[str, object], block: bytes) -> bytes:
    header_lines = [
        f"{name}: {value}" for name, value in warc_headers.items() if value is not None
    ]
    header_bytes = "\r\n".join(
        ["WARC/1.1", *header_lines, f"Content-Length: {len(block)}"]
    ).encode()
    compressor = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_WBITS)
    return (
        compressor.compress(header_bytes + _BLANK_LINE + block + _BLANK_LINE)
        + compressor.flush()
    )


def _read_ranges(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    filesystem, path = _resolve_records_folder(folder)
    for group in coalesce_ranges(
        chain.from_iterable(batch.to_pylist() for batch in batches)
    ):
        start, records = group[0]["offset"], []
        with filesystem.open_input_file(f"{path}/{group[0]['file']}") as file:
            data = file.read_at(_end_offset(group[-1]) - start, start)
        for byte_range in group:
            try:
                records.append(
                    _parse_record(
                        data[
                            byte_range["offset"]
                            - start : _end_offset(byte_range)
                            - start
                        ]
                    )
                )
            except (zlib.error, KeyError, ValueError) as exc:
                raise ValueError(
                    f"damaged record at byte {byte_range['offset']} of {byte_range['file']}"
                ) from exc
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _parse_record(gzip_member: bytes) -> dict:
    warc_headers, content = _split_headers(zlib.decompress(gzip_member, _GZIP_WBITS))
    http_headers, body = _split_headers(content[: int(warc_headers["Content-Length"])])
    digest = warc_headers["WARC-Payload-Digest"].removeprefix("sha1:")
    is_revisit = warc_headers["WARC-Type"] == "revisit"
    n_bytes = int(http_headers["Content-Length"])
    if not is_revisit and (len(body), hashlib.sha1(body).hexdigest()) != (
        n_bytes,
        digest,
    ):
        raise ValueError("the payload does not match its length and digest")
    page_ids = {
        name: int(value)
        for name, value in warc_headers.items()
        if name.endswith("Page-ID")
    }
    return {
        "page_id": page_ids.get("Page-ID"),
        "target_uri": warc_headers["WARC-Target-URI"],
        "record_type": warc_headers["WARC-Type"],
        "payload_digest": digest,
        "refers_to": page_ids.get("Refers-To-Page-ID"),
        "payload_bytes": n_bytes,
        "payload": None if is_revisit else body,
    }


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its headers and body, skipping the start line."""
    header_bytes, _, body = message.partition(_BLANK_LINE)
    return (
        dict(line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]),
        body,
    )
