"""Read feeds as streams of `line_id`, `received_at`, `sent_at` and `line`."""

from functools import reduce
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from ledgerward.functions.times import to_utc_ntz
from ledgerward.sources.datasets import PATIENT_FEED, is_data_folder
from ledgerward.sources.sinks import SUCCESS_MARKER_OPTIONS, has_success_marker
from ledgerward.streaming.records import format_records

SOCKET_PREFIX = "socket://"
# Batch size bounds both the work replayed after a failure and the data held on executors for scoring.
BATCH_BYTES = 16 * 1024**3
_LINE_COLUMNS = ["line_id", "received_at", "sent_at", "line"]


def read_feeds(
    spark: SparkSession,
    source: str,
    second_source: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Read one or two feeds as separate streaming sources and union them. Each address is one of:

    - a landing folder for text files. `sent_at` is the file's modification time;
    - a path ending in `.parquet`: a receiver log, with its own line ids and timestamps;
    - a data folder containing the log of both feeds, `patient_feed.parquet`;
    - `socket://host:port`: a TCP line feed. It cannot be replayed, so in-flight lines are lost when
      the stream stops. `sent_at` is the arrival time, and `line_id` is null.

    `batch_bytes` splits a backlog of files into micro-batches of about that size.
    """

    def create_reader() -> DataStreamReader:
        return spark.readStream.option("maxBytesPerTrigger", batch_bytes)

    def read_streams(address: str) -> list[DataFrame]:
        if address.startswith(SOCKET_PREFIX):
            return [_read_socket_stream(spark.readStream, address)]
        if address.rstrip("/").endswith(".parquet"):
            return [_read_log_stream(create_reader(), address)]
        if is_data_folder(spark, address, PATIENT_FEED):
            log_path = f"{address}/{PATIENT_FEED.name}.parquet"
            is_file_feed = F.col("feed") == "file"
            return [
                _read_log_stream(create_reader(), log_path).filter(predicate)
                for predicate in (is_file_feed, ~is_file_feed)
            ]
        return [_read_text_stream(create_reader(), address)]

    columns = [F.col(name).cast(PATIENT_FEED.types[name]) for name in _LINE_COLUMNS]
    feeds = read_streams(source) + (
        read_streams(second_source) if second_source else []
    )
    return reduce(DataFrame.union, [feed.select(*columns) for feed in feeds])


def write_feed_files(patients_df: DataFrame, folder: str, rows_per_file: int) -> None:
    """Write a stored table as a folder of feed files, skipping the write if it already completed.

    A file stream tracks files by name, so it would ingest rewritten files as new data.
    """
    if rows_per_file < 1:
        raise ValueError(f"rows_per_file must be positive, not {rows_per_file}")
    if not has_success_marker(patients_df.sparkSession, folder):
        writer = format_records(patients_df).write.mode("overwrite")
        writer.options(maxRecordsPerFile=rows_per_file, **SUCCESS_MARKER_OPTIONS).text(
            folder
        )


def _read_log_stream(reader: DataStreamReader, path: str) -> DataFrame:
    # The file source requires a directory, but a glob pattern also lets it read a single file.
    folder, separator, name = path.rstrip("/").rpartition("/")
    return reader.schema(PATIENT_FEED.schema).parquet(f"{folder}{separator}{{{name}}}")


def _read_text_stream(reader: DataStreamReader, folder: str) -> DataFrame:
    """Stream text lines with replay-stable ids: a hash of the file path plus the line index.

    Each file is read whole to get the line index, which assumes a feed of many small files.
    """
    files_df = reader.text(folder, wholetext=True)
    lines = F.split(F.regexp_replace("value", r"\r?\n\z", ""), r"\r?\n")
    indexed_df = files_df.select(
        F.shiftrightunsigned(F.xxhash64("_metadata.file_path"), 2).alias("first_id"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        to_utc_ntz(F.col("_metadata.file_modification_time")).alias("sent_at"),
        F.posexplode(lines).alias("place", "line"),
    )
    return indexed_df.withColumn("line_id", F.col("first_id") + F.col("place"))


def _read_socket_stream(reader: DataStreamReader, address: str) -> DataFrame:
    server = urlsplit(address)
    options = {"host": server.hostname, "port": server.port, "includeTimestamp": True}
    socket_df = reader.format("socket").options(**options).load()
    ordering_columns = {
        "line_id": F.lit(None),
        "sent_at": to_utc_ntz(F.col("received_at")),
    }
    return socket_df.toDF("line", "received_at").withColumns(ordering_columns)
