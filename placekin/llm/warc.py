"""Write web pages to dictionary-compressed WARC archives, and read them back."""

from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placekin import filesystem
from placekin.joins import lookup_join
from placekin.llm import warc_format
from placekin.llm.frames import bounded_sample, text_or_empty
from placekin.llm.text import SLICE_BYTES, to_bytes_and_offsets, slice_by_size
from placekin.scratch import materialize

ARCHIVE_SUFFIX = ".warc.zst"
RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, record_id string, refers_to bigint, refers_to_record string, "
    "payload binary, payload_bytes bigint, payload_digest string, archive string, offset bigint, length bigint"
)
# A dictionary only helps at the start of a frame, so training payloads are truncated to this size.
SAMPLE_PAYLOAD_BYTES = 16 << 10


def write_archives(
    pages: DataFrame,
    output_dir: str,
    capture_time: datetime | None = None,
    min_revisit_bytes: int = 1000,
    dictionary_bytes: int = 110 << 10,
    dictionary_samples: int = 2000,
    level: int = 3,
    archive_bytes: int = 32 << 20,
) -> None:
    """Write one record per page to ``*.warc.zst`` files in the new directory ``output_dir``.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id is stored as a response, and the
    rest as revisits referring to it. Null ids sort first, and rows tied for the largest id are all responses.
    A missing URL is written as ``about:blank``; spaces and control characters are percent-encoded.
    An empty DataFrame produces a directory with no records.

    Args:
        pages: DataFrame with ``page_id``, ``url`` and ``html`` columns.
        output_dir: Any location that Spark can write to. It must not exist yet.
        capture_time: Capture time for all records. Defaults to the current time.
        min_revisit_bytes: Smaller payloads are always stored in full, as a revisit would save no space.
        dictionary_bytes: Maximum size of the dictionary stored at the start of each archive.
        dictionary_samples: Maximum number of records used to train the dictionary.
        level: The Zstandard compression level.
        archive_bytes: Size at which to roll over to a new archive. Each task buffers one archive at a time.
    """
    spark = pages.sparkSession
    timestamp = (
        (capture_time or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumns(
        {
            "payload_bytes": F.octet_length("payload"),
            "payload_digest": F.sha1("payload"),
        }
    )
    dictionary = warc_format.train_dictionary(
        _sample_records(payloads, dictionary_samples, timestamp),
        dictionary_bytes,
        level,
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[rows]
            for batch in batches
            for rows in slice_by_size(
                to_bytes_and_offsets(batch["payload"])[1], SLICE_BYTES
            )
        )
        records = (
            warc_format.format_record(page, timestamp)
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        for archive in warc_format.pack_archives(
            records, dictionary, level, archive_bytes
        ):
            # The text writer appends a newline to each row, so wrap it in a skippable frame.
            archive += warc_format.pack_skippable_header(
                warc_format.SKIPPABLE_MAGICS[0], 1
            )
            yield pa.record_batch({"archive": pa.array([archive], pa.binary())})

    # Spark's text writer passes bytes through unchanged, works with any file system, and commits the
    # output of exactly one attempt per task.
    archives = _with_original_page(payloads, min_revisit_bytes).mapInArrow(
        pack_partition, "archive binary"
    )
    writer = archives.select(F.col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(output_dir, compression="none", lineSep="\n")
    filesystem.change_file_extension(spark, output_dir, ".txt", ARCHIVE_SUFFIX)


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read archives written by :func:`write_archives`, returning one ``RECORD_SCHEMA`` row per record.

    A revisit has a null ``payload`` but keeps the original's size and digest, and ``refers_to`` is the id
    of the page that stores it. ``archive``, ``offset`` and ``length`` locate the record's frame.
    A corrupt archive fails the job.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def unpack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for path, content in (
            file
            for batch in batches
            for file in zip(batch["path"].to_pylist(), batch["content"])
        ):
            for offset, length, record in warc_format.unpack_archive(
                memoryview(content.as_buffer())
            ):
                rows.append(
                    warc_format.parse_record(record)
                    | {"archive": path, "offset": offset, "length": length}
                )
                n_bytes += len(record)
                if n_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{ARCHIVE_SUFFIX}")
        .load(input_dir)
    )
    return files.select("path", "content").mapInArrow(unpack_partition, RECORD_SCHEMA)


def _sample_records(
    payloads: DataFrame, max_samples: int, timestamp: str
) -> list[bytes]:
    truncated = payloads.withColumn(
        "payload", F.substring("payload", 1, SAMPLE_PAYLOAD_BYTES)
    )
    sampled_pages = (
        bounded_sample(truncated, ["page_id", "url", "payload_bytes"], max_samples)
        .toArrow()
        .to_pylist()
    )
    return [
        warc_format.format_record(page | {"original": None}, timestamp)
        for page in sampled_pages
    ]


def _with_original_page(payloads: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add an ``original`` column that points each duplicate page to the page storing its payload."""
    # SHA-1 has known collisions, so deduplicate on SHA-256.
    hashed = payloads.withColumn("content_key", F.unhex(F.sha2("payload", 256)))
    groups = hashed.where(F.col("payload_bytes") >= min_revisit_bytes).groupBy(
        "content_key"
    )
    latest = groups.agg(
        F.max(F.struct("page_id", "url")).alias("latest"), F.count("*").alias("n_pages")
    )
    duplicates = materialize(
        latest.where(F.col("n_pages") > 1).drop("n_pages"), "repeated-payloads"
    )
    original = F.when(
        ~F.col("latest.page_id").eqNullSafe(F.col("page_id")), F.col("latest")
    )
    return lookup_join(hashed, duplicates, ["content_key"]).select(
        *payloads.columns, original.alias("original")
    )
