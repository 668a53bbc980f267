"""Convert legacy ARC archives to WARC with payload deduplication, and read WARC files.

Payloads are never shuffled. A first pass computes each record's digest, Spark selects the original among duplicates,
and a second pass streams each ARC file into its WARC file. Archives must be accessible from the executors, either on a
shared mount or on a filesystem that PyArrow supports.
"""

import gzip
import hashlib
import io
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbsight.execution import checkpoint_to_parquet
from kerbsight.llm import archive_formats as formats
from kerbsight.llm.batches import Batches
from kerbsight.storage import Location
from kerbsight.task_files import file_system, whole_file

MIN_REVISIT_BYTES = 1000

_CAPTURES_SCHEMA = "path string, number long, record_id string, url string, date string, http_head string, digest binary"
_CONVERSIONS_SCHEMA = (
    "arc_path string, warc_path string, records long, revisits long, damage string"
)
_RECORDS_SCHEMA = (
    "warc_path string, record_id string, record_type string, url string, date string, refers_to string, "
    "content_type string, http_head string, payload binary, payload_digest string, intact boolean"
)


def _list_files(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return (
        reader.option("pathGlobFilter", f"*.{{{extension},{extension}.gz}}")
        .load(folder)
        .select("path")
    )


@contextmanager
def _open_archive(path: str) -> Iterator[BinaryIO]:
    fs, fs_path = file_system(path)
    with io.BufferedReader(
        fs.open_input_stream(fs_path, compression=None), 1 << 20
    ) as stream:
        yield gzip.GzipFile(fileobj=stream) if fs_path.endswith(".gz") else stream


def _flat_map_files(files: DataFrame, read_fn, schema: str) -> DataFrame:
    """Flat-map ``read_fn`` over ``files`` with columns as keyword arguments, emitting size-bounded batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        rows, buffered_size = [], 0
        for kwargs in (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        ):
            for row in read_fn(**kwargs):
                rows.append(row)
                buffered_size += sum(
                    len(value) for value in row if isinstance(value, (bytes, str))
                )
                if buffered_size > 4 << 20:
                    yield pa.record_batch(list(zip(*rows)), arrow_schema)
                    rows, buffered_size = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), arrow_schema)

    return files.mapInArrow(process_partition, schema)


def _read_valid_records(
    path: str, errors: list[str]
) -> Iterator[tuple[int, str, formats.ArcRecord]]:
    """Yield (index, WARC record id, record) from an ARC file. On corruption, append to ``errors`` and stop."""
    with _open_archive(path) as stream:
        try:
            for index, record in enumerate(formats.read_arc_records(stream)):
                yield index, record.record_id(path, index), record
        except (
            formats.CorruptArchiveError,
            gzip.BadGzipFile,
            EOFError,
            zlib.error,
        ) as error:
            errors.append(str(error))


def _read_captures(path: str, min_bytes: int) -> Iterator[tuple]:
    """Yield responses large enough to deduplicate. Payloads are hashed with SHA-256 because SHA-1 has collisions."""
    for index, record_id, record in _read_valid_records(path, []):
        http_head, payload = formats.split_http(record.block)
        if record.warc_type == "response" and len(payload) >= min_bytes:
            digest = hashlib.sha256(payload).digest()
            yield path, index, record_id, record.url, record.date, http_head.decode(
                "latin-1"
            ), digest


def _convert_arc_file(
    path: str, revisits: Iterable[dict] | None, folder: str
) -> Iterator[tuple]:
    """Convert one ARC file to WARC. The output name is derived from the source path, so retries overwrite it."""
    stem = path.rpartition("/")[2].removesuffix(".gz").removesuffix(".arc")
    warc_path = (
        f"{folder}/{stem}-{hashlib.sha256(path.encode()).hexdigest()[:16]}.warc.gz"
    )
    originals = {revisit["number"]: revisit for revisit in revisits or []}
    counts, errors, warcinfo_id = Counter(), [], None
    with whole_file(*file_system(warc_path)) as stream:
        for index, record_id, record in _read_valid_records(path, errors):
            warcinfo_id = record_id if record.warc_type == "warcinfo" else warcinfo_id
            stream.write(
                formats.to_warc_record(
                    record, record_id, warcinfo_id, originals.get(index)
                )
            )
            counts[index in originals] += 1
    yield path, warc_path, counts.total(), counts[True], errors[0] if errors else None


def convert_arc_to_warc(
    spark: SparkSession,
    arc_folder: str,
    warc_folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    precedence: Column | None = None,
) -> DataFrame:
    """Convert every ``.arc`` and ``.arc.gz`` file under a folder to ``.warc.gz`` and return a per-file report.

    Among responses with the same payload of at least ``min_revisit_bytes``, the one with the highest ``precedence`` is
    kept and the others become revisit records that refer to it. ``precedence`` is an expression over ``url``, ``date``
    and ``http_head``, with nulls ranked lowest. If it is omitted or tied, the earliest capture is kept, with the
    highest record id as the final tiebreaker.

    The report has columns ``arc_path``, ``warc_path``, ``records``, ``revisits`` and ``damage``. A corrupt file is
    converted up to the first error, which is reported in ``damage``. Empty payloads and duplicate records get no
    special handling, and each task holds one record in memory at a time. The report is empty if the folder contains no
    archives or only zero-byte ones.
    """
    files = _list_files(spark, arc_folder, "arc")
    output_dir = Location(spark, warc_folder)
    output_dir.make_folder()
    rank = F.struct(
        F.lit(0) if precedence is None else precedence,
        -F.unix_seconds(F.to_timestamp("date")),
    )
    captures = _flat_map_files(
        files, partial(_read_captures, min_bytes=min_revisit_bytes), _CAPTURES_SCHEMA
    )
    captures = checkpoint_to_parquet(
        captures.withColumn("rank", rank).drop("http_head")
    )
    originals = captures.groupBy("digest").agg(
        F.count("*").alias("copies"),
        F.expr("max(struct(rank, record_id, url, date)) AS original"),
    )
    revisits = (
        captures.join(checkpoint_to_parquet(originals.where("copies > 1")), "digest")
        .where("record_id != original.record_id")
        .groupBy("path")
        .agg(
            F.expr(
                "collect_list(struct(number, original.record_id, original.url, original.date)) AS revisits"
            )
        )
    )
    # Each row represents a whole file, so partition by file count rather than by row size.
    files_to_convert = files.join(revisits, "path", "left").repartition(
        max(len(files.inputFiles()), 1)
    )
    return checkpoint_to_parquet(
        _flat_map_files(
            files_to_convert,
            partial(_convert_arc_file, folder=output_dir.absolute()),
            _CONVERSIONS_SCHEMA,
        )
    )


def _read_warc_rows(path: str) -> Iterator[tuple]:
    header_names = [
        "warc-record-id",
        "warc-type",
        "warc-target-uri",
        "warc-date",
        "warc-refers-to",
        "content-type",
    ]
    with _open_archive(path) as stream:
        for headers, block in formats.read_warc_records(stream):
            is_http = headers.get("content-type", "").startswith("application/http")
            http_head, payload = formats.split_http(block) if is_http else (b"", block)
            block_digest = headers.get("warc-block-digest", "")
            is_intact = (
                block_digest == formats.warc_digest(block)
                if block_digest.startswith("sha1:")
                else None
            )
            payload_digest = headers.get("warc-payload-digest")
            yield path, *map(headers.get, header_names), http_head.decode(
                "latin-1"
            ), payload, payload_digest, is_intact


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under a folder, one row per record. A truncated file fails the job.

    Revisit records have an empty ``payload`` and the original's ``record_id`` in ``refers_to``. ``intact`` indicates
    whether the block matches its declared SHA-1 digest, and is null if none is declared.
    """
    records = _flat_map_files(
        _list_files(spark, folder, "warc"), _read_warc_rows, _RECORDS_SCHEMA
    )
    return records.withColumn("date", F.try_to_timestamp("date"))
