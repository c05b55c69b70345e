"""Read lines and compute checksums for files of any size, using the session's file systems."""

import hashlib
from codecs import BOM_UTF8
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.operators.skew import estimate_input_bytes

# Files above this size are streamed through their task instead of being loaded into memory.
WHOLE_FILE_BYTES = 128 * 2**20


def read_lines(spark: SparkSession, path: str, block_bytes: int) -> DataFrame:
    """Read lines delimited by LF only, in splits of ``block_bytes`` with one task per split.

    Every job sees the same splits, even if the cluster is resized between jobs.
    """
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    cloned_session.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    cloned_session.conf.set("spark.sql.files.openCostInBytes", block_bytes)
    cloned_session.conf.unset("spark.sql.files.maxPartitionNum")
    return cloned_session.read.text(path, lineSep="\n")


def compute_file_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Return each ``file`` under the path with the MD5 ``checksum`` of its bytes.

    MD5 cannot be parallelized, so each file is hashed in one task. Spark skips empty files.
    """
    files = spark.read.format("binaryFile").load(path)
    small_checksums = files.filter(F.col("length") <= WHOLE_FILE_BYTES).select(
        F.col("_metadata.file_path").alias("file"), F.md5("content").alias("checksum")
    )
    if estimate_input_bytes(files) <= WHOLE_FILE_BYTES:
        return small_checksums
    (max_file_bytes,) = files.agg(F.max("length")).first()
    lines = read_lines(spark, path, max_file_bytes).select(
        "_metadata.file_path", "_metadata.file_size", F.col("value").cast("binary")
    )
    return _compute_checksums_from_lines(
        lines.filter(F.col("file_size") > WHOLE_FILE_BYTES)
    ).union(small_checksums)


def _compute_checksums_from_lines(lines: DataFrame) -> DataFrame:
    """Compute checksums incrementally from lines; each file must be in its own partition."""

    # A nested function is pickled by value, so executors do not need to import this package.
    def hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, file_batches in groupby(
            batches, lambda batch: batch["file_path"][0].as_py()
        ):
            plain_md5 = hashlib.md5()
            bom_md5 = hashlib.md5(BOM_UTF8)
            bytes_read = 0
            separator = b""
            for batch in file_batches:
                content = separator + b"\n".join(batch["value"].to_pylist())
                plain_md5.update(content)
                bom_md5.update(content)
                bytes_read = bytes_read + len(content)
                separator = b"\n"
            # The reader strips any BOM and trailing newline, so infer both from the file size.
            has_bom, has_final_lf = divmod(
                batch["file_size"][0].as_py() - bytes_read, len(BOM_UTF8)
            )
            if not {has_bom, has_final_lf} <= {0, 1}:
                raise OSError(f"{file} is compressed, or changed while it was read")
            digest = bom_md5 if has_bom else plain_md5
            digest.update(b"\n" * has_final_lf)
            yield pa.record_batch({"file": [file], "checksum": [digest.hexdigest()]})

    return lines.mapInArrow(hash_files, "file string, checksum string")
