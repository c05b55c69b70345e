"""Parse CSV files delivered as table rows, with each file's full text in ``content``.

Each file is parsed within its own row and is accepted or rejected as a whole.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.functions import csv_text
from courselake.operators.coercion import normalize_dates, nullify_missing
from courselake.operators.skew import estimate_input_bytes
from courselake.session import get_sql_conf


def parse_files(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each file's content with its parsed lines and validation result.

    ``problem`` holds the failure reason and is null for a valid file. The header must contain
    exactly the declared columns, in any order. Records with too few fields are accepted; a record
    with too many fails the file.
    """
    content, lines = F.col("content"), F.col("lines")
    parsed = _repartition_for_parallelism(files).withColumns(
        {
            "checksum": F.md5(content),
            "lines": F.transform(csv_text.split_records(content), csv_text.fields),
        }
    )
    failure_reason = (
        F.when(content.isNull(), "unreadable file")
        .when(~csv_text.has_balanced_quotes(content), "a quoted field never closes")
        .when(F.size(lines) == 0, "no header")
        .when(
            F.sort_array(F.get(lines, 0)) != F.lit(sorted(columns)), "unexpected header"
        )
        .when(
            F.exists(lines, lambda line: F.size(line) > len(columns)), "too many fields"
        )
    )
    is_valid = F.isnull("problem")
    status_columns = {
        "status": F.when(is_valid, "loaded").otherwise("failed"),
        "row_count": F.when(is_valid, F.size(lines) - 1).cast("long"),
    }
    return (
        parsed.withColumn("problem", failure_reason)
        .withColumns(status_columns)
        .drop("content")
    )


def extract_file_records(
    parsed: DataFrame,
    columns: Sequence[str],
    lineage_columns: Sequence[str] = ("file_id",),
) -> DataFrame:
    """Return the records of valid files as bronze strings, numbered from 1 within each file."""
    header = F.get("lines", 0)
    positions = F.array(
        *(F.array_position(header, name).cast("int") for name in columns)
    )
    exploded = parsed.withColumn("positions", positions).select(
        *lineage_columns,
        "positions",
        F.posexplode(F.slice("lines", 2, F.col("row_count").cast("int"))).alias(
            "index", "fields"
        ),
    )
    records = exploded.select(
        *lineage_columns,
        F.expr("CAST(index + 1 AS bigint) AS record_no"),
        *(
            F.try_element_at("fields", F.get("positions", i)).alias(name)
            for i, name in enumerate(columns)
        ),
    )
    return normalize_dates(nullify_missing(records, columns))


def _repartition_for_parallelism(files: DataFrame) -> DataFrame:
    """Repartition if there are too few splits to use all cores; parsing outweighs the shuffle."""
    spark = files.sparkSession
    cores = spark.sparkContext.defaultParallelism
    has_few_splits = (
        estimate_input_bytes(files)
        < cores * get_sql_conf(spark).filesMaxPartitionBytes()
    )
    return files.repartition(cores, "file_id") if has_few_splits else files
