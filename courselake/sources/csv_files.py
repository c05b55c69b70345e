"""Read CSV exports from a file system: a single file, or a directory of parts ordered by name.

Files of any size are read as lines, in blocks that Spark distributes across tasks, and parsed with
the dialect of :mod:`courselake.functions.csv_text`. A task cannot tell whether its block starts
inside a quoted field, so a first pass computes each block's end state and number of record starts
for both cases. Chaining these small summaries resolves every block's state and detects unclosed
quotes. The second pass can then parse all blocks in parallel and number the records without gaps.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from courselake.functions import csv_text
from courselake.operators.running import sum_before, add_running_aggregates
from courselake.operators.skew import estimate_input_bytes
from courselake.session import get_sql_conf
from courselake.sources.text_files import compute_file_checksums, read_lines
from courselake.storage.scratch import materialize_with_metrics

_BLOCK_KEYS = ["file_hash", "block"]
# About 100 MB. Above this limit, block summaries are joined to the lines with a shuffle.
_MAX_BROADCAST_BLOCKS = 2_000_000
_TOO_MANY_FIELDS = "has too many fields"


class CsvError(Exception):
    """Raised when an export does not match the expected CSV format."""


@dataclass(frozen=True)
class ExportMetadata:
    """The results of the first pass over an export.

    ``checksum`` is the MD5 of a single file's bytes, or a digest of the parts' MD5s and their
    order. ``problem`` describes why the export cannot be read, if the first pass found an error.
    """

    path: str
    checksum: str
    header: list[str]
    problem: str | None
    has_quoted_line_breaks: bool
    lines: DataFrame
    blocks: DataFrame


def inspect_export(spark: SparkSession, path: str) -> ExportMetadata:
    """Checksum an export and locate its records, without collecting per-file or per-block data."""
    block_bytes, max_blocks = _plan_blocks(spark, path)
    lines_df = _read_block_lines(spark, path, block_bytes)
    resolved_df = _resolve_block_states(_summarize_blocks(lines_df)).join(
        compute_file_checksums(spark, path), "file", "full"
    )
    record_offset = sum_before(F.col("records"))
    blocks_df, metrics = materialize_with_metrics(
        add_running_aggregates(
            resolved_df, [], ["file", "block"], max_blocks, before=record_offset
        ),
        blocks=F.count("*"),
        header=F.min("header"),
        other_header=F.max("header"),
        headless=F.expr("min(if(header IS NULL, file, NULL))"),
        unclosed=F.expr("min(if(is_unclosed, file, NULL))"),
        spanning=F.bool_or("opens_a_quote"),
        checksum=F.expr(
            f"if(min(file) = max(file), min(checksum), {_ordered_digest_sql()})"
        ),
    )

    problem = None
    if metrics["unclosed"]:
        problem = f"{metrics['unclosed']} ends inside a quoted field"
    elif metrics["headless"] or not metrics["blocks"]:
        problem = f"{metrics['headless'] or path} has no header"
    elif metrics["header"] != metrics["other_header"]:
        problem = f"The parts of {path} differ in their headers"
    blocks_df = blocks_df.select(*_BLOCK_KEYS, "starts_inside", "headers", "before")
    return ExportMetadata(
        path,
        metrics["checksum"] if metrics["blocks"] else hashlib.md5().hexdigest(),
        list(metrics["header"] or ()),
        problem,
        bool(metrics["spanning"]),
        lines_df,
        (
            F.broadcast(blocks_df)
            if metrics["blocks"] <= _MAX_BROADCAST_BLOCKS
            else blocks_df
        ),
    )


def read_csv(export: ExportMetadata, columns: Sequence[str]) -> DataFrame:
    """Read an export as string columns matched by header name, with a 1-based ``row_no``.

    Any line may end in LF or CRLF. Empty fields are null and short records are padded with nulls.
    A record with extra fields fails the job that reads it; see :func:`format_errors`. Lines are
    shuffled only if the export contains a multiline record.
    """
    if export.problem:
        raise CsvError(export.problem)
    if sorted(export.header) != sorted(columns):
        raise CsvError(
            f"{export.path} has the header {export.header} instead of {list(columns)}"
        )

    records_df = (
        _read_multiline_records(export)
        if export.has_quoted_line_breaks
        else _read_single_line_records(export)
    )
    record = F.expr(r"if(endswith(text, '\r'), left(text, length(text) - 1), text)")
    parsed_df = records_df.select("row_no", record.alias("record")).select(
        "row_no", csv_text.split_raw_fields(F.col("record")).alias("fields")
    )
    error = F.raise_error(F.format_string(f"Record %d {_TOO_MANY_FIELDS}", "row_no"))
    checked_row_no = F.when(F.size("fields") > len(columns), error).otherwise(
        F.col("row_no")
    )
    fields = {
        name: csv_text.unquote(F.get("fields", export.header.index(name)))
        for name in columns
    }
    value_cols = (
        F.nullif(field, F.lit("")).alias(name) for name, field in fields.items()
    )
    return parsed_df.select(checked_row_no.alias("row_no"), *value_cols)


@contextmanager
def format_errors(export: ExportMetadata) -> Iterator[None]:
    """Convert job failures caused by a malformed record to :class:`CsvError`; re-raise others."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if match := re.search(rf"Record (\d+) {_TOO_MANY_FIELDS}", str(error)):
            raise CsvError(
                f"Record {match[1]} of {export.path} {_TOO_MANY_FIELDS}"
            ) from error
        raise


def _plan_blocks(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the block size Spark would currently choose and an upper bound on the block count."""
    text_df = spark.read.text(path)
    sql_conf = get_sql_conf(spark)
    total_bytes = estimate_input_bytes(text_df)
    bytes_per_core = total_bytes // spark.sparkContext.defaultParallelism
    block_bytes = min(
        sql_conf.filesMaxPartitionBytes(),
        max(sql_conf.filesOpenCostInBytes(), bytes_per_core, 1),
    )
    return block_bytes, total_bytes // block_bytes + len(text_df._jdf.inputFiles())


def _read_block_lines(spark: SparkSession, path: str, block_bytes: int) -> DataFrame:
    """Read the ``text`` of each line, with its source ``file`` and ``block`` offset."""
    return read_lines(spark, path, block_bytes).selectExpr(
        "_metadata.file_path AS file",
        "xxhash64(_metadata.file_path) AS file_hash",
        "_metadata.file_block_start AS block",
        "value AS text",
        r"value IN ('', '\r') AS is_blank",
    )


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a 1-based ``line`` per block; the id's lower 33 bits index the rows of a partition."""
    return lines.withColumn("line", F.monotonically_increasing_id() % 2**33 + 1)


def _with_quote_transitions(lines: DataFrame) -> DataFrame:
    """Flag lines that end inside quotes if they start outside (``opens``) or inside (``stays``)."""
    text = F.col("text")

    def ends_inside_quotes(prefix: str) -> Column:
        return ~csv_text.has_balanced_quotes(F.concat(F.lit(prefix), text))

    has_quote = text.contains('"')
    return _with_line_numbers(lines).withColumns(
        {
            "opens": has_quote & ends_inside_quotes(","),
            "stays": ~has_quote | ends_inside_quotes('"'),
        }
    )


def _summarize_blocks(lines: DataFrame) -> DataFrame:
    """Return each block's ``first_line`` and its outcome for both possible start states.

    ``if_outside`` and ``if_inside`` hold the end state and number of record starts for a block
    that starts outside and inside quotes, respectively.
    """
    # Only blank lines and those that can change the quote state matter; pack each into one integer.
    packed_sql = "line * 8 + int(is_blank) * 4 + int(opens) * 2 + int(stays)"
    blocks_df = (
        _with_quote_transitions(lines)
        .groupBy("file", *_BLOCK_KEYS)
        .agg(
            F.count("*").alias("lines"),
            F.bool_or("opens").alias("opens_a_quote"),
            F.expr("min_by(text, line) FILTER (WHERE NOT is_blank) AS first_line"),
            F.expr(
                f"collect_list({packed_sql}) FILTER (WHERE is_blank OR opens OR NOT stays) AS notable"
            ),
        )
    )
    outcome_sql = """aggregate(
        sort_array(notable),
        named_struct('inside', {}, 'line', 0L, 'skipped', 0L),
        (past, next) -> named_struct(
            'inside', getbit(next, if(past.inside, 0, 1)) = 1,
            'line', next div 8,
            'skipped', past.skipped + if(past.inside, next div 8 - past.line, getbit(next, 2))),
        past -> named_struct(
            'ends_inside', past.inside,
            'starts', if(past.inside, past.line, lines) - past.skipped))"""
    return blocks_df.withColumns(
        {
            "if_outside": F.expr(outcome_sql.format("false")),
            "if_inside": F.expr(outcome_sql.format("true")),
        }
    ).drop("notable")


def _resolve_block_states(summaries_df: DataFrame) -> DataFrame:
    """Chain each file's blocks to resolve their ``starts_inside``, header and record counts."""
    file_window = Window.partitionBy("file").orderBy("block")
    full_file_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    transitions = {
        "opens": F.col("if_outside.ends_inside"),
        "stays": F.col("if_inside.ends_inside"),
    }
    blocks_df = _with_start_state(
        summaries_df.withColumns(transitions), file_window, F.lit(False)
    )
    has_header = F.isnotnull("first_line") & (
        F.count("first_line").over(file_window) == 1
    )
    header = F.regexp_replace(
        F.first("first_line", True).over(full_file_window), r"\r\z", ""
    )
    annotated_df = blocks_df.withColumns(
        {
            "headers": has_header.cast("int"),
            "header": header,
            "is_last": F.isnull(F.lead("block").over(file_window)),
        }
    )
    return annotated_df.withColumn(
        "header", csv_text.fields(F.col("header"))
    ).selectExpr(
        "file",
        *_BLOCK_KEYS,
        "header",
        "headers",
        "opens_a_quote",
        "inside AS starts_inside",
        "if(inside, if_inside, if_outside).starts - headers AS records",
        "is_last AND if(inside, stays, opens) AS is_unclosed",
    )


def _with_start_state(
    rows: DataFrame, window: WindowSpec, initial_state: Column
) -> DataFrame:
    """Add ``inside``: whether each line or block in an ordered window starts inside quotes.

    Each row preserves the quote state, flips it, or sets it unconditionally. A row's start state
    is therefore the last state set, inverted if an odd number of flips followed.
    """
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    is_flipped = (
        F.count_if(F.expr("opens AND NOT stays")).over(preceding_window) % 2 == 1
    )
    last_set_state = F.last(
        F.expr("if(opens = stays, opens <> flipped, NULL)"), True
    ).over(preceding_window)
    starts_inside = F.coalesce(last_set_state, initial_state) != F.col("flipped")
    return rows.withColumn("flipped", is_flipped).withColumn("inside", starts_inside)


def _read_single_line_records(export: ExportMetadata) -> DataFrame:
    """Read the records (row_no, text) of an export that has one record per non-blank line."""
    lines_df = _with_line_numbers(export.lines.filter("NOT is_blank")).join(
        export.blocks, _BLOCK_KEYS
    )
    return lines_df.filter("line > headers").selectExpr(
        "before + line - headers AS row_no", "text"
    )


def _read_multiline_records(export: ExportMetadata) -> DataFrame:
    """Read the records (row_no, text) of any export, including those that span lines or blocks."""
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("line")
    lines_df = _with_quote_transitions(export.lines).join(export.blocks, _BLOCK_KEYS)
    record_start_count = F.count_if(F.expr("NOT (inside OR is_blank)")).over(
        block_window
    )
    fragments_df = (
        _with_start_state(lines_df, block_window, F.col("starts_inside"))
        .withColumn("started", record_start_count)
        .filter("inside OR NOT is_blank AND started > headers")
        .withColumn("row_no", F.expr("before + started - headers"))
    )
    sorted_fragments = F.sort_array(F.collect_list(F.struct("block", "line", "text")))
    by_record = fragments_df.filter("inside OR opens").groupBy("row_no")
    multiline_df = by_record.agg(
        F.array_join(sorted_fragments["text"], "\n").alias("text")
    )
    return (
        fragments_df.filter("NOT (inside OR opens)")
        .select("row_no", "text")
        .union(multiline_df)
    )


def _ordered_digest_sql() -> str:
    """Return SQL that hashes the parts' checksums and offsets, independent of aggregation order."""
    part_hash = "md5(concat(before, ':', checksum))"
    halves = (
        f"CAST(conv(substr({part_hash}, {start}, 16), 16, 10) AS decimal(20,0))"
        for start in (1, 17)
    )
    sums = ", ".join(f"sum(if(block = 0, {half}, 0))" for half in halves)
    return f"md5(concat_ws(':', {sums}))"
