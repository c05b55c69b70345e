import random
from collections import defaultdict
from itertools import product
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from courselake.llm import queries
from courselake.llm.sharding import (
    build_file_manifest,
    hilbert_index,
    assign_hilbert_shards,
    write_shards,
)
from courselake.llm.tables import read_documents
from tests.llm.corpora import with_conflicting_columns
from tests.support import make_df, sort_rows, collect_sorted


def validate_and_group_shards(rows):
    """Group rows by shard in slot order, asserting contiguous slots and Hilbert curve ordering."""
    rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    assert [row.curve_index for row in rows] == sorted(row.curve_index for row in rows)
    shards = defaultdict(list)
    for row in rows:
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 1), (2, 5), (3, 3), (4, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    grid = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(list(grid.T), bits)
    assert sorted(index) == list(range(len(grid)))
    assert (np.abs(np.diff(grid[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_files_have_narrow_min_max_ranges_in_every_dimension(spark, tmp_path):
    grid_df = spark.range(1024).selectExpr(
        "id AS doc_id", "pow(2, id % 32) AS x", "format_string('k%02d', id div 32) AS y"
    )
    written_df = write_shards(
        assign_hilbert_shards(grid_df, ["x", "y"], 16), str(tmp_path / "shards")
    )
    files = build_file_manifest(written_df, ["x", "y"]).collect()
    assert collect_sorted(written_df, *grid_df.columns) == collect_sorted(grid_df)
    assert [file.rows for file in files] == [64] * 16
    assert sum(file.x["min"] <= 8 <= file.x["max"] for file in files) == 4
    assert sum(file.y["min"] <= "k20" <= file.y["max"] for file in files) == 4


@pytest.mark.parametrize("is_weighed", [False, True], ids=["by rows", "by weight"])
def test_shards_are_balanced_despite_skew_nulls_and_duplicates(spark, is_weighed):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(7)
    rows = [
        (
            n,
            *(
                ("hot", 5)
                if n % 2
                else (rng.choice([None, "", "a", "é"]), rng.randrange(90))
            ),
        )
        for n in range(997)
    ]
    rows += [rows[0], rows[0], (None, None, None), (1000, "x" * 10**6, 0)]
    docs = make_df(session, "doc_id long, source string, size long", rows)
    docs = with_conflicting_columns(docs, "shard", "slot", "row", "weight", "rank")

    sharded_df = assign_hilbert_shards(
        docs, ["source", "size"], 7, F.col("size") if is_weighed else None
    )

    result = sharded_df.collect()
    assert sort_rows(row[:6] for row in result) == sort_rows(
        (*row, *["mine"] * 3) for row in rows
    )
    shards = validate_and_group_shards(result).values()
    if is_weighed:
        totals = [sum(row["size"] or 1 for row in shard_rows) for shard_rows in shards]
        assert all(abs(total - sum(totals) / 7) <= 89 for total in totals)
    else:
        assert sorted(map(len, shards)) == [143] * 7


def test_fewer_rows_than_shards_leaves_empty_shards(spark):
    def assign_shards(*rows):
        docs = make_df(spark, "doc_id long, source string", rows)
        return collect_sorted(
            assign_hilbert_shards(docs, ["source"], 8), "doc_id", "shard", "slot"
        )

    assert assign_shards() == []
    assert assign_shards((2, None), (1, None)) == [(1, 2, 0), (2, 6, 0)]


def test_query_writes_all_documents_to_size_balanced_shards(spark, data_dir):
    result = queries.hilbert_sharding(spark, data_dir).collect()
    docs = collect_sorted(read_documents(spark, data_dir), "doc_id", "text")
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    assert sort_rows(row[:3] for row in result) == [
        (n, len(b) + 1, crc32(b)) for n, b in encoded
    ]
    shards = validate_and_group_shards(result)
    totals = [sum(row["size"] for row in shards[shard]) for shard in range(8)]
    assert max(totals) - min(totals) <= max(row["size"] for row in result)
