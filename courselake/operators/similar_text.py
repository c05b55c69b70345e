"""Find all pairs of strings within edit distance 1 without a cross join.

Two such strings become equal after deleting at most one character from each. Every distinct string
is therefore hashed once per possible deletion, and only strings that share a hash are compared.
The number of strings per hash is bounded by the alphabet size, regardless of block size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.operators.skew import skew_aware_join, get_shuffle_partitions
from courselake.storage.scratch import materialize

_CHUNK_SIZE = 64
_TILE_ROWS = 256


def find_pairs_within_one_edit(rows: DataFrame) -> DataFrame:
    """Return matching pairs (id_a < id_b, distance) of rows (id, block, text) within each block.

    Ids must be unique, and ``block`` and ``text`` must not be null. The input is read twice.
    """
    texts = materialize(
        rows.groupBy("block", "text").agg(
            F.min("id").alias("text_id"),
            F.count("*").alias("copies"),
            F.ceil(F.count("*") / _TILE_ROWS).alias("tiles"),
        )
    )
    exact_matches = texts.filter("copies > 1").selectExpr(
        "text_id AS text_id_a",
        "tiles AS tiles_a",
        "text_id AS text_id_b",
        "tiles AS tiles_b",
        "0 AS distance",
    )
    row_tiles = skew_aware_join(
        rows, texts, ["block", "text"], spread_by=["id"]
    ).selectExpr("id", "text_id", "pmod(xxhash64(id), tiles) AS tile")
    return _expand_to_row_pairs(
        exact_matches.unionByName(_find_one_edit_text_pairs(texts)), row_tiles
    )


def _find_one_edit_text_pairs(texts: DataFrame) -> DataFrame:
    # Force a sort-merge join. Spark estimates the signatures' size from the much smaller source
    # strings, so it could otherwise choose an unsafe broadcast.
    signatures = _compute_deletion_signatures(texts).hint("merge")
    candidates = (
        signatures.toDF("text_id_a", "signature")
        .join(signatures.toDF("text_id_b", "signature"), "signature")
        .filter("text_id_a < text_id_b")
        .select("text_id_a", "text_id_b")
        .distinct()
    )
    return (
        candidates.join(_add_column_suffix(texts, "a"), "text_id_a")
        .join(_add_column_suffix(texts, "b"), "text_id_b")
        .filter("block_a = block_b AND levenshtein(text_a, text_b, 1) = 1")
        .selectExpr("text_id_a", "tiles_a", "text_id_b", "tiles_b", "1 AS distance")
    )


def _compute_deletion_signatures(texts: DataFrame) -> DataFrame:
    """Hash each string and all of its single-character deletions, chunk by chunk.

    A chunk's prefix and suffix are hashed once for all deletions within it, which avoids copying
    a long string once per character.
    """
    chunks = texts.selectExpr(
        "*", f"explode(sequence(0, length(text), {_CHUNK_SIZE})) AS start"
    )
    context_hashes = chunks.selectExpr(
        "text_id",
        f"substr(text, start + 1, {_CHUNK_SIZE + 1}) AS chunk",
        f"xxhash64(block, left(text, start), substr(text, start + {_CHUNK_SIZE + 1})) AS around_whole",
        f"xxhash64(block, left(text, start), substr(text, start + {_CHUNK_SIZE + 2})) AS around_cut",
    )
    deletions = context_hashes.selectExpr(
        "*", "explode(sequence(0, length(chunk))) AS cut"
    )
    full_hash = F.expr(f"xxhash64(around_whole, left(chunk, {_CHUNK_SIZE}))")
    deletion_hash = F.expr("xxhash64(around_cut, overlay(chunk, '', cut, 1))")
    return deletions.select(
        "text_id", F.when(F.col("cut") == 0, full_hash).otherwise(deletion_hash)
    )


def _expand_to_row_pairs(text_pairs: DataFrame, row_tiles: DataFrame) -> DataFrame:
    """Expand string pairs to row pairs, using tiles to distribute frequent strings across tasks."""
    pairs = text_pairs
    for side in "ab":
        pairs = pairs.selectExpr(
            "*", f"explode(sequence(0, tiles_{side} - 1)) AS tile_{side}"
        )
    for side in "ab":
        # These joins fan out, so their small input must not be coalesced or broadcast.
        join_keys = [f"text_id_{side}", f"tile_{side}"]
        repartitioned = pairs.repartition(get_shuffle_partitions(pairs), *join_keys)
        pairs = repartitioned.join(
            _add_column_suffix(row_tiles, side).hint("merge"), join_keys
        )
    return pairs.filter("distance = 1 OR id_a < id_b").selectExpr(
        "least(id_a, id_b) AS id_a", "greatest(id_a, id_b) AS id_b", "distance"
    )


def _add_column_suffix(rows: DataFrame, suffix: str) -> DataFrame:
    return rows.toDF(*(f"{name}_{suffix}" for name in rows.columns))
