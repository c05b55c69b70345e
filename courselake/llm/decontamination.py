"""Detect benchmark questions and answers in documents with an Aho-Corasick automaton.

Every sliding window of normalized words in a benchmark item is added to the automaton as a pattern.
Each document is normalized in the same way and scanned once; matches are mapped back to character
offsets in the original text. Documents are never shuffled.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselake.llm.arrays import iter_byte_batches
from courselake.llm.words import NORMALIZED_BYTES
from courselake.storage.scratch import materialize, release

_HITS_SCHEMA = "array<struct<first_word long, end_word long, start long, end long, item_id string>>"
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    item_texts: Sequence[str] = ("text",),
    window: int = 10,
    max_pattern_bytes: int = 2**23,
) -> DataFrame:
    """Scan documents for benchmark text, adding the ``n_words``, ``hits`` and ``n_hit`` columns.

    ``items`` has an ``item_id`` and the columns named in ``item_texts``, such as a question and an
    answer. Each text is split into sliding windows of ``window`` words; a shorter text is one window.
    ``hits`` lists, in text order, each span covered by an item's windows: word offsets
    ``first_word`` to ``end_word``, character offsets ``start`` to ``end`` (0-based, end-exclusive)
    and the ``item_id`` as a string. ``n_hit`` counts the words covered by any hit.

    An automaton uses about 40 bytes per pattern byte in every worker. A benchmark larger than
    ``max_pattern_bytes`` is split into shards of that size, with one scan each and identical results.

    Null or empty document and item texts have no words; empty ``items`` produce no hits. Hits for an
    item with a null id have a null ``item_id``. Items are deduplicated, while duplicate documents
    each get a result. Existing columns with the three output names are replaced; others pass through.
    """
    texts = items.select(
        F.col("item_id").cast("string"), F.explode(F.array(*item_texts)).alias("text")
    )
    texts = texts.filter("text IS NOT NULL").distinct()
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    num_shards = math.ceil(text_bytes * window / max_pattern_bytes)
    shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))

    scanned = checkpoint = docs.withColumn("hits", F.array().cast(_HITS_SCHEMA))
    for shard in range(num_shards):
        if shard:
            previous_checkpoint = checkpoint
            scanned = checkpoint = materialize(scanned)
            release(previous_checkpoint)
        scanned = _add_hits(scanned, texts.filter(shard_id == shard), window)
    return scanned.withColumn("n_hit", _count_covered_words(F.col("hits")))


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Drop documents with any :func:`find_contamination` hit, preserving all input columns."""
    nested = docs.select("text", F.struct("*").alias("document"))
    return (
        find_contamination(nested, items, **options)
        .filter("n_hit = 0")
        .select("document.*")
    )


def _add_hits(docs: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """Scan documents for the given item texts and merge the matches into their existing hits."""
    broadcast_automaton = docs.sparkSession.sparkContext.broadcast(
        _build_automaton(texts.collect(), window)
    )

    @F.arrow_udf(f"n_words long, hits {_HITS_SCHEMA}")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = broadcast_automaton.value
        offset_fields = [
            (name, pa.int64()) for name in ("first_word", "end_word", "start", "end")
        ]
        hit_type = pa.struct([*offset_fields, ("item_id", pa.string())])
        result_type = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(hit_type))])
        for batch in batches:
            for row_slice in iter_byte_batches(batch):
                results = [
                    _scan_text(text or "", automaton)
                    for text in batch[row_slice].to_pylist()
                ]
                yield pa.array(results, result_type)

    # Mark the UDF nondeterministic so Spark does not rescan every text for a filter on the result.
    scanned = docs.withColumn("n_words", scan.asNondeterministic()("text"))
    hits = F.sort_array(F.concat("hits", "n_words.hits"))
    return scanned.withColumns({"n_words": F.col("n_words.n_words"), "hits": hits})


def _tokenize(text: str) -> list[bytes]:
    return text.encode().translate(NORMALIZED_BYTES).split()


def _join_with_padding(words: Sequence[bytes]) -> str:
    """Join and pad words with spaces so only whole words match, decoding one character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _build_automaton(
    texts: Sequence[tuple[str | None, str]], window: int
) -> ahocorasick.Automaton:
    item_ids_by_pattern = defaultdict(set)
    for item_id, text in texts:
        if words := _tokenize(text):
            for start in range(max(len(words) - window, 0) + 1):
                item_ids_by_pattern[
                    _join_with_padding(words[start : start + window])
                ].add(item_id)
    automaton = ahocorasick.Automaton()
    for pattern, item_ids in item_ids_by_pattern.items():
        automaton.add_word(pattern, (pattern.count(" ") - 1, tuple(item_ids)))
    automaton.make_automaton()
    return automaton


def _scan_text(text: str, automaton: ahocorasick.Automaton) -> tuple[int, list[tuple]]:
    words = _tokenize(text)
    padded_text = _join_with_padding(words)
    spans_by_item = defaultdict(list)
    end_word, char_offset = 0, 1
    for last_char, (length, item_ids) in (
        automaton.iter(padded_text) if len(automaton) else ()
    ):
        end_word += padded_text.count(" ", char_offset, last_char + 1)
        char_offset = last_char + 1
        for item_id in item_ids:
            spans = spans_by_item[item_id]
            if spans and spans[-1][1] >= end_word - length:
                spans[-1] = min(spans[-1][0], end_word - length), end_word
            else:
                spans.append((end_word - length, end_word))
    word_bounds = (
        [match.span() for match in _WORD.finditer(text)] if spans_by_item else []
    )
    return len(words), [
        (start, end, word_bounds[start][0], word_bounds[end - 1][1], item_id)
        for item_id, spans in spans_by_item.items()
        for start, end in spans
    ]


def _count_covered_words(hits: Column) -> Column:
    def merge_hit(acc: Column, hit: Column) -> Column:
        max_end = F.greatest(acc.reach, hit.end_word)
        word_count = acc.words + max_end - F.greatest(acc.reach, hit.first_word)
        return F.struct(word_count.alias("words"), max_end.alias("reach"))

    initial = F.expr("named_struct('words', 0L, 'reach', 0L)")
    return F.aggregate(hits, initial, merge_hit, lambda acc: acc.words)
