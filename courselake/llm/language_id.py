"""Compression-based language identification.

Each language has a zstandard raw-content dictionary built from its common words. A text is
compressed with every dictionary and assigned the language with the smallest output. The prediction
is rejected if the margin over the runner-up is too small, as with mixed or very short texts.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.llm.arrays import iter_byte_batches
from courselake.llm.words import NORMALIZED_BYTES
from courselake.operators.frames import create_small_df

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_LETTER_BYTES = NORMALIZED_BYTES.translate(bytes.maketrans(b"0123456789", b" " * 10))
# Compress in chunks; otherwise a long text would mostly match itself rather than the dictionary.
_CHUNK_BYTES = 2048
# zstandard stores input uncompressed if the gain is small. This padding forces compression.
_TAIL = bytes(64)


def train_dictionaries(
    labeled_docs: DataFrame, sample_size: int = 1000, dictionary_bytes: int = 2**16
) -> dict[str, bytes]:
    """Train one dictionary per ``lang`` from the words with the highest document frequency.

    Each is trained on at most ``sample_size`` distinct full texts, sampled by hash. Rows with a null
    ``lang`` or no letters are ignored, and texts are deduplicated. Empty input returns no
    dictionaries; more than ``MAX_LANGUAGES`` labels raises ``ValueError``.
    """
    valid_docs = labeled_docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    hashed = valid_docs.select("lang", "text", F.xxhash64("text").alias("draw"))
    counts = (
        hashed.groupBy("lang").agg(F.count_distinct("draw")).take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang holds more than {MAX_LANGUAGES} different labels"
        )
    # Hashes are uniform, so these cutoffs prefilter the scan to slightly more than the sample size.
    oversample_size = sample_size + 8 * math.sqrt(sample_size) + 20
    cutoffs = [
        {
            "lang": lang,
            "task": partition_id,
            "cutoff": 2.0**64 * oversample_size / count - 2.0**63,
        }
        for partition_id, (lang, count) in enumerate(counts)
    ]
    cutoffs = create_small_df(
        labeled_docs.sparkSession, cutoffs, "lang string, task int, cutoff double"
    )
    candidates = (
        hashed.join(F.broadcast(cutoffs), "lang").filter("draw <= cutoff").distinct()
    )

    def build_dictionary(texts: pa.Table) -> pa.Table:
        sample = texts.sort_by("draw")["text"][:sample_size]
        doc_freq = Counter(
            word for text in sample for word in set(_tokenize(text.as_py()))
        )
        # Put the most frequent words last, where back-references to them are cheapest to encode.
        ranked = sorted(doc_freq, key=lambda word: (doc_freq[word], -len(word), word))
        content = b" ".join([b"", *ranked, b""])[-dictionary_bytes:]
        return pa.table({"lang": texts["lang"][:1], "content": [content]})

    per_language = candidates.repartitionById(max(len(counts), 1), "task").groupBy(
        "task"
    )
    return dict(
        per_language.applyInArrow(
            build_dictionary, "lang string, content binary"
        ).collect()
    )


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` based on each row's full text, without a shuffle.

    ``score`` is the margin: the relative size reduction over the runner-up, or 1 if there is only
    one dictionary. Rows below ``min_margin`` keep their prediction but are flagged as ``rejected``.
    Ties are broken by language name, with score 0. Null texts and texts without letters are rejected
    as ``und`` with score 0, as is every text if there are no dictionaries. Duplicate rows get the
    same result. Existing columns with the three output names are replaced; others pass through.
    """
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(
        dict(sorted(dictionaries.items()))
    )

    @F.arrow_udf("lang string, margin double")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = {
            lang: _build_compressor(content)
            for lang, content in broadcast_dicts.value.items()
        }
        result_type = pa.struct([("lang", pa.string()), ("margin", pa.float64())])
        for texts in batches:
            for row_slice in iter_byte_batches(texts):
                predictions = [
                    _classify(text, compressors)
                    for text in texts[row_slice].to_pylist()
                ]
                yield pa.array(predictions, result_type)

    # Mark the UDF nondeterministic so Spark does not recompress every text for a filter on the result.
    predicted = docs.withColumn(
        "lang_pred", predict_language.asNondeterministic()("text")
    )
    lang = F.col("lang_pred.lang")
    margin = F.col("lang_pred.margin")
    is_rejected = (lang == UNDETERMINED) | (margin < min_margin)
    return predicted.withColumns(
        {"lang_pred": lang, "score": margin, "rejected": is_rejected}
    )


def _tokenize(text: str) -> list[bytes]:
    return text.lower().encode().translate(_LETTER_BYTES).split()


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        5,
        source_size=_CHUNK_BYTES,
        dict_size=len(content),
        min_match=4,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _classify(
    text: str | None, compressors: Mapping[str, zstandard.ZstdCompressor]
) -> tuple[str, float]:
    if not (compressors and text and any(map(str.isalpha, text))):
        return UNDETERMINED, 0.0
    padded_text = b" ".join([b"", *_tokenize(text), b""])
    chunks = [
        padded_text[i : i + _CHUNK_BYTES] + _TAIL
        for i in range(0, len(padded_text), _CHUNK_BYTES)
    ]
    sizes = [
        sum(map(len, map(compressor.compress, chunks)))
        for compressor in compressors.values()
    ]
    best_lang = list(compressors)[int(np.argmin(sizes))]
    if len(sizes) == 1:
        return best_lang, 1.0
    best_size, runner_up_size = sorted(sizes)[:2]
    frame_overhead = len(chunks) * len(compressors[best_lang].compress(_TAIL))
    return best_lang, min(
        (runner_up_size - best_size) / max(runner_up_size - frame_overhead, 1), 1.0
    )
