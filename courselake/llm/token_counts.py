"""Count tokens exactly by batch encoding in Arrow UDFs, returning only the counts.

Texts are batched by byte size and split at safe boundaries that no token can span, so tokenizer
memory usage is independent of text length. Identical pieces have identical counts, so each worker
deduplicates and caches them, which makes counting several times faster than full encoding.

Texts are normally split on spaces. Long spans without spaces, such as Chinese prose, tables or
encoded data, are split where a word is followed by punctuation, a line break or a digit. A single
word is never split.
"""

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass, replace
from itertools import compress, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.llm.arrays import BATCH_BYTES, iter_byte_batches, counts_to_offsets

_ENCODER_BATCH_BYTES = 2**16
_CHUNK_CHARS = 2**14
# Limits the cache to about 100 MB per Python worker.
_MAX_CACHED_PIECES = 1_000_000
_MAX_CACHED_PIECE_BYTES = 14
# UTF-8 lead bytes of characters that may be whitespace.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_WORD_END = re.compile(r"(?<=[^\W_])(?=[\t\n\r,.:;、。，])|(?<=[A-Za-z])(?=[0-9])")
_PROBE_TEXT = (
    "It's one of the 12 345 cases , isn't it ?  Yes\n\n no\t x . . . Über été    a ́b"
    " в том 中文 字 ▁ y <|endoftext|> <s> z </s> <unk> end. "
    "a,b;c:1.5\td\r\ne\n\n f...中文。字，语、x86,'s"
)


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer that can be broadcast to executors."""

    content: bytes
    is_sentencepiece: bool
    splits_at_spaces: bool = False
    splits_at_word_ends: bool = False

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file.

        Each boundary type is enabled only if splitting on it preserves the token counts of the
        probe texts and of every vocabulary token that contains such a boundary.
        """
        file = Path(path)
        if file.suffix not in (".json", ".model"):
            raise ValueError(f"Expected a .json or .model file, not {path}")
        vocabulary = cls(file.read_bytes(), file.suffix == ".model")
        probes = [_PROBE_TEXT[:end] for end in range(len(_PROBE_TEXT) + 1)]
        probes += [
            token
            for token in vocabulary.tokens()
            if " " in token.strip() or _WORD_END.search(token)
        ]
        encode = vocabulary.encoder()
        space_split_counts = _TokenCounter(
            replace(vocabulary, splits_at_spaces=True), {}
        ).count(pa.array(probes))
        word_split_counts = [_count_in_chunks(probe, encode, 1) for probe in probes]
        expected_counts = encode(probes)
        return replace(
            vocabulary,
            splits_at_spaces=space_split_counts.tolist() == expected_counts,
            splits_at_word_ends=word_split_counts == expected_counts,
        )

    def tokens(self) -> list[str]:
        """Return the text of every token, including special tokens."""
        if self.is_sentencepiece:
            model = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return [
                model.id_to_piece(token_id).replace("▁", " ")
                for token_id in range(len(model))
            ]
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        ids = range(tokenizer.get_vocab_size())
        return [
            tokenizer.decode([token_id], skip_special_tokens=False) for token_id in ids
        ]

    def encoder(self) -> Callable[[list[str]], list[int]]:
        """Return a function that maps a batch of texts to their token counts."""
        if self.is_sentencepiece:
            model = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda texts: [
                len(ids) for ids in model.encode(texts, num_threads=1)
            ]
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [
            len(encoded)
            for encoded in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text without added special tokens.

    Null and empty texts have 0 tokens. Rows are counted independently, including duplicates, and
    no shuffle is needed. An existing ``n_tokens`` column is replaced; all other columns pass
    through unchanged, including nulls.
    """
    vocabulary_broadcast = docs.sparkSession.sparkContext.broadcast(astuple(vocabulary))
    # Each worker populates its own copy of this cache and reuses it across tasks.
    cache_broadcast = docs.sparkSession.sparkContext.broadcast({})

    @F.arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _TokenCounter(
            Vocabulary(*vocabulary_broadcast.value), cache_broadcast.value
        )
        for texts in batches:
            for batch_slice in iter_byte_batches(texts, batch_bytes):
                yield pa.array(counter.count(texts[batch_slice]))

    return docs.withColumn("n_tokens", token_count("text"))


def _count_in_chunks(
    text: str, encode: Callable[[list[str]], list[int]], chunk_chars: int
) -> int:
    """Count tokens in chunks, splitting at the first word end after ``chunk_chars`` characters.

    Each chunk is prefixed with the preceding character, whose token count is then subtracted. This
    ensures that a start-of-text marker added by the tokenizer is counted only once.
    """
    count = start = 0
    while start < len(text):
        boundary = _WORD_END.search(text, start + chunk_chars)
        end = boundary.start() if boundary else len(text)
        prefix = text[start - 1] if start else ""
        combined_count, prefix_count = encode([prefix + text[start:end], prefix])
        count = count + combined_count - prefix_count
        start = end
    return count


class _TokenCounter:
    """Batch token counter with a bounded cache of counts for short pieces."""

    def __init__(self, vocabulary: Vocabulary, cache: dict[str, int]) -> None:
        self._vocabulary = vocabulary
        self._encode = vocabulary.encoder()
        self._known = cache

    def count(self, texts: pa.Array) -> np.ndarray:
        pieces, first_piece_indices = self._cut(
            texts.fill_null("").cast(pa.large_string())
        )
        dict_encoded = pieces.dictionary_encode()
        token_counts = self._lengths(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        return np.diff(counts_to_offsets(token_counts)[first_piece_indices])

    def _cut(self, texts: pa.LargeStringArray) -> tuple[pa.Array, np.ndarray]:
        """Split the texts and return the pieces along with the index of each text's first piece.

        It is safe to split before a single space between two words.
        """
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        if not self._vocabulary.splits_at_spaces or offsets[0] == offsets[-1]:
            return texts, np.arange(len(offsets))

        text_bytes = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        is_boundary = np.zeros(len(text_bytes) + 1, bool)
        is_boundary[offsets] = True
        spaces = np.flatnonzero(
            (text_bytes == ord(" ")) & ~is_boundary[:-1] & ~is_boundary[1:]
        )
        spaces = spaces[
            (text_bytes[spaces - 1] > ord(" "))
            & ~np.isin(text_bytes[spaces + 1], _WHITESPACE_LEAD_BYTES)
        ]
        if self._vocabulary.is_sentencepiece:
            # SentencePiece treats its space marker, U+2581 (last UTF-8 byte 0x81), as a space too.
            spaces = spaces[text_bytes[spaces - 1] != 0x81]
        is_boundary[spaces] = True
        boundaries = np.flatnonzero(is_boundary)
        first_piece_indices = np.searchsorted(boundaries, offsets)
        if self._vocabulary.is_sentencepiece:
            # Drop the separating spaces, since SentencePiece prepends one to every piece.
            text_bytes = np.delete(text_bytes, spaces)
            boundaries = boundaries - np.searchsorted(spaces, boundaries)
        buffers = pa.py_buffer(boundaries), pa.py_buffer(text_bytes)
        return (
            pa.LargeStringArray.from_buffers(len(boundaries) - 1, *buffers),
            first_piece_indices,
        )

    def _lengths(self, pieces: pa.Array) -> np.ndarray:
        cache = self._known
        piece_texts = pieces.to_numpy(zero_copy_only=False)
        token_counts = np.fromiter(
            map(cache.get, piece_texts, repeat(-1)), np.int64, len(piece_texts)
        )
        byte_sizes = pc.binary_length(pieces).to_numpy()
        if self._vocabulary.splits_at_word_ends:
            for index in np.flatnonzero(byte_sizes > _ENCODER_BATCH_BYTES):
                token_counts[index] = _count_in_chunks(
                    piece_texts[index], self._encode, _CHUNK_CHARS
                )
        is_cacheable = byte_sizes <= _MAX_CACHED_PIECE_BYTES
        miss_indices = np.flatnonzero(token_counts < 0)
        for batch in iter_byte_batches(pieces.take(miss_indices), _ENCODER_BATCH_BYTES):
            texts = piece_texts[miss_indices[batch]].tolist()
            token_counts[miss_indices[batch]] = batch_counts = self._encode(texts)
            if len(cache) < _MAX_CACHED_PIECES:
                cache.update(
                    compress(
                        zip(texts, batch_counts),
                        is_cacheable[miss_indices[batch]].tolist(),
                    )
                )
        return token_counts
