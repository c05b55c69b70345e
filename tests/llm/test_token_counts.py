import json
import os
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from courselake.llm import queries
from courselake.llm.arrays import iter_byte_batches
from courselake.llm.tables import read_documents
from courselake.llm.token_counts import (
    Vocabulary,
    _count_in_chunks,
    _TokenCounter,
    count_tokens,
)
from tests.llm.corpora import generate_words, texts, with_conflicting_columns
from tests.support import sort_rows, physical_plan, collect_sorted

TEXT_FRAGMENTS = [
    *" " * 12,
    *"\n\t\r\x0b\x1c\x00\x85  　́▁Σςİß😀中é'!.7",
    "'s",
    "'LL",
    "word",
    "The",
    "да",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "<s>",
]
TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_reference_counter(path):
    if path.endswith(".model"):
        model = SentencePieceProcessor(model_file=path)
        return lambda text: len(model.encode(text or ""))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize("name", TOKENIZERS)
def test_counts_match_reference_tokenizer_on_full_texts(spark, name):
    rng = random.Random(10)
    samples = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40))) for _ in range(2000)
    ]
    samples += [None, "", " ", " ".join(generate_words(1, 40_000)), "中文" * 5000]
    rows = [*enumerate(samples), (0, samples[0]), (None, "a b")]
    vocabulary = Vocabulary.load(tokenizer_path(name))
    docs = with_conflicting_columns(texts(spark, rows), "n_tokens", "pieces")

    result = count_tokens(docs, vocabulary, batch_bytes=5000)

    reference_counter = make_reference_counter(tokenizer_path(name))
    assert vocabulary.splits_at_spaces and "Exchange" not in physical_plan(result)
    assert collect_sorted(result.drop("text")) == sort_rows(
        (doc_id, reference_counter(text), "mine") for doc_id, text in rows
    )


@pytest.mark.parametrize("name", TOKENIZERS)
def test_splitting_at_every_word_end_preserves_counts(name):
    rng = random.Random(11)
    samples = [
        "".join(rng.choices([*TEXT_FRAGMENTS, *",:;、。，²"], k=30))
        for _ in range(2000)
    ]
    encode = Vocabulary.load(tokenizer_path(name)).encoder()
    counts = [_count_in_chunks(text, encode, 1) for text in samples]
    assert counts == list(map(make_reference_counter(tokenizer_path(name)), samples))


@pytest.mark.parametrize("name", TOKENIZERS)
def test_long_text_without_spaces_is_tokenized_in_chunks(name, monkeypatch):
    samples = [
        "中文的字，很多。" * 10_000,
        "\n".join(generate_words(1, 10_000)),
        "".join(generate_words(2, 10_000)),
    ]
    vocabulary = Vocabulary.load(tokenizer_path(name))
    encode, chunk_lengths = vocabulary.encoder(), []

    def encode_spy(chunks):
        chunk_lengths.extend(map(len, chunks))
        return encode(chunks)

    monkeypatch.setattr(Vocabulary, "encoder", lambda _: encode_spy)
    counts = _TokenCounter(vocabulary, {}).count(pa.array(samples))

    assert counts.tolist() == list(
        map(make_reference_counter(tokenizer_path(name)), samples)
    )
    assert max(chunk_lengths) < 20_000


def test_splitting_is_disabled_when_added_token_could_span_boundary(tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer.add_tokens(["New York", "<slot7>"])
    tokenizer.save(str(tmp_path / "extended.json"))
    vocabulary = Vocabulary.load(str(tmp_path / "extended.json"))
    assert not vocabulary.splits_at_spaces and not vocabulary.splits_at_word_ends


def test_text_is_not_split_or_truncated_when_tokens_span_spaces(spark, tmp_path):
    config = json.loads(
        Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json")).to_str()
    )
    config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": " "},
        "content": "",
    }
    tokenizer = Tokenizer.from_str(json.dumps(config))
    text = "with out any thing in side"
    expected = len(tokenizer.encode(text))
    tokenizer.enable_truncation(2)
    tokenizer.save(str(tmp_path / "spaceless.json"))

    vocabulary = Vocabulary.load(str(tmp_path / "spaceless.json"))

    assert not vocabulary.splits_at_spaces
    assert (
        count_tokens(texts(spark, [(1, text)]), vocabulary).first().n_tokens == expected
    )
    assert collect_sorted(count_tokens(texts(spark, []), vocabulary)) == []


def test_batches_are_balanced_by_bytes_not_rows():
    batches = iter_byte_batches(
        pa.array(["é" * 50, *["x" * 10] * 10, None, "y"]), 100, row_bytes=0
    )
    assert list(batches) == [slice(0, 1), slice(1, 11), slice(11, 13)]


def test_query_matches_reference_tokenizer(spark, data_dir):
    reference_counter = make_reference_counter(tokenizer_path("word_bpe_49k.json"))
    docs = collect_sorted(read_documents(spark, data_dir), "doc_id", "text")
    expected = [
        (doc_id, len((text or "").encode()), reference_counter(text))
        for doc_id, text in docs
    ]
    result = queries.token_counts(spark, data_dir)
    assert collect_sorted(result) == [(*row, row[2] > 2048) for row in expected]
