"""Test token counts against the tokenizer libraries and verify cache reuse."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from scoreline.llm import queries
from scoreline.llm.token_counts import Vocabulary, count_tokens, pretokenize
from tests.llm.support import documents, numbered, random_text, query
from tests.support import assert_rows

BYTE_BPE = "byte_bpe_50k.json"


def tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_token_counter(name: str):
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=tokenizer_path(name))
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize("name", [BYTE_BPE, "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_edge_case_counts_match_tokenizer_library(
    spark, as_on_a_cluster, tmp_path, name
):
    texts = [
        None,
        "",
        "  two\n\nlines ",
        "a<|endoftext|>b </s>",
        "größer 😀 中文",
        random_text(1, 50_000),
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (9, "twice"),
        (9, "twice"),
        (9, "same id"),
        (10, "twice"),
    ]
    count_fn = reference_token_counter(name)
    expected = [
        (doc_id, len((text or "").encode()), count_fn(text or ""))
        for doc_id, text in rows
    ]
    assert_rows(
        count_tokens(
            documents(spark, rows), Vocabulary.read(tokenizer_path(name)), str(tmp_path)
        ),
        expected,
    )


def test_encodes_only_distinct_cache_misses_per_tokenizer(spark, tmp_path):
    def run_and_get_cache_size(texts, name=BYTE_BPE):
        counts = count_tokens(
            numbered(spark, texts),
            Vocabulary.read(tokenizer_path(name)),
            str(tmp_path),
            F.trim,
        )
        assert counts.count() == len(texts)
        return spark.read.parquet(str(tmp_path)).count()

    assert run_and_get_cache_size([]) == 0
    assert run_and_get_cache_size(["a", "a ", "b", None, ""] * 20) == 3
    assert run_and_get_cache_size(["a", "b", "c"]) == 4
    assert run_and_get_cache_size(["a", "b"], "piece_bpe_32k.model") == 6


def test_reuses_cached_counts_and_ignores_duplicate_entries(spark, tmp_path):
    vocabulary = Vocabulary.read(tokenizer_path(BYTE_BPE))
    # Use a fake count so that it can only come from the cache.
    cache_entries = spark.range(2).selectExpr(
        "unhex(sha2('a', 256)) AS digest", "99L AS n_tokens"
    )
    cache_entries.write.parquet(
        str(tmp_path / f"tokenizer={vocabulary.version_digest}")
    )
    assert_rows(
        count_tokens(numbered(spark, ["a", "b"]), vocabulary, str(tmp_path)),
        [(0, 1, 99), (1, 1, 1)],
    )


def test_result_does_not_rescan_cache_files(spark, tmp_path):
    vocabulary = Vocabulary.read(tokenizer_path(BYTE_BPE))
    count_tokens(numbered(spark, ["a", "other"]), vocabulary, str(tmp_path))
    counts = count_tokens(numbered(spark, ["a", "b c"]), vocabulary, str(tmp_path))
    assert not any(str(tmp_path) in file for file in counts.inputFiles())
    assert_rows(counts, [(0, 1, 1), (1, 3, 2)])


def test_pretokenize_preserves_token_count():
    fragments = [
        "a",
        "é",
        "7",
        " ",
        " ",
        "\n",
        "'s",
        "'",
        "!",
        "\u00a0",
        "\x85",
        "\x1c",
        "\u3000",
        "😀",
        "<|endoftext|>",
    ]
    text = "".join(random.Random(1).choices(fragments, k=20_000))
    count_fn = reference_token_counter(BYTE_BPE)
    parts = pretokenize(text)
    assert (
        len(parts) > 500
        and "".join(parts) == text
        and sum(map(count_fn, parts)) == count_fn(text)
    )


def test_rejects_unsupported_tokenizer_format():
    with pytest.raises(ValueError, match="must be a .json or .model file"):
        Vocabulary.read(tokenizer_path("byte_bpe_50k.tiktoken"))


def test_token_counts_query_covers_every_document(spark, sample_archive):
    count_fn = reference_token_counter(BYTE_BPE)
    texts = query(sample_archive, "SELECT doc_id, text FROM documents")
    expected = [
        (doc_id, len(text.encode()), n := count_fn(text), n > 1024)
        for doc_id, text in texts
    ]
    assert_rows(queries.token_counts(spark, sample_archive), expected)
