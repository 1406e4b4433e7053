"""Token counting with a digest-keyed cache, so each distinct text is encoded only once per tokenizer.

The cache is a Parquet directory of (``digest``, ``n_tokens``) partitioned by tokenizer version. It is append-only
and each entry is independently valid, so interrupted or concurrent runs are safe.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from importlib.metadata import version
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreline.llm.tasks import WorkerSingleton, map_partitions
from scoreline.operators.joins import null_safe_join
from scoreline.sources import storage
from scoreline.sources.workspace import materialize

CACHE_SCHEMA = "digest BINARY, n_tokens BIGINT"
LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
MAX_VOCABULARY_BYTES = 64 << 20

# A byte-level tokenizer never emits a token spanning a word and the following space. Splitting there yields
# pretokens that repeat frequently and take little memory to encode, regardless of the text's length.
_PRETOKEN_PATTERN = re.compile(r"(?s).(?:[^ ]+|(?<![\w!-~]) )*")
MAX_CACHED_PRETOKENS = 1 << 20
MAX_CACHED_PRETOKEN_LENGTH = 40


def pretokenize(text: str) -> list[str]:
    """Split the text before each space that follows a word."""
    return _PRETOKEN_PATTERN.findall(text)


class _PretokenCountCache(dict):
    """Bounded cache of token counts per pretoken. Only short pretokens are cached."""

    def __init__(self, counter: Callable[[str], int]):
        self._count = counter

    def __missing__(self, pretoken: str) -> int:
        n_tokens = self._count(pretoken)
        if (
            len(pretoken) <= MAX_CACHED_PRETOKEN_LENGTH
            and len(self) < MAX_CACHED_PRETOKENS
        ):
            self[pretoken] = n_tokens
        return n_tokens


def _build_tokenizers_counter(content: bytes) -> Callable[[str], int]:
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pre_tokenizer = tokenizer.pre_tokenizer
    can_split_at_spaces = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not any(
            token.rstrip or " " in token.content
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )

    def count(text: str) -> int:
        return len(tokenizer.encode(text, add_special_tokens=False))

    cache = _PretokenCountCache(count)
    return (
        (lambda text: sum(map(cache.__getitem__, pretokenize(text))))
        if can_split_at_spaces
        else count
    )


def _build_sentencepiece_counter(content: bytes) -> Callable[[str], int]:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file's content and the library that loads it. Only that library needs to be installed."""

    library: str
    content: bytes

    @classmethod
    def read(cls, path: str | Path) -> Vocabulary:
        """Load a ``.json`` or ``.model`` file on the driver. Executors receive its content by broadcast."""
        path = Path(path)
        if path.suffix not in LIBRARIES or path.stat().st_size > MAX_VOCABULARY_BYTES:
            raise ValueError(
                f"{path} must be a .json or .model file of at most {MAX_VOCABULARY_BYTES} bytes"
            )
        return cls(LIBRARIES[path.suffix], path.read_bytes())

    @property
    def version_digest(self) -> str:
        """Return a SHA-256 digest of the library name, library version and file content."""
        return hashlib.sha256(
            f"{self.library} {version(self.library)}\n".encode() + self.content
        ).hexdigest()

    def counter(self) -> Callable[[str], int]:
        """Build a function that counts a text's tokens, without added special tokens, truncation or padding."""
        return (
            _build_tokenizers_counter
            if self.library == "tokenizers"
            else _build_sentencepiece_counter
        )(self.content)


def _read_cached_counts(partition_path: str, digests: DataFrame) -> DataFrame:
    """Read the cache entries matching ``digests``. If ``digests`` is small, the cache is scanned without a shuffle."""
    spark = digests.sparkSession
    if not storage.exists(spark, partition_path):
        return digests.selectExpr("digest", "0L AS n_tokens").limit(0)
    entries = spark.read.schema(CACHE_SCHEMA).parquet(partition_path)
    return materialize(entries.join(digests, "digest", "left_semi"), "hits")


def _compute_token_counts(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    counter = WorkerSingleton(texts.sparkSession, vocabulary.counter)

    def count_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        seen_digests = set()
        for digest, text in rows:
            if digest not in seen_digests:
                seen_digests.add(digest)
                yield digest, counter.value(text)

    return map_partitions(texts.select("digest", "text"), count_partition, CACHE_SCHEMA)


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    cache_path: str,
    normalise: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, and append new counts to ``cache_path``.

    Texts are normalised before counting and hashing: null becomes empty, invalid UTF-8 becomes U+FFFD, and then
    ``normalise`` is applied. Use it to match the preprocessing of your training data, such as trimming.

    Distinct cache misses are found by grouping digests only. One document per miss is then fetched by id, so heavily
    duplicated texts do not create hot keys, and texts are not shuffled when misses are few. The cache is read once.

    Rows with null or duplicate ids are preserved. Empty input produces empty output. Other columns are ignored.
    """
    partition_path = storage.child(cache_path, f"tokenizer={vocabulary.version_digest}")
    normalised_text = normalise(F.make_valid_utf8(F.coalesce("text", F.lit(""))))
    texts = docs.select("doc_id", normalised_text.alias("text")).withColumn(
        "digest", F.unhex(F.sha2("text", 256))
    )
    digests = materialize(
        texts.selectExpr("doc_id", "digest", "bigint(octet_length(text)) AS n_bytes"),
        "digests",
    )

    unique_digests = materialize(
        digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id")), "wanted"
    )
    hits = _read_cached_counts(partition_path, unique_digests)
    misses = (
        unique_digests
        if hits.isEmpty()
        else materialize(unique_digests.join(hits, "digest", "left_anti"), "misses")
    )
    new_counts = materialize(
        _compute_token_counts(
            null_safe_join(texts, misses, ["doc_id", "digest"], "left_semi"), vocabulary
        ),
        "fresh",
    )
    new_counts.write.mode("append").parquet(partition_path)

    counts = (
        hits.unionByName(new_counts)
        .groupBy("digest")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
    return null_safe_join(digests, counts, ["digest"]).select(
        "doc_id", "n_bytes", "n_tokens"
    )
