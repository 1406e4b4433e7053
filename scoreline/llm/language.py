"""Hierarchical language identification: predict the family first, then the language within it.

Each stage is a vote among one-vs-one linear SVMs on hashed byte n-grams. An SVM that only has to separate two related
languages can concentrate its weights on the few features that distinguish them.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, combinations
from math import comb

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreline.llm.corpus import text_bytes
from scoreline.llm.sampling import uniform
from scoreline.llm.tasks import WorkerSingleton, map_partitions, map_rows

UNDETERMINED = "und"

# ISO 639-1 codes by language family. Any unlisted label belongs to the family "other".
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "semitic": ("am", "ar", "he", "mt"),
    "indo-iranian": ("bn", "fa", "gu", "hi", "mr", "ne", "pa", "ur"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "austronesian": ("id", "jv", "ms", "tl"),
}

FEATURE_BITS = 14
LONGEST_NGRAM = 4
# N-grams are counted in chunks of this size to bound memory use on long texts.
CHUNK_BYTES = 1 << 18
# Maximum number of SVMs. Limits the broadcast model to 128 MiB.
MAX_MACHINES = 2048
# Each training text is augmented with excerpts of these word counts, so the SVMs learn to classify short texts.
EXCERPT_WORDS = (1, 2, 5, 15)
# Maps the SVM target margin of 1 to a confidence of 0.98.
CONFIDENCE_SLOPE = 4.0

_NON_LETTER_BYTES = (string.digits + string.punctuation).encode()
_NON_LETTERS_TO_SPACES = bytes.maketrans(
    _NON_LETTER_BYTES, b" " * len(_NON_LETTER_BYTES)
)

# Sparse feature vector of a text: (indices, values).
Features = tuple[np.ndarray, np.ndarray]


def _split_words(text: bytes) -> list[bytes]:
    return (
        text.decode(errors="replace")
        .lower()
        .encode()
        .translate(_NON_LETTERS_TO_SPACES)
        .split()
    )


def _count_ngrams(data: np.ndarray) -> np.ndarray:
    """Count the n-grams that start in the first chunk of ``data``, per hash bucket."""
    ngrams = [data[: CHUNK_BYTES + LONGEST_NGRAM - 1].astype(np.uint32)]
    for width in range(1, LONGEST_NGRAM):
        ngrams.append(ngrams[-1][:-1] << 8 | ngrams[0][width:])
    buckets = np.concatenate([packed[:CHUNK_BYTES] for packed in ngrams]) * np.uint32(
        0x9E3779B1
    ) >> (32 - FEATURE_BITS)
    return np.bincount(buckets, minlength=1 << FEATURE_BITS)


def extract_features(words: Sequence[bytes]) -> Features:
    """Return the square roots of the relative frequencies of hashed 1- to 4-byte n-grams, as a sparse unit vector."""
    data = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
    counts = sum(
        _count_ngrams(data[start:]) for start in range(0, len(data), CHUNK_BYTES)
    )
    indices = np.flatnonzero(counts > 0)
    return indices, np.sqrt(counts[indices] / counts.sum()).astype(np.float32)


def fit_linear_svm(
    positives: Sequence[Features],
    negatives: Sequence[Features],
    cost: float = 2.0,
    epochs: int = 6,
) -> np.ndarray:
    """Fit the weights of a linear SVM with squared hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    examples = [(1, *features) for features in positives] + [
        (-1, *features) for features in negatives
    ]
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    dual_coefs = [0.0] * len(examples)
    diagonal = 0.5 / cost
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for i in rng.permutation(len(examples)).tolist():
            label, indices, values = examples[i]
            gradient = (
                label * float(weights[indices] @ values) - 1 + diagonal * dual_coefs[i]
            )
            if step := max(-gradient / (1 + diagonal), -dual_coefs[i]):
                dual_coefs[i] += step
                weights[indices] += label * step * values
    return weights


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One linear SVM per pair of classes. ``weights`` has one column per SVM, in the order of ``pairs``."""

    classes: list[str]
    pairs: list[tuple[int, int]]
    weights: np.ndarray

    @classmethod
    def fit(cls, examples: Mapping[str, Sequence[Features]]) -> OneVsOneClassifier:
        """Fit the classifier on training examples grouped by class."""
        classes = sorted(examples)
        pairs = list(combinations(range(len(classes)), 2))
        weights = np.zeros((1 << FEATURE_BITS, len(pairs)), np.float32)
        for pair_index, (i, j) in enumerate(pairs):
            weights[:, pair_index] = fit_linear_svm(
                examples[classes[i]], examples[classes[j]]
            )
        return cls(classes, pairs, weights)

    def predict(self, features: Features) -> tuple[str, float]:
        """Return the class with the most votes and a confidence from its minimum margin, which also breaks ties."""
        indices, values = features
        margins = np.full((len(self.classes), len(self.classes)), np.inf)
        for (i, j), margin in zip(
            self.pairs, values @ self.weights.take(indices, axis=0)
        ):
            margins[i, j], margins[j, i] = margin, -margin
        votes = (margins > 0).sum(axis=1)
        min_margins = margins.min(axis=1)
        best_index = np.lexsort((-min_margins, -votes))[0]
        return (
            self.classes[best_index],
            float(1 + np.tanh(CONFIDENCE_SLOPE * min_margins[best_index] / 2)) / 2,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier plus one language classifier per family."""

    between_families: OneVsOneClassifier
    within_family: dict[str, OneVsOneClassifier]

    def predict(self, text: bytes) -> tuple[str, float, str]:
        """Return the predicted language, a confidence between 0 and 1, and the language family."""
        features = extract_features(_split_words(text))
        family, family_confidence = self.between_families.predict(features)
        language, language_confidence = self.within_family[family].predict(features)
        return language, family_confidence * language_confidence, family


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def _generate_examples(rows: Iterator[tuple]) -> Iterator[tuple]:
    for sample_key, language, text in rows:
        words = _split_words(text)
        rng = np.random.default_rng(len(text))
        starts = rng.integers(len(words), size=len(EXCERPT_WORDS))
        excerpts = (
            words[start : start + length]
            for start, length in zip(starts, EXCERPT_WORDS)
        )
        for example_index, example_words in enumerate([words, *excerpts]):
            indices, values = extract_features(example_words)
            yield sample_key, example_index, language, indices.astype(np.int16), values


def _sample_training_features(
    labelled_docs: DataFrame, max_texts: int, seed: int
) -> dict[str, list[Features]]:
    """Collect features for a sample of at most ``max_texts`` texts and their excerpts, roughly balanced by language."""
    lang_counts = labelled_docs.groupBy("lang").count().take(MAX_MACHINES + 2)
    if not lang_counts:
        return {}
    count_by_lang = F.create_map(*map(F.lit, chain.from_iterable(lang_counts)))
    sample_key = (
        uniform(seed, "doc_id")
        * count_by_lang[F.col("lang")]
        * len(lang_counts)
        / max_texts
    )
    texts = labelled_docs.filter((sample_key < 1) & _has_letter()).select(
        sample_key.alias("draw"), "lang", text_bytes()
    )
    schema = "draw DOUBLE, number INT, lang STRING, present ARRAY<SMALLINT>, values ARRAY<FLOAT>"
    features = map_partitions(texts, _generate_examples, schema)
    sample = (
        features.orderBy(*features.columns)
        .limit(max_texts * (1 + len(EXCERPT_WORDS)))
        .toArrow()
    )
    examples: dict[str, list[Features]] = {}
    for language, indices, values in zip(
        sample["lang"].to_pylist(), sample["present"], sample["values"]
    ):
        examples.setdefault(language, []).append(
            (indices.values.to_numpy(), values.values.to_numpy())
        )
    return examples


def fit_language_model(
    docs: DataFrame,
    *,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    max_texts: int = 3000,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text`` on at most ``max_texts`` full texts, sampled by ``doc_id``.

    Rows with a null language or no letters are ignored; if none remain, the model has no classes.
    Rows are not deduplicated. Raises ``ValueError`` if the labels would need more than ``MAX_MACHINES`` SVMs.
    """
    family_by_lang = {
        language: family
        for family, languages in families.items()
        for language in languages
    }
    examples_by_family: dict[str, dict[str, list[Features]]] = {}
    for language, examples in _sample_training_features(
        docs.filter("lang IS NOT NULL"), max_texts, seed
    ).items():
        examples_by_family.setdefault(family_by_lang.get(language, "other"), {})[
            language
        ] = examples
    if (
        sum(
            comb(len(classes), 2)
            for classes in [examples_by_family, *examples_by_family.values()]
        )
        > MAX_MACHINES
    ):
        raise ValueError(
            "Too many languages in one family; give families that divide them more evenly"
        )
    pooled = {
        family: list(chain.from_iterable(by_lang.values()))
        for family, by_lang in examples_by_family.items()
    }
    within_family = {
        family: OneVsOneClassifier.fit(by_lang)
        for family, by_lang in examples_by_family.items()
    }
    return LanguageModel(OneVsOneClassifier.fit(pooled), within_family)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``family`` per row, from its full text alone, without a shuffle.

    Null texts and texts without letters get ``und``, score 0 and a null family, as do all rows if the model has no
    classes. Exact ties are broken alphabetically. Null and duplicate ids pass through, and other columns are ignored.
    """
    shared_model = WorkerSingleton(docs.sparkSession, lambda: model)

    def predict_row(doc_id: int | None, text: bytes, has_letter: bool) -> tuple:
        if has_letter and shared_model.value.within_family:
            return doc_id, *shared_model.value.predict(text)
        return doc_id, UNDETERMINED, 0.0, None

    texts = docs.select(
        F.col("doc_id").cast("long"), text_bytes(), _has_letter().alias("has_letter")
    )
    return map_rows(
        texts,
        predict_row,
        "doc_id BIGINT, lang_pred STRING, score DOUBLE, family STRING",
    )
