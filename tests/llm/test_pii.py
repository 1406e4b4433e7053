"""Test PII detection against reference regexes and evaluate the model on held-out sentences.

All addresses and numbers in these tests are synthetic.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from scoreline.llm import queries
from scoreline.llm.pii.boosting import BoostedTrees, find_precision_threshold
from scoreline.llm.pii.candidates import KINDS
from scoreline.llm.pii.detector import (
    default_detector,
    find_personal_data,
    fit_detector,
    redact,
)
from scoreline.llm.pii.examples import generate_synthetic_examples
from tests.llm.support import collect_by_doc_id, documents, numbered, query
from tests.support import assert_rows, make_df

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.sub("[^0-9]", "", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_pii_spans(text: str) -> list[tuple]:
    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda s: s[1],
    )


@pytest.fixture(scope="module")
def detector(spark):
    return default_detector(spark)


def test_rule_based_spans_match_reference_patterns(spark, detector):
    rng = random.Random(2)
    fragments = (
        *"@..- +_(é😀\n",
        "a@b.c",
        "1.2.3.4",
        "255",
        "0256",
        "007",
        "4111111111111111",
    )
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(1500)]
    rows_by_id = collect_by_doc_id(find_personal_data(numbered(spark, texts), detector))
    for doc_id, text in enumerate(texts):
        rule_spans = [
            (span["kind"], span["start"], span["end"])
            for span in rows_by_id[doc_id]["spans"]
            if span["is_certain"]
        ]
        assert rule_spans == reference_pii_spans(text), text
    assert {span[0] for text in texts for span in reference_pii_spans(text)} == set(
        KINDS
    )


def test_model_redacts_additional_formats_without_false_positives(spark, detector):
    cases = {
        "😀 Write to jane.doe [at] example [dot] com today.": "😀 Write to <EMAIL> today.",
        "Our desk: (212) 555-0187, or 020 7946 0958.": "Our desk: <PHONE>, or <PHONE>.",
        "Call 2125550187 now.": "Call <PHONE> now.",
        "It came from 2001:db8::8a2e:370 at night.": "It came from <IP> at night.",
        "Pay with 4111.1111.1111.1111 please.": "Pay with <CARD> please.",
        "seen 192.0.2.44 4111111111111111 there": "seen <IP> <CARD> there",
        "ring +1 (212) 555-0187 4111111111111111 and": "ring <PHONE> <CARD> and",
        "\ufeffa@example.com\ufeff+12125550187@example.com": "\ufeff<EMAIL>\ufeff<EMAIL>",
    }
    non_pii_texts = [
        "Order 2125550187 was sent.",
        "On 2021-03-14 at 12:30:45 it rained.",
        "About 1.204.377 people, or 3.14159265 each.",
        "ISBN 978-3-16-148410-0, Version 2.0.",
        "Look at this.That is std::vector from 1999-2004.",
    ]
    cases |= dict(zip(non_pii_texts, non_pii_texts))
    assert_rows(
        redact(numbered(spark, cases), detector).select("doc_id", "text"),
        enumerate(cases.values()),
    )


def test_precision_and_recall_on_holdout_sentences(spark, detector):
    holdout_df = generate_synthetic_examples(spark, per_format=60).join(
        generate_synthetic_examples(spark), "text", "left_anti"
    )
    redacted_df = redact(holdout_df.withColumn("original", F.col("text")), detector)
    has_pii, is_redacted = np.array(
        redacted_df.selectExpr("size(spans) > 0", "text != original").collect()
    ).T
    assert (
        len(has_pii) > 1000
        and is_redacted[has_pii].mean() > 0.95
        and has_pii[is_redacted].mean() > 0.95
    )


def test_edge_case_rows_preserve_other_columns(spark, detector):
    docs = documents(
        spark, [(1, None), (2, ""), (None, "a@b.cc", "en"), (None, "a@b.cc", "en")]
    )
    redacted_df = redact(docs, detector)
    assert redacted_df.columns == docs.columns
    expected = [
        (1, None, None, "extra"),
        (2, "", None, "extra"),
        *[(None, "<EMAIL>", "en", "extra")] * 2,
    ]
    assert_rows(redacted_df.select("doc_id", "text", "lang", "spans"), expected)
    span_counts = find_personal_data(docs, detector).select("doc_id", F.size("spans"))
    assert_rows(span_counts, [(1, 0), (2, 0), (None, 1), (None, 1)])
    assert redact(documents(spark, []), detector).count() == 0


def test_long_texts_avoid_stack_overflow_and_quadratic_runtime(spark, detector):
    non_pii_texts = [
        "7" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + "@",
        "+1" + "(" * 300_000,
    ]
    cases = dict(zip(non_pii_texts, non_pii_texts))
    cases |= {
        "x@y" + ".z" * 150_000: "<EMAIL>",
        "é a@b.cc " * 30_000: "é <EMAIL> " * 30_000,
    }
    rows_by_id = collect_by_doc_id(redact(numbered(spark, cases), detector))
    assert [
        rows_by_id[doc_id]["text"] == expected
        for doc_id, expected in enumerate(cases.values())
    ] == [True] * len(cases)


def test_untrained_detector_finds_only_rule_based_spans(spark):
    untrained_detector = fit_detector(generate_synthetic_examples(spark, per_format=0))
    redacted_df = redact(numbered(spark, ["(212) 555-0187 a@b.cc"]), untrained_detector)
    assert_rows(redacted_df.select("text"), [("(212) 555-0187 <EMAIL>",)])


def test_boosted_trees_are_calibrated_and_sql_scores_match(spark):
    rng = np.random.default_rng(0)
    features = rng.integers(0, 4, (8000, 2))
    true_probabilities = np.where(
        (features[:, 0] > 1) != (features[:, 1] > 0), 0.9, 0.2
    )
    labels = (rng.random(8000) < true_probabilities).astype(int)
    model = BoostedTrees.fit(
        features[:4000], labels[:4000], n_trees=3, depth=2
    ).calibrated(features[4000:], labels[4000:])
    assert np.abs(model.probabilities(features) - true_probabilities).max() < 0.05
    scored_df = make_df(spark, "a INT, b INT", features[:50].tolist()).selectExpr(
        model.probability_sql(["a", "b"])
    )
    assert [row[0] for row in scored_df.collect()] == pytest.approx(
        model.probabilities(features[:50])
    )


def test_threshold_increases_to_meet_target_precision():
    probabilities = np.array([0.55, 0.7, 0.8, 0.9])
    labels = np.array([1, 0, 1, 1])
    assert [
        find_precision_threshold(probabilities, labels, precision)
        for precision in (0.7, 0.9)
    ] == [0.5, 0.7]


def test_pii_query_reports_rule_based_spans_without_shuffle_or_python_udfs(
    spark, sample_archive
):
    result = queries.personal_data(spark, sample_archive)
    assert not re.search(
        "Exchange|Python|Arrow|Pandas|RDD",
        result._jdf.queryExecution().executedPlan().toString(),
    )
    rows_by_id = collect_by_doc_id(result)
    for doc_id, text in query(sample_archive, "SELECT doc_id, text FROM documents"):
        spans = reference_pii_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert rows_by_id[doc_id][1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in KINDS
        )
        assert (
            rows_by_id[doc_id]["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(rows_by_id[doc_id]["spans"].split(","))
