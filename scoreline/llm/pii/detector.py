"""PII detection and redaction. Certain candidates are always accepted; the rest are classified by boosted trees."""

from __future__ import annotations

from codecs import BOM_UTF32_BE
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.llm.pii.arrays import let, prefix_scan
from scoreline.llm.pii.boosting import BoostedTrees, find_precision_threshold
from scoreline.llm.pii.candidates import KINDS, candidates, features
from scoreline.llm.pii.examples import generate_synthetic_examples
from scoreline.llm.sampling import seeded_hash, uniform

CALIBRATION_SHARE = 0.25


@dataclass(frozen=True)
class Detector:
    """A fitted model, its feature names, and the probability threshold a span must exceed for each of ``KINDS``."""

    model: BoostedTrees
    feature_names: list[str]
    thresholds: list[float]


def _kind_name(kind_index: Column) -> Column:
    return F.lit(list(KINDS))[kind_index]


def fit_detector(
    examples: DataFrame,
    *,
    precision: float = 0.98,
    max_candidates: int = 20_000,
    n_trees: int = 40,
    depth: int = 4,
    seed: int = 0,
) -> Detector:
    """Fit a detector on ``text`` annotated with PII ``spans`` of (``kind``, ``start``, ``end``).

    At most ``max_candidates`` candidates are sampled; a candidate is positive if a span of the same kind contains it.
    Candidates from a quarter of the texts are held out to calibrate the probabilities and tune each kind's threshold
    to reach ``precision``. Null spans are ignored. With no examples, the detector finds only certain spans.
    """
    candidate = F.col("candidate")

    def contains_candidate(span: Column) -> Column:
        is_contained = (span["start"] <= candidate["start"]) & (
            candidate["end"] <= span["end"]
        )
        return is_contained & (span["kind"] == _kind_name(candidate["kind"]))

    candidates_df = examples.select(
        "spans",
        seeded_hash(seed, "text").alias("draw"),
        (uniform(seed + 1, "text") < CALIBRATION_SHARE).alias("held_back"),
        F.explode_outer(candidates(F.col("text"))).alias("candidate"),
    )
    is_positive = F.coalesce(F.exists("spans", contains_candidate), F.lit(False))
    sample = (
        candidates_df.filter(~candidate["is_certain"])
        .orderBy("draw", candidate)
        .limit(max_candidates)
        .select(
            is_positive.alias("label"),
            "held_back",
            "candidate.kind",
            features(candidate).alias("features"),
        )
        .select("label", "held_back", "kind", "features.*")
    )
    data = np.array(sample.collect(), int).reshape(-1, len(sample.columns))
    labels = data[:, 0]
    is_holdout = data[:, 1] == 1
    kinds = data[:, 2]
    inputs = data[:, 3:]

    model = BoostedTrees.fit(inputs[~is_holdout], labels[~is_holdout], n_trees, depth)
    model = model.calibrated(inputs[is_holdout], labels[is_holdout])
    kind_masks = (is_holdout & (kinds == kind) for kind in range(len(KINDS)))
    thresholds = [
        find_precision_threshold(
            model.probabilities(inputs[mask]), labels[mask], precision
        )
        for mask in kind_masks
    ]
    return Detector(model, sample.columns[3:], thresholds)


@cache
def default_detector(spark: SparkSession) -> Detector:
    """Return a detector fitted on the built-in synthetic examples."""
    return fit_detector(generate_synthetic_examples(spark))


def _preceding_max_ends(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return prefix_scan(F.array_prepend(spans["end"], 0), F.greatest)


def _resolve_overlaps(accepted: Column) -> Column:
    """Drop uncertain spans contained in another span, and sort the rest by start and kind."""

    def sort_key(span: Column) -> Column:
        return F.struct(
            span["start"],
            -span["end"],
            ~span["is_certain"],
            -span["probability"],
            span.alias("span"),
        )

    def drop_contained(spans: Column) -> Column:
        return let(
            _preceding_max_ends(spans),
            lambda ends: F.filter(
                spans,
                lambda span, index: span["is_certain"] | (span["end"] > ends[index]),
            ),
        )

    resolved = let(
        F.sort_array(F.transform(accepted, sort_key))["span"], drop_contained
    )
    return F.transform(
        F.sort_array(resolved),
        lambda span: span.withField("kind", _kind_name(span["kind"])),
    )


def _with_spans(docs: DataFrame, detector: Detector) -> DataFrame:
    """Return each input row as a ``row`` struct, along with its detected ``spans``."""

    def add_features(candidate: Column) -> Column:
        return candidate.withField(
            "features", F.when(~candidate["is_certain"], features(candidate))
        )

    probability = detector.model.probability_sql(
        [f"c.features.{name}" for name in detector.feature_names]
    )
    scored = F.expr(
        "transform(candidates, c -> named_struct('start', c.start, 'kind', c.kind, 'end', c.end, "
        f"'is_certain', c.is_certain, 'probability', IF(c.is_certain, 1D, {probability})))"
    )
    accepted = F.filter(
        scored,
        lambda s: s["is_certain"]
        | (s["probability"] > F.lit(detector.thresholds)[s["kind"]]),
    )
    featurized = F.transform(candidates(F.col("text")), add_features)
    candidates_df = docs.select(
        F.struct("*").alias("row"), featurized.alias("candidates")
    )
    return candidates_df.select("row", _resolve_overlaps(accepted).alias("spans"))


def find_personal_data(docs: DataFrame, detector: Detector) -> DataFrame:
    """Return each row's ``doc_id`` and the PII ``spans`` in its ``text``, ordered by start and kind.

    A span has ``start`` and ``end`` in code points, a ``kind``, ``is_certain`` and a ``probability``. Spans may
    overlap. Null or empty text has no spans. Rows are processed independently, so null ids and duplicate rows are
    preserved, and empty input returns no rows. Other columns are ignored.
    """
    return _with_spans(docs.select("doc_id", "text"), detector).select(
        "row.doc_id", "spans"
    )


def _redact_text(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders. The text is sliced as UTF-32 for constant-time access by code point."""

    def build_redacted(bindings: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            encoded = F.substr(bindings["wide"], 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(BOM_UTF32_BE), encoded), "UTF-32")

        def redact_span(span: Column, index: Column) -> Column:
            prev_end = bindings["ends"][index]
            placeholder = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            return F.when(
                prev_end <= span["start"],
                F.concat(slice_text(prev_end, span["start"]), placeholder),
            )

        return F.concat_ws(
            "",
            F.transform(spans, redact_span),
            slice_text(F.element_at(bindings["ends"], -1), F.length(text)),
        )

    bindings = F.struct(
        F.encode(text, "UTF-32").alias("wide"), _preceding_max_ends(spans).alias("ends")
    )
    return F.when(F.size(spans) > 0, let(bindings, build_redacted)).otherwise(text)


def redact(docs: DataFrame, detector: Detector) -> DataFrame:
    """Replace every PII span in ``text`` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged and use the first span's placeholder. Null text stays null. All other columns and
    duplicate rows are preserved.
    """
    redacted_row = F.col("row").withField(
        "text", _redact_text(F.col("row.text"), F.col("spans"))
    )
    return _with_spans(docs, detector).select(redacted_row.alias("row")).select("row.*")
