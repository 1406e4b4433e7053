"""End-to-end tests for the corpus pipeline on synthetic cases. The email address is fictitious."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from scoreline.llm.corpus import read_table
from scoreline.sources.workspace import materialize
from tests.llm.support import collect_by_doc_id, documents, random_text, write_corpus
from tests.support import collect_row_counts

VOCABULARY = random_text(0, 60).split()


def make_clean_text(seed: int, n_words: int = 150) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n_words))


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"))


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    benchmark_text = make_clean_text(999, 30)
    texts = {i: make_clean_text(i) for i in range(60)} | {
        i: make_clean_text(i).replace(" ", "### ") for i in range(60, 80)
    }
    texts |= {
        80: make_clean_text(1).replace("a", "A"),
        81: f"{make_clean_text(81)} {benchmark_text}",
        82: f"{make_clean_text(82)} jo@example.com",
        83: None,
    }
    rows = [
        (i, text, "en", f"source {i % 2}", text and len(text))
        for i, text in texts.items()
    ]
    labels = [(i, int(i < 60), 0) for i in range(0, 80, 2)]
    root = write_corpus(
        spark,
        tmp_path,
        documents=rows + rows[:1],
        benchmark=[(1, benchmark_text)],
        labels=labels,
    )

    docs = source = read_table(spark, root, "documents")
    removed_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        counts_before, docs = collect_row_counts(docs, "doc_id"), materialize(
            stage(spark, docs, root), name
        )
        assert docs.dtypes == source.dtypes
        removed_by_stage[name] = sorted(
            doc_id for (doc_id,) in counts_before - collect_row_counts(docs, "doc_id")
        )
    assert removed_by_stage == dict(
        quality=[*range(60, 80)],
        near_duplicates=[0, 80],
        decontamination=[81],
        personal_data=[],
    )
    cleaned_docs = collect_by_doc_id(docs)
    assert (cleaned_docs[82]["text"], cleaned_docs[82]["n_chars"]) == (
        f"{make_clean_text(82)} <EMAIL>",
        len(make_clean_text(82)) + 8,
    )
    assert all(cleaned_docs[i]["text"] == texts[i] for i in cleaned_docs.keys() - {82})

    chunks = corpus_pipeline.run(spark, root).collect()
    assert all(
        chunk["text"] in cleaned_docs[chunk["doc_id"]]["text"] for chunk in chunks
    )
    assert sum(chunk["n_words"] for chunk in chunks) == pytest.approx(
        1.5 * 61 * 150, rel=0.01
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_tables_and_edge_case_rows(
    spark, empty_corpus, name, stage
):
    assert stage(spark, documents(spark, []), empty_corpus).count() == 0
    rows = [
        (None, None),
        (1, ""),
        (2, "twice"),
        (2, "twice"),
        (3, random_text(1, 100_000)),
    ]
    id_counts = collect_row_counts(
        stage(spark, documents(spark, rows), empty_corpus), "doc_id"
    )
    if name == "mix":
        assert id_counts.keys() == {(2,), (3,)}
    elif name == "near_duplicates":
        assert id_counts == {(1,): 1, (2,): 1, (3,): 1}
    else:
        assert id_counts == {(None,): 1, (1,): 1, (2,): 2, (3,): 1}
