"""Tests for excluding rejected documents from a corpus."""

from __future__ import annotations

import pytest

from scoreline.llm import bloom
from scoreline.llm.corpus import document_key, read_table, exclude_documents
from tests.llm.support import documents
from tests.support import assert_rows


@pytest.mark.parametrize("filter_cells", [bloom.MAX_CELLS, 1])
def test_excludes_only_rejected_rows_regardless_of_bloom_filter_saturation(
    spark, as_on_a_cluster, monkeypatch, filter_cells
):
    monkeypatch.setattr(bloom, "MAX_CELLS", filter_cells)
    valid_rows = [
        (None, None),
        (1, ""),
        (2, "twice"),
        (2, "twice"),
        *((i, "good") for i in range(200)),
    ]
    docs = documents(
        spark,
        [*valid_rows, (None, "bad"), (3, "bad"), *((i, "bad") for i in range(100))],
    )
    result = exclude_documents(docs, docs.filter("text = 'bad'").select(document_key()))
    assert result.dtypes == docs.dtypes
    assert_rows(result.select("doc_id", "text"), valid_rows)


def test_bloom_filter_is_applied_before_documents_are_shuffled(
    spark, sample_archive, as_on_a_cluster, capsys
):
    docs = read_table(spark, sample_archive, "documents")
    exclude_documents(docs, docs.filter("doc_id = 7").select(document_key())).explain()
    exchange_subplans = [
        part.partition("FileScan")
        for part in capsys.readouterr().out.split("Exchange")[1:]
    ]
    (pre_shuffle_plan,) = (
        operators
        for operators, _, scan in exchange_subplans
        if scan.startswith(" parquet [doc_id")
    )
    assert "passes(" in pre_shuffle_plan
