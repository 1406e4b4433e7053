"""Test the CLI and the task helpers shared by all corpus operators."""

from __future__ import annotations

import subprocess
import sys

import numpy as np
from pyspark import cloudpickle

from scoreline.llm import bloom
from scoreline.llm.__main__ import main
from scoreline.llm.repeated_lines import DedupUnitConfig
from scoreline.llm.tasks import CHUNK_BYTES, SLICE_CELLS, map_rows, aggregate_counts
from tests.llm.support import write_corpus
from tests.support import assert_rows


def test_map_rows_preserves_rows_across_chunks(spark):
    texts = spark.range(7, numPartitions=1).selectExpr(
        "id", f"repeat('x', int(id) * {CHUNK_BYTES // 3}) AS text"
    )
    lengths = map_rows(
        texts, lambda row_id, text: (row_id, len(text)), "id BIGINT, length INT"
    )
    assert_rows(lengths, [(row_id, row_id * (CHUNK_BYTES // 3)) for row_id in range(7)])


def test_aggregate_counts_sums_across_tasks_and_slices(spark):
    def update_counts(counts, batch):
        np.add.at(counts.ravel(), batch["id"].to_numpy() ** 2 % counts.size, 1)

    totals = aggregate_counts(
        spark.range(50_000, numPartitions=5), update_counts, (3, SLICE_CELLS + 1)
    )
    assert (
        totals.ravel().tolist()
        == np.bincount(
            np.arange(50_000) ** 2 % totals.size, minlength=totals.size
        ).tolist()
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = spark.range(20_000).selectExpr("id", "xxhash64(id) AS hash")
    bloom_filter = bloom.broadcast_bloom_filter(
        hashes.filter("id < 1000"), "hash"
    ).value
    hit_indices = bloom.probe_filter(
        bloom_filter, hashes.toArrow()["hash"].to_numpy()
    ).tolist()
    assert hit_indices[:1000] == list(range(1000)) and len(hit_indices) < 1010


def test_pickled_task_runs_without_package_installed(tmp_path):
    pickled_task = cloudpickle.dumps(DedupUnitConfig(min_words=1).of)
    script = "import pickle, sys; sys.modules['scoreline'] = None; assert list(pickle.load(sys.stdin.buffer)('a'))"
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_task, cwd=tmp_path, check=True
    )


def test_cli_writes_result_to_parquet(spark, tmp_path):
    corpus = write_corpus(
        spark,
        tmp_path,
        documents=[(1, "one two three four five"), (2, "One two three four five")],
    )
    main(["line_dedup", corpus, str(tmp_path / "result")])
    assert_rows(
        spark.read.parquet(str(tmp_path / "result")).select("doc_id", "n_removed"),
        [(1, 0), (2, 23)],
    )
