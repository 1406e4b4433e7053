"""Test line deduplication against a sequential scan of the corpus."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from scoreline.llm import queries
from scoreline.llm.repeated_lines import (
    PARAGRAPH_BREAK,
    DedupUnitConfig,
    remove_repeated_lines,
)
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    numbered,
    random_text,
    query,
    write_corpus,
)
from tests.support import assert_rows

FOOTER = "All rights reserved by the café"


def collect_texts(df) -> list[str]:
    return [row["text"] for row in df.orderBy("doc_id").collect()]


def test_keeps_first_occurrence_of_each_line(spark, as_on_a_cluster):
    rng = random.Random(4)
    line_pool = [random_text(i, rng.randint(1, 9)) + "\n" for i in range(150)]
    lines_per_doc = [rng.choices(line_pool, k=rng.randint(0, 6)) for _ in range(120)]
    seen, expected = set(), []
    for lines in lines_per_doc:
        removed = set()
        for start in range(len(lines)):
            n_words = {
                end: len("".join(lines[start:end]).split())
                for end in range(start + 1, len(lines) + 1)
            }
            line_ends = [start + 1] * (n_words[start + 1] >= 5)
            run_ends = [end for end in n_words if n_words[end] >= 10][:1]
            for end in {*line_ends, *run_ends}:
                removed.update(
                    range(start, end) if tuple(lines[start:end]) in seen else []
                )
                seen.add(tuple(lines[start:end]))
        expected.append(
            "".join(line for index, line in enumerate(lines) if index not in removed)
        )
    assert (
        collect_texts(
            remove_repeated_lines(numbered(spark, map("".join, lines_per_doc)))
        )
        == expected
    )


def test_normalizes_case_unicode_and_whitespace_but_reports_original_offsets(spark):
    variant = "ALL  rights\treserved by the cafe\u0301\r\n"
    rows_by_id = collect_by_doc_id(
        remove_repeated_lines(numbered(spark, [FOOTER, f"😀 Hi\n{variant}Bye"]))
    )
    assert tuple(rows_by_id[0]) == (0, FOOTER, 0, [])
    assert tuple(rows_by_id[1]) == (
        1,
        "😀 Hi\nBye",
        len(variant),
        [(5, 5 + len(variant))],
    )


def test_removes_inline_duplicate_passage_and_preserves_line_breaks(spark):
    passage = " ".join(f"{random_text(i, 3 + i)}." for i in range(8))
    texts = [
        f"Yes. {passage} So.",
        f"Yes. Before it. {passage} After it.",
        f"Own words here. {passage}\nNext line",
    ]
    expected = [texts[0], "Yes. Before it. After it.", "Own words here. \nNext line"]
    assert collect_texts(remove_repeated_lines(numbered(spark, texts))) == expected
    assert (
        collect_texts(
            remove_repeated_lines(
                numbered(spark, texts), DedupUnitConfig(run_words=None)
            )
        )
        == texts
    )


def test_text_without_word_separators_is_measured_in_bytes(spark):
    notice = "本网站的所有内容均受版权保护不得转载。"
    assert collect_texts(
        remove_repeated_lines(numbered(spark, [f"{notice}\n你好"] * 2))
    ) == [f"{notice}\n你好", "你好"]


def test_paragraph_dedup_ranks_by_priority_before_doc_id(spark):
    rows = [
        (0, "a b c\nd e\n\nrest", None, "web"),
        (1, "a b c d\ne", None, "book"),
        (2, "a b c d e\nf", None, None),
    ]
    priority = F.when(F.col("source") == "book", 1)
    result = remove_repeated_lines(
        documents(spark, rows),
        DedupUnitConfig(PARAGRAPH_BREAK, run_words=None),
        priority,
    )
    assert collect_texts(result) == ["rest", "a b c d\ne", "a b c d e\nf"]


def test_edge_case_rows_each_produce_a_result(spark):
    line = "we will say this line again\n"
    rows = [
        (1, None),
        (2, ""),
        (3, FOOTER),
        (3, FOOTER),
        (None, FOOTER),
        (4, FOOTER),
        (4, "own"),
        (5, line * 50_000),
    ]
    assert_rows(
        remove_repeated_lines(documents(spark, rows)).select("doc_id", "text"),
        [
            (1, None),
            (2, ""),
            (3, FOOTER),
            (3, FOOTER),
            (None, ""),
            (4, ""),
            (4, "own"),
            (5, line),
        ],
    )
    assert remove_repeated_lines(documents(spark, [])).count() == 0


def test_line_dedup_query_removes_duplicate_lines_of_any_length(spark, tmp_path):
    unique = [random_text(seed, 12) for seed in range(6)]
    cases = [
        (
            f"{unique[0]}\nShare this page now\n{unique[1]}\nMenu",
            f"{unique[0]}\nShare this page now\n{unique[1]}\nMenu",
        ),
        (f"{unique[2]}\nShare this page now\n{unique[3]}", f"{unique[2]}\n{unique[3]}"),
        (f"{unique[4]}\nMENU\n{unique[5]}", f"{unique[4]}\n{unique[5]}"),
        ("Not found", "Not found"),
        ("Not found", ""),
        ("你好\n你好\nMenu of today", "你好\nMenu of today"),
        (" \n\n", " \n\n"),
        (" \n\n", " \n\n"),
    ]
    corpus = write_corpus(
        spark,
        tmp_path,
        documents=[(doc_id, text) for doc_id, (text, _) in enumerate(cases)],
    )
    assert collect_texts(queries.line_dedup(spark, corpus)) == [
        expected for _, expected in cases
    ]


def test_line_dedup_query_offsets_reconstruct_original_text(spark, sample_archive):
    rows_by_id = collect_by_doc_id(queries.line_dedup(spark, sample_archive))
    assert (
        0 < sum(row["n_removed"] > 0 for row in rows_by_id.values()) < len(rows_by_id)
    )
    for doc_id, original in query(sample_archive, "SELECT doc_id, text FROM documents"):
        text = rows_by_id[doc_id]["text"]
        for start, end in rows_by_id[doc_id]["removed"]:
            text = text[:start] + original[start:end] + text[start:]
        assert text == original
