"""Test that sketch-based decontamination finds every match that a brute-force comparison does."""

import re

import duckdb
import pytest

from beatbook.definitions import load_definition
from beatbook.llm.decontamination import drop_contaminated, find_contained_items
from beatbook.llm.jobs import benchmark_leaks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TABLE_SCHEMAS,
    TextGenerator,
    make_documents_df,
    make_shingles,
)
from tests.support import assert_rows_equal, make_df, collect_sorted


def brute_force_overlaps(
    docs: list[tuple], items: list[tuple], min_percent: int
) -> set[tuple]:
    def build_shingle_sets(rows: list[tuple]) -> list[tuple]:
        return [
            (n, make_shingles(re.findall(r"[^\W_]+", (text or "").lower())))
            for n, text in rows
        ]

    item_sets = build_shingle_sets(items)
    return {
        (doc_id, item_id, len(item_set & doc_set) / len(item_set))
        for doc_id, doc_set in build_shingle_sets(docs)
        for item_id, item_set in item_sets
        if doc_id is not None
        and item_set
        and 100 * len(item_set & doc_set) >= min_percent * len(item_set)
    }


@pytest.mark.parametrize(("min_percent", "max_broadcast_rows"), [(80, 10**6), (50, 0)])
def test_decontamination_matches_brute_force(
    spark, settings, min_percent, max_broadcast_rows
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    generator = TextGenerator(16)
    template = generator.words(9)
    questions = [
        generator.words(size) for size in (3, 5, 6, 9, 14, 20, 21, 37, 70, 300)
    ]
    questions += [template + generator.words(12) for _ in range(10)]
    texts = [*EDGE_CASE_TEXTS, " ".join(questions[0]), " ".join(template)]
    for words in questions:
        variants = [words[: len(words) - num_dropped] for num_dropped in range(5)]
        variants += [generator.edited(words, num_edits) for num_edits in (1, 2, 9)]
        texts += [
            f"{generator.text(30)} {', '.join(variant).title()}?"
            for variant in variants
        ]
    texts.append(
        " ".join([*questions[8][:40], generator.text(200_000), *questions[8][36:]])
    )
    rows = [*enumerate(texts), (20, texts[20]), (None, texts[30])]
    items = list(enumerate([*map(" ".join, questions), None, "", "?!"]))
    items.append((None, items[4][1]))
    docs = make_documents_df(spark, rows)
    benchmark = make_df(spark, items * 2, TABLE_SCHEMAS["benchmark"])
    matches = find_contained_items(
        docs, benchmark, min_percent=min_percent, max_broadcast_rows=max_broadcast_rows
    )
    expected = brute_force_overlaps(rows, items, min_percent)
    assert min(containment for *_, containment in expected) == min_percent / 100
    assert_rows_equal(matches, expected)
    contaminated_ids = {doc_id for doc_id, *_ in expected}
    clean_rows = [row for row in collect_sorted(docs) if row[0] not in contaminated_ids]
    assert collect_sorted(drop_contaminated(docs, matches)) == clean_rows


def test_document_containing_entire_benchmark_matches_all_items_including_duplicates(
    spark,
):
    generator = TextGenerator(17)
    questions = [generator.text(12) for _ in range(60)]
    items = list(enumerate([*questions, *[questions[0].upper()] * 30]))
    rows = [
        (1, " ".join(questions)),
        (2, f"{generator.text()} {questions[0]}"),
        (3, generator.text()),
    ]
    benchmark = make_df(spark, items, TABLE_SCHEMAS["benchmark"])
    matches = find_contained_items(
        make_documents_df(spark, rows), benchmark, part_items=7
    )
    expected = brute_force_overlaps(rows, items, 80)
    assert len(expected) == 90 + 31
    assert_rows_equal(matches, expected)


def test_benchmark_leaks_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
    expected = connection.sql(load_definition("benchmark_leaks")).fetchall()
    assert_rows_equal(benchmark_leaks(spark, sample_dir), expected)
