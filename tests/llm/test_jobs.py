"""End-to-end tests of the corpus jobs and pipeline on empty, edge-case and synthetic datasets."""

import zlib

import pytest

import corpus_pipeline
from beatbook.llm import jobs
from beatbook.llm.__main__ import main
from beatbook.workspace import store
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents_df,
    write_corpus,
)
from tests.support import assert_rows_equal, collect_sorted


@pytest.mark.parametrize("job", [*jobs.JOBS.values(), corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("job", jobs.JOBS.values())
def test_null_and_blank_documents_each_return_one_row_without_nulls(
    spark, tmp_path, job
):
    labels = [(1, 1, 1), (2, None, None), (3, 0, 0)]
    docs = [(1,), (2, ""), (3, " ", "en")]
    folder = write_corpus(
        tmp_path, documents=docs, labels=labels, benchmark=[(None, None)]
    )
    rows = job(spark, folder).collect()
    assert sorted(row.doc_id for row in rows) == [1, 2, 3]
    assert all(value is not None and value == value for row in rows for value in row)


def test_sizes_checksums_and_folds_are_computed_from_utf8_bytes(spark, tmp_path):
    rows = list(enumerate(EDGE_CASE_TEXTS, -3))
    folder = write_corpus(tmp_path, documents=rows)
    encoded = [(n, (text or "").encode()) for n, text in rows]
    main(["shard_manifest", folder, f"{folder}/manifest"])
    manifest = spark.read.parquet(f"{folder}/manifest").filter(
        "grown_shard IN (shard, 8)"
    )
    expected = [(n, len(text) + 1, zlib.crc32(text), "key") for n, text in encoded]
    assert_rows_equal(manifest.select("doc_id", "size", "text_crc32", "law"), expected)
    folds = jobs.language_model_scores(spark, folder).select("doc_id", "held_out")
    assert_rows_equal(
        folds, [(n, zlib.crc32(str(n).encode()) % 7 == 2) for n, _ in rows]
    )


def test_each_stage_drops_only_the_expected_documents(spark, tmp_path):
    generators = {"en": TextGenerator(20), "de": TextGenerator(21, "aeijqvwxyz")}
    languages = ["de" if i % 5 == 0 else "en" for i in range(400)]
    clean = [
        (n, generators[language].text(200), language)
        for n, language in enumerate(languages)
    ]
    en_generator = generators["en"]
    item = en_generator.text(20)
    low_quality = list(
        enumerate([*(en_generator.junk() for _ in range(60)), *EDGE_CASE_TEXTS], 1_000)
    )
    duplicates = [
        (2_000, clean[1][1]),
        (2_001, " ".join(en_generator.edited(clean[2][1].split(), 2))),
    ]
    contaminated = [(3_000, f"{en_generator.text(100)} {item} {en_generator.text(80)}")]
    rows = [*clean, *low_quality, *duplicates, *contaminated]
    labels = [
        (row[0], int(row[0] < 1_000)) for row in [*clean[:200], *low_quality[:40]]
    ]
    folder = write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, item)]
    )

    results = [make_documents_df(spark, rows)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(store(stage(spark, results[-1], folder)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    ids = [
        [doc_id for (doc_id,) in collect_sorted(result.select("doc_id"))]
        for result in results
    ]
    for input_ids, output_ids, expected_dropped in zip(
        ids, ids[1:], (low_quality, duplicates, contaminated)
    ):
        assert set(input_ids) - set(output_ids) == {row[0] for row in expected_dropped}
    sampled_langs = [languages[doc_id] for doc_id in ids[4]]
    assert (
        len(set(ids[4])) == len(sampled_langs)
        and ids[5] == ids[4]
        and sampled_langs.count("de") == 80
    )
    assert sampled_langs.count("en") == pytest.approx(80 * 0.45 / 0.2, rel=0.12)
