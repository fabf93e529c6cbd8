"""The sparse suffix array finds the same repeated words as a brute-force n-gram index."""

import re
from collections import defaultdict
from itertools import groupby

import pytest

from beatbook.llm.jobs import repeated_passages
from beatbook.llm.repeated_passages import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents_df,
    tokenize_lowercase,
    read_sample_texts,
)


def brute_force_repeated_passages(
    texts: dict[int, str | None], min_words: int
) -> list[tuple]:
    ngram_index = defaultdict(lambda: defaultdict(list))
    for doc_id, text in texts.items():
        words = tokenize_lowercase(text)
        for start in range(len(words) - min_words + 1):
            ngram_index[hash(tuple(words[start : start + min_words]))][doc_id].append(
                start
            )
    repeated = defaultdict(set)
    removed = defaultdict(set)
    for postings in (
        postings for postings in ngram_index.values() if len(postings) > 1
    ):
        for doc_id, starts in postings.items():
            positions = {start + k for start in starts for k in range(min_words)}
            repeated[doc_id] |= positions
            removed[doc_id] |= positions if doc_id > min(postings) else set()
    return [
        _build_expected_row(n, texts[n] or "", repeated[n], removed[n])
        for n in sorted(texts)
    ]


def _build_expected_row(
    doc_id: int, text: str, repeated: set[int], removed: set[int]
) -> tuple:
    words = list(re.finditer(r"([^\x20\x09-\x0D]+)[\x20\x09-\x0D]*", text))
    runs = groupby(range(len(words)), repeated.__contains__)
    runs = [list(run) for is_repeated, run in runs if is_repeated]
    spans = [(words[run[0]].start(), words[run[-1]].end(1)) for run in runs]
    remaining_text = "".join(
        word[0] for i, word in enumerate(words) if i not in removed
    )
    cleaned_text = text[: words[0].start()] + remaining_text if words else text
    return (
        doc_id,
        len(words),
        bool(repeated),
        len(repeated),
        len(removed),
        spans,
        cleaned_text,
    )


def collect_sorted(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_detects_fifty_shared_words_but_not_forty_nine(spark):
    generator = TextGenerator(6)
    passage = generator.text(50)
    short_passage = generator.text(49)
    long_text = generator.text(200_000)
    texts = [f"é{n} {passage}\n ü{n} {short_passage} end{n}" for n in range(3)]
    texts += [
        passage.upper().replace(" ", " \t"),
        long_text,
        f"é {long_text[-3_000:]}",
        *EDGE_CASE_TEXTS,
    ]
    texts += ["la " * 70, generator.text(80) * 3]
    rows = list(enumerate(texts))
    docs_df = make_documents_df(spark, [*rows, rows[1], rows[-1], (None, texts[-1])])
    assert collect_sorted(
        remove_repeated_passages(docs_df)
    ) == brute_force_repeated_passages(dict(rows), 50)


@pytest.mark.parametrize(("block_rows", "part_documents"), [(10_000, 1_024), (40, 3)])
def test_overlapping_repeats_match_brute_force_across_batch_and_partition_sizes(
    spark, settings, block_rows, part_documents
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": str(block_rows)})
    rng = TextGenerator(7).chance
    texts = [" ".join(rng.choices("aab", k=rng.randrange(60))) for _ in range(150)]
    texts += ["a b c " * n + "d " + "a b c " * 6 for n in range(3, 9)]
    result_df = remove_repeated_passages(
        make_documents_df(spark, enumerate(texts)),
        min_words=16,
        anchor_words=4,
        part_documents=part_documents,
    )
    assert collect_sorted(result_df) == brute_force_repeated_passages(
        dict(enumerate(texts)), 16
    )


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = brute_force_repeated_passages(read_sample_texts(sample_dir), 50)
    assert collect_sorted(repeated_passages(spark, sample_dir)) == expected
