"""Test that the Jaccard join matches a brute-force comparison, regardless of cell chunking."""

from itertools import combinations

import duckdb
import numpy as np
import pytest

from beatbook.definitions import load_definition
from beatbook.llm.count_tree import (
    CountTree,
    stack_count_vectors,
    count_vector,
    overlap_thresholds,
    count_overlaps,
)
from beatbook.llm.jaccard_cells import assign_to_cells, sketch_documents
from beatbook.llm.jaccard_join import jaccard_join
from beatbook.llm.jobs import near_duplicate_links
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents_df,
    tokenize_lowercase,
    make_shingles,
)
from tests.support import assert_rows_equal


def brute_force_jaccard_join(
    texts: dict[int, str | None], min_percent: int = 80
) -> list[tuple]:
    sets = {
        doc_id: make_shingles(tokenize_lowercase(text))
        for doc_id, text in texts.items()
    }
    components, link_counts = {doc_id: {doc_id} for doc_id in sets}, dict.fromkeys(
        sets, 0
    )
    for a, b in combinations(sets, 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= min_percent * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            link_counts[a] += 1
            link_counts[b] += 1
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return [
        (
            n,
            len(shingles),
            min(components[n]),
            list(sets.values()).count(shingles) - 1 if shingles else 0,
            link_counts[n],
        )
        for n, shingles in sets.items()
    ]


def generate_near_duplicate_texts() -> dict[int, str | None]:
    """Generate near duplicates around the similarity threshold and the size class boundaries.

    Also includes a long chain of overlapping texts and a dense cluster of similar ones.
    """
    generator, variants = TextGenerator(3), []
    for size in (4, 6, 9, 14, 30, 240, 262, 290, 1_030):
        words = generator.words(size)
        variants += [
            generator.edited(words, edits * size // 150) for edits in (0, 0, 1, 2, 3, 5)
        ]
        variants += [words[: size * twentieths // 20] for twentieths in (15, 16, 17)]
    chain_words = generator.words(400)
    cluster_words = generator.words(120)
    variants += [chain_words[start : start + 94] for start in range(0, 300, 10)]
    variants += [generator.edited(cluster_words, i % 7) for i in range(150)]
    texts = [
        *map(" ".join, variants),
        " ".join(cluster_words).upper(),
        *EDGE_CASE_TEXTS,
        None,
    ]
    return dict(zip(generator.chance.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    ("count_links", "chunk_shingles", "min_percent"),
    [(False, 2_000, 80), (True, 2_000, 80), (False, 2**19, 50)],
)
def test_components_and_links_match_brute_force(
    spark, count_links, chunk_shingles, min_percent
):
    texts = generate_near_duplicate_texts()
    rows = list(texts.items())
    docs = make_documents_df(spark, [*rows, *rows[:50], (None, rows[40][1])])
    actual = jaccard_join(
        docs,
        min_percent=min_percent,
        count_links=count_links,
        chunk_shingles=chunk_shingles,
    )
    assert_rows_equal(
        actual,
        [
            row[: 4 + count_links]
            for row in brute_force_jaccard_join(texts, min_percent)
        ],
    )


def test_near_duplicate_links_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(load_definition("near_duplicate_links")).fetchall()
    assert_rows_equal(near_duplicate_links(spark, sample_dir), expected)


def test_shared_boilerplate_creates_no_cells(spark):
    boilerplate = TextGenerator(4).text(60)
    texts = (
        f"{boilerplate} " + " ".join(f"{n}-{k}" for k in range(40)) for n in range(300)
    )
    sketches = sketch_documents(make_documents_df(spark, enumerate(texts)), 5, 80)
    assert assign_to_cells(sketches, sketches.select("doc_id")).isEmpty()


@pytest.mark.parametrize("groups", [1, 64])
def test_count_tree_returns_exactly_the_pairs_within_overlap_bound(groups):
    rng = np.random.default_rng(5)
    bases = [
        rng.integers(2**63, size=size, dtype=np.uint64) for size in range(20, 420, 10)
    ]
    sets = [base[rng.random(len(base)) < 0.9] for base in bases * 5]
    sizes = np.array([len(members) for members in sets])
    vectors = stack_count_vectors(
        [count_vector(members, groups << n % 3) for n, members in enumerate(sets)]
    )
    thresholds = overlap_thresholds(vectors, sizes, 80)
    left, right = np.triu_indices(len(sets), 1)
    overlaps = count_overlaps(sets, left, right)
    assert list(overlaps[:500]) == [
        len({*sets[a]} & {*sets[b]}) for a, b in zip(left[:500], right)
    ]
    is_similar = 100 * overlaps >= 80 * (sizes[left] + sizes[right] - overlaps)
    is_candidate = (
        np.minimum(vectors[left], vectors[right]).sum(axis=1)
        >= thresholds[left] + thresholds[right]
    )
    assert (
        is_similar.any()
        and is_candidate[is_similar].all()
        and (groups == 1 or is_candidate.mean() < 0.03)
    )

    expected = set(zip(left[is_candidate], right[is_candidate]))
    tree = CountTree(vectors, thresholds)
    assert sorted(map(sorted, zip(*tree.join(tree)))) == sorted(map(list, expected))
    small_idx, large_idx = CountTree(vectors[:5], thresholds[:5]).join(
        CountTree(vectors[5:], thresholds[5:])
    )
    assert set(zip(small_idx, large_idx + 5)) == {
        (a, b) for a, b in expected if a < 5 <= b
    }
