"""Exact Jaccard self-join of documents on word shingles, using R-trees of count vectors.

Identical sets are deduplicated into one node. Nodes are assigned to cells (see ``jaccard_cells``),
large cells are split into chunks, and each pair of chunks forms a tile of bounded size. Each tile
first uses R-trees over the count vectors alone to find candidate pairs. Text is then joined in for
the candidate nodes only, and their pairs are verified. A tile emits one row per linked node rather
than one per pair.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from beatbook.llm.corpus import (
    build_id_lookup,
    deduplicate_by_id,
    materialize,
    select_texts,
)
from beatbook.llm.count_tree import (
    CountTree,
    stack_count_vectors,
    overlap_thresholds,
    count_overlaps,
)
from beatbook.llm.jaccard_cells import assign_to_cells, sketch_documents
from beatbook.llm.words import TokenizedTexts, split_batches
from beatbook.operators.components import connected_components, relabel

# Approximate maximum number of nodes per chunk, regardless of how small their sets are.
_CHUNK_NODES = 512
_TILE_KEYS = ["hub", "low", "high"]


def jaccard_join(
    docs: DataFrame,
    *,
    width: int = 5,
    min_percent: int = 80,
    count_links: bool = False,
    chunk_shingles: int = 2**19,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_copies`` for each document.

    Each document is represented by the 64-bit hashes of its distinct ``width``-word shingles, after
    ASCII lowercasing. A shorter text is a single shingle. Two documents are linked if their Jaccard
    similarity is at least ``min_percent``. ``component_id`` is the minimum id in the connected
    component, and ``n_copies`` is the number of other documents with an identical set. Null texts
    and texts without words have an empty set and no links. Rows with a null id are dropped, and
    rows with the same id are deduplicated (see ``deduplicate_by_id``).

    ``count_links`` adds ``n_links``, the number of linked documents, which requires an all-pairs
    comparison within each near-duplicate cluster. Without it, large cells compare adjacent chunks
    first, then skip comparisons between nodes already known to be connected. The components are
    the same, but the cost for a very large cluster is linear in its size rather than quadratic.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must lie between 1 and 100")
    valid_docs = select_texts(docs).filter(col("doc_id").isNotNull())
    sketches = sketch_documents(valid_docs, width, min_percent)
    documents = _with_nodes(sketches)
    nodes = documents.filter("doc_id = node").drop("node")
    matcher = _TileMatcher(valid_docs, width, min_percent, chunk_shingles)
    assignments = assign_to_cells(sketches, nodes).withColumn("settled", lit(False))
    links = (
        matcher.compare_all(assignments)
        if count_links
        else matcher.connect(assignments)
    )
    result = documents.withColumn("component_id", col("node"))
    result = relabel(result, "component_id", _label_by_min_node(links))
    columns = [
        "doc_id",
        "n_shingles",
        "component_id",
        (col("copies") - 1).alias("n_copies"),
    ]
    if count_links:
        degrees = materialize(
            links.groupBy(col("a").alias("node")).agg(F.sum("links").alias("links"))
        )
        result = result.join(degrees, "node", "left")
        columns.append((zeroifnull("links") + col("copies") - 1).alias("n_links"))
    return result.select(*columns)


def drop_near_duplicates(docs: DataFrame, components: DataFrame) -> DataFrame:
    """Keep rows with their component's minimum id or a null id, preserving all columns."""
    duplicate_ids = build_id_lookup(
        components.filter("doc_id != component_id").select("doc_id")
    )
    return docs.join(duplicate_ids, "doc_id", "left_anti")


def _with_nodes(sketches: DataFrame) -> DataFrame:
    """Return each document with the minimum id (``node``) and count (``copies``) of equal sets."""
    sketch = max_by(struct("n_shingles", "fingerprint", "vector"), "text_hash").alias(
        "chosen"
    )
    documents = materialize(
        sketches.groupBy("doc_id").agg(sketch).select("doc_id", "chosen.*")
    )
    groups = documents.filter("n_shingles > 0").groupBy("fingerprint")
    groups = groups.agg(F.min("doc_id").alias("node"), count("*").alias("copies"))
    joined = documents.join(
        materialize(groups.filter("copies > 1")), "fingerprint", "left"
    )
    defaults = {
        "node": coalesce("node", "doc_id"),
        "copies": coalesce("copies", lit(1)),
    }
    return materialize(joined.withColumns(defaults).drop("fingerprint"))


def _label_by_min_node(links: DataFrame) -> DataFrame:
    labels = connected_components(links)
    min_nodes = materialize(
        labels.groupBy("component").agg(F.min("node").alias("least"))
    )
    return materialize(
        labels.join(min_nodes, "component").select(
            "node", col("least").alias("component")
        )
    )


class _TileMatcher:
    """Splits cells into tiles and finds similar pairs within each tile.

    The output has one row per linked node ``a`` and tile. ``b`` is the minimum node in its
    connected component within the tile, and ``links`` is the number of documents linked to ``a``.
    """

    def __init__(
        self, corpus: DataFrame, width: int, min_percent: int, chunk_shingles: int
    ):
        self.corpus = corpus
        self.width = width
        self.min_percent = min_percent
        self.load = greatest(col("n_shingles") / chunk_shingles, lit(1 / _CHUNK_NODES))

    def connect(self, assignments: DataFrame) -> DataFrame:
        """Return enough links to compute the exact connected components."""
        large_cells = materialize(self._cells(assignments).filter("open_chunks > 2"))
        if large_cells.isEmpty():
            return self.compare_all(assignments)
        chunk = col("chunk")
        num_chunks = col("open_chunks")
        adjacent_chunks = array(
            pmod(chunk - 1, num_chunks), pmod(chunk + 1, num_chunks)
        )
        initial_links = self._compare(
            assignments.join(large_cells, "hub"), adjacent_chunks
        )
        labelled = assignments.withColumn("group", col("doc_id"))
        labelled = relabel(labelled, "group", connected_components(initial_links))
        sizes = (
            labelled.join(large_cells, "hub", "semi").groupBy("hub", "group").count()
        )
        largest = materialize(
            sizes.groupBy("hub").agg(max_by("group", "count").alias("largest"))
        )
        flagged = labelled.join(largest, "hub", "left")
        flagged = flagged.withColumn("settled", col("group").eqNullSafe(col("largest")))
        return initial_links.unionByName(
            self.compare_all(materialize(flagged.drop("group", "largest")))
        )

    def compare_all(self, assignments: DataFrame) -> DataFrame:
        """Find the links in every cell, skipping pairs in which both nodes are ``settled``."""
        num_chunks = col("open_chunks") + when(
            ~col("settled"), col("done_chunks")
        ).otherwise(0)
        cells = materialize(self._cells(assignments).filter("open_chunks > 0"))
        return self._compare(
            assignments.join(cells, "hub"), sequence(lit(0), num_chunks - 1)
        )

    def _cells(self, assignments: DataFrame) -> DataFrame:
        def count_chunks(condition: Column) -> Column:
            return ceil(F.sum(when(condition, least(self.load, lit(1.0))).otherwise(0)))

        cells = assignments.groupBy("hub").agg(
            count_chunks(~col("settled")).alias("open_chunks"),
            count_chunks(col("settled")).alias("done_chunks"),
            count("*").alias("seats"),
        )
        return cells.filter("seats > 1").drop("seats")

    def _compare(self, assignments: DataFrame, target_chunks: Column) -> DataFrame:
        width, min_percent = self.width, self.min_percent
        row_hash = xxhash64("hub", "doc_id")
        settled_chunk = col("open_chunks") + pmod(row_hash, "done_chunks")
        chunk = when(col("settled"), settled_chunk).otherwise(
            pmod(row_hash, "open_chunks")
        )
        paired = assignments.withColumn("chunk", chunk).withColumn(
            "partner", explode(target_chunks)
        )
        tile_cols = {
            "low": least("chunk", "partner"),
            "high": greatest("chunk", "partner"),
        }
        tiled = paired.withColumns(tile_cols).drop(
            "partner", "settled", "open_chunks", "done_chunks"
        )

        def filter_tile(tile: pa.Table) -> pa.Table:
            return tile.take(np.union1d(*_find_candidate_pairs(tile, min_percent)))

        def verify_tile(tile: pa.Table) -> pa.Table:
            return _verify_candidates(tile.sort_by("doc_id"), width, min_percent)

        candidates = materialize(
            tiled.groupBy(*_TILE_KEYS).applyInArrow(filter_tile, tiled.schema)
        )
        candidate_docs = self.corpus.join(
            build_id_lookup(candidates.select("doc_id").distinct()), "doc_id", "semi"
        )
        with_texts = candidates.join(
            deduplicate_by_id(candidate_docs), "doc_id"
        ).groupBy(*_TILE_KEYS)
        return materialize(
            with_texts.applyInArrow(verify_tile, "a long, b long, links long")
        )


def _find_candidate_pairs(
    tile: pa.Table, min_percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row pairs that pass the R-tree filter, excluding those covered by an earlier cell."""
    points = stack_count_vectors(
        [np.frombuffer(vector, np.uint8) for vector in tile["vector"].to_pylist()]
    )
    thresholds = overlap_thresholds(points, tile["n_shingles"].to_numpy(), min_percent)
    chunks = tile["chunk"].to_numpy()
    low, high = (
        np.flatnonzero(chunks == tile[name][0].as_py()) for name in ("low", "high")
    )
    tree = CountTree(points[low], thresholds[low])
    is_self_join = tile["low"][0] == tile["high"][0]
    left, right = tree.join(
        tree if is_self_join else CountTree(points[high], thresholds[high])
    )
    left, right = low[left], high[right]
    if not len(left):
        return left, right
    earlier_hubs = [np.array(hubs, np.int64) for hubs in tile["earlier"].to_pylist()]
    is_new = count_overlaps(earlier_hubs, left, right) == 0
    return left[is_new], right[is_new]


def _verify_candidates(tile: pa.Table, width: int, min_percent: int) -> pa.Table:
    left, right = _find_candidate_pairs(tile, min_percent)
    batches = split_batches(tile.select(["text"]).to_batches())
    sets = [
        shingles
        for batch in batches
        for shingles in TokenizedTexts(batch["text"]).shingle_sets(width)
    ]
    ids, sizes, copies = (
        tile[name].to_numpy() for name in ("doc_id", "n_shingles", "copies")
    )
    overlaps = count_overlaps(sets, left, right)
    is_match = 100 * overlaps >= min_percent * (sizes[left] + sizes[right] - overlaps)
    left, right = left[is_match], right[is_match]
    degrees = np.zeros(len(ids), np.int64)
    np.add.at(degrees, left, copies[right])
    np.add.at(degrees, right, copies[left])
    roots = _min_connected_nodes(len(ids), left, right)
    return pa.table(
        {
            "a": ids[degrees > 0],
            "b": ids[roots[degrees > 0]],
            "links": degrees[degrees > 0],
        }
    )


def _min_connected_nodes(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    parents = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        needs_merge = parents[left] != parents[right]
        left = parents[left[needs_merge]]
        right = parents[right[needs_merge]]
    return parents
