"""Benchmark decontamination: find documents that contain most of a test item's shingles.

A short item has very low Jaccard similarity with a long document that contains it, so fixed-length
signatures would miss the match. Instead, MinHash sketches (the smallest hashes of a set; Broder,
1997) are sized per partition, similar to Zhu et al., "LSH Ensemble", 2016:

- Items are partitioned by size, in powers of two. A partition's sketch length exceeds the number of
  shingles that a match for its largest item may be missing, so there are no false negatives.
- Documents are partitioned by the item partitions they are large enough to contain. Each document
  keeps its hashes up to the maximum hash in those partitions' sketches.
- Candidate pairs with enough matching hashes are verified against the actual shingles.

The result is identical to an all-pairs comparison. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    lower,
    md5,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from beatbook.llm.corpus import build_id_lookup, materialize, select_texts
from beatbook.workspace import materialize_lookup, store

_WORD = r"[\p{L}\p{M}\p{N}]+"
# Added to the minimum safe sketch length so that one chance match does not produce a candidate.
_EXTRA_HASHES = 2


def find_contained_items(
    docs: DataFrame,
    items: DataFrame,
    *,
    width: int = 5,
    min_percent: int = 80,
    max_broadcast_rows: int = 1_000_000,
    part_items: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``containment`` for each matching document-item pair.

    Containment is the fraction of an item's distinct ``width``-word shingles that occur anywhere in
    the document. A match requires at least ``min_percent``. Words are lowercased runs of letters
    and digits. A text shorter than ``width`` words is a single shingle, so such an item only matches
    an entire document. Null texts and texts without words never match, and documents with a null id
    are skipped. For duplicate ids on either side, the best match is kept. ``item_id`` is nullable.

    Item sketches are broadcast if they total at most ``max_broadcast_rows`` hashes; otherwise a
    shuffle join is used. Identical items are deduplicated before the search. Documents with many
    candidates are verified in batches of about ``part_items``, which does not affect the result.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must lie between 1 and 100")
    valid_docs = select_texts(docs).filter(col("doc_id").isNotNull())
    item_sets = store(_build_item_sets(items, width, min_percent))
    unique_sets = store(item_sets.drop("item_id").dropDuplicates(["item"]))
    index = store(_build_item_sketches(unique_sets, width, min_percent))
    partitions = index.groupBy("partition").agg(
        F.min("needed").alias("needed"),
        F.max("hash").alias("cutoff"),
        count("*").alias("rows"),
    )
    partitions = partitions.collect()
    if sum(partition.rows for partition in partitions) <= max_broadcast_rows:
        index = broadcast(index)
    hits = _build_document_sketches(valid_docs, partitions, width).join(index, "hash")
    hit_counts = (
        hits.filter("size >= needed").groupBy("doc_id", "item", "required").count()
    )
    candidates = materialize(
        hit_counts.filter("count >= required").select("doc_id", "item")
    )
    verified = materialize_lookup(
        _verify_candidates(valid_docs, candidates, unique_sets, width, part_items)
    )
    matches = verified.join(item_sets.select("item", "item_id"), "item")
    return matches.groupBy("doc_id", "item_id").agg(
        F.max("containment").alias("containment")
    )


def flag_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``item_ids`` and maximum ``containment`` per row."""
    doc_matches = matches.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("containment").alias("best"),
    )
    joined = select_texts(docs).join(materialize_lookup(doc_matches), "doc_id", "left")
    return joined.select(
        "doc_id",
        col("best").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("best", lit(0.0)).alias("containment"),
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop documents that match any benchmark item, preserving all columns."""
    return docs.join(
        build_id_lookup(matches.select("doc_id").distinct()), "doc_id", "left_anti"
    )


def _with_words(df: DataFrame) -> DataFrame:
    words = regexp_extract_all(lower("text"), lit(_WORD), 0)
    return df.withColumn("words", words).drop("text")


def _shingle_count(width: int) -> Column:
    """Count the shingles in the ``words`` column, including duplicates."""
    return greatest(F.size("words") - (width - 1), lit(1))


def _shingle_hash(words: Column, start: Column, width: int) -> Column:
    """Hash the shingle at ``start`` without concatenating its words."""
    return xxhash64(*(get(words, start + offset) for offset in range(width)))


def _with_shingles(df: DataFrame, width: int) -> DataFrame:
    """Replace ``text`` with a ``shingles`` array, which may contain duplicates."""
    starts = sequence(lit(1), _shingle_count(width))
    shingles = transform(
        starts, lambda start: concat_ws(" ", F.slice("words", start, width))
    )
    shingles = when(F.size("words") > 0, shingles).otherwise(array())
    return _with_words(df).withColumn("shingles", shingles).drop("words")


def _min_overlap(size: Column, min_percent: int) -> Column:
    return ceil(size.cast("long") * min_percent / 100)


def _build_item_sets(items: DataFrame, width: int, min_percent: int) -> DataFrame:
    """Build each item's shingle set and its digest, ``item``, used as the deduplication key."""
    shingled = _with_shingles(items.select("item_id", "text"), width)
    item_sets = shingled.select(
        "item_id", sort_array(array_distinct("shingles")).alias("wanted")
    )
    return item_sets.filter(F.size("wanted") > 0).withColumns(
        {
            "item": unhex(md5(concat_ws("\n", "wanted"))),
            "needed": _min_overlap(F.size("wanted"), min_percent),
        }
    )


def _build_item_sketches(
    item_sets: DataFrame, width: int, min_percent: int
) -> DataFrame:
    """Return one row per sketch hash, with the item's minimum hit count in ``required``.

    Each item takes its smallest hashes, up to twice the sketch length, and keeps those that are
    least frequent across items. This filters out benchmark boilerplate, which would otherwise pair
    every document containing it with every item.
    """
    size = F.size("wanted")
    max_size = F.pow(lit(2), "partition").cast("long")
    length = (max_size - _min_overlap(max_size, min_percent) + 1 + _EXTRA_HASHES).cast(
        "int"
    )
    sized = item_sets.withColumn("partition", ceil(log2(size)))
    sized = sized.withColumn("length", least(length, size))
    sized = sized.withColumn("required", col("length") - (size - col("needed")))
    item_cols = ("item", "partition", "needed", "required", "length")
    hashes = transform(
        "wanted", lambda text: _shingle_hash(split(text, " "), lit(0), width)
    )
    min_hashes = F.slice(sort_array(hashes), 1, 2 * col("length"))
    exploded = sized.select(*item_cols, explode(min_hashes).alias("hash"))
    with_counts = exploded.join(
        materialize_lookup(exploded.groupBy("hash").count()), "hash"
    )
    rarest = sort_array(collect_list(struct("count", "hash")))["hash"]
    sketches = with_counts.groupBy(*item_cols).agg(
        F.slice(rarest, 1, col("length")).alias("sketch")
    )
    return sketches.withColumn("hash", explode("sketch")).drop("sketch", "length")


def _build_document_sketches(
    docs: DataFrame, partitions: list[Row], width: int
) -> DataFrame:
    """Return one row per sketch hash. Avoids higher-order functions to keep whole-stage codegen."""
    cutoff = lit(None).cast("long")
    for partition in sorted(partitions, key=lambda partition: partition.cutoff):
        cutoff = when(col("size") >= partition.needed, partition.cutoff).otherwise(
            cutoff
        )
    sized = _with_words(docs).withColumn("size", _shingle_count(width))
    # With a non-outer explode, Spark would infer a non-empty filter that tokenizes each text again.
    exploded = sized.select("*", posexplode_outer("words").alias("start", "word"))
    shingle_hash = _shingle_hash(col("words"), col("start"), width)
    hashed = exploded.filter("start < size").select(
        "doc_id", "size", shingle_hash.alias("hash")
    )
    return hashed.filter(coalesce(col("hash") <= cutoff, lit(False)))


def _verify_candidates(
    docs: DataFrame,
    candidates: DataFrame,
    item_sets: DataFrame,
    width: int,
    part_items: int,
) -> DataFrame:
    """Return ``doc_id``, ``item`` and exact ``containment`` of candidates meeting the threshold."""
    num_parts = ceil(count("*") / part_items).alias("parts")
    candidate_ids = build_id_lookup(candidates.groupBy("doc_id").agg(num_parts))
    salt = pmod(xxhash64("item"), "parts").alias("part")
    item_list = collect_list(struct("item", "needed", "wanted")).alias("suspected")
    candidate_sets = candidates.join(candidate_ids, "doc_id").join(item_sets, "item")
    item_batches = materialize_lookup(
        candidate_sets.groupBy("doc_id", salt).agg(item_list)
    )

    def compute_overlap(item: Column) -> Column:
        overlap = F.size(array_intersect("shingles", item["wanted"]))
        size = F.size(item["wanted"])
        return struct(
            item["item"], item["needed"], overlap.alias("common"), size.alias("size")
        )

    candidate_docs = docs.join(candidate_ids, "doc_id", "semi")
    shingled = _with_shingles(candidate_docs.join(item_batches, "doc_id"), width)
    # Referencing the shingles column twice stops Spark from inlining and recomputing it per item.
    comparisons = when(F.size("shingles") > 0, transform("suspected", compute_overlap))
    matches = shingled.select("doc_id", inline(comparisons)).filter("common >= needed")
    return matches.select(
        "doc_id", "item", (col("common") / col("size")).alias("containment")
    )
