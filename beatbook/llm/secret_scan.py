"""Secret scanning: detect credentials and use owner counts to separate leaks from copied examples.

A tutorial key appears under many unrelated owners, while a real key is confined to one owner, even
if it occurs in many of their repositories. Only built-in functions are used, and plaintext secrets
never leave the task that found them: only their SHA-256 hashes are shuffled, stored or returned.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from beatbook.llm.corpus import text_hash, select_texts
from beatbook.workspace import materialize_lookup, store


class SecretPattern(NamedTuple):
    """A regex, the capture group containing the secret, and the secret's minimum length."""

    pattern: str
    secret_group: int
    min_length: int


SECRET_PATTERNS = {
    "assign": SecretPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        12,
    ),
    "access": SecretPattern(r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": SecretPattern(r"[0-9a-f]{16,}", 0, 16),
    "bearer": SecretPattern(r"Bearer ([A-Za-z0-9+/_.=~-]+)", 1, 20),
    "url": SecretPattern(r"://[^\s:/@]++:([^\s:/@]++)@", 1, 8),
}
BASE_KINDS = ("assign", "access", "hex")
_PLACEHOLDER_WORDS = (
    r"(?i)example|sample|dummy|change_?me|your[_-]|placeholder|redacted|xxxx"
)
_MIN_DISTINCT_CHARS = 6
_TEXT_KEYS = ["doc_id", "text_hash"]


def find_secrets(
    docs: DataFrame, *, owner: Column, repository: Column, min_example_owners: int = 3
) -> DataFrame:
    """Return one row per finding with its location, secret hash, occurrence counts and verdict.

    The columns are ``doc_id``, ``text_hash``, ``kind``, ``start``, ``end``, ``secret_sha256``,
    ``n_repositories``, ``n_owners`` and ``verdict``. Spans cover the full match, in code points
    (end exclusive). Matches of the same kind never overlap; matches of different kinds may.

    A secret with at least ``min_example_owners`` owners is an ``example``. Otherwise it is a
    ``placeholder`` if it does not look random, ``shared`` if it has multiple owners, or ``live``.
    Null owners and repositories are not counted, so they cannot make a leak look harmless. Findings
    are deduplicated across rows with the same id and text. Ids may be null.
    """
    source_docs = docs.select(
        col("doc_id").cast("long"),
        coalesce("text", lit("")).alias("text"),
        owner.cast("string").alias("owner"),
        repository.cast("string").alias("repository"),
    )
    matches = store(_extract_matches(source_docs))
    secret_counts = materialize_lookup(
        _count_secret_occurrences(matches.filter("long_enough"))
    )
    verdict = (
        when(col("n_owners") >= min_example_owners, "example")
        .when(~col("looks_random"), "placeholder")
        .when(col("n_owners") > 1, "shared")
        .otherwise("live")
    )
    findings = (
        _with_offsets(matches)
        .filter("long_enough")
        .join(secret_counts, "secret_sha256")
    )
    detail_columns = (
        "kind",
        "start",
        "end",
        "secret_sha256",
        "n_repositories",
        "n_owners",
    )
    return findings.select(*_TEXT_KEYS, *detail_columns, verdict.alias("verdict"))


def findings_per_document(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a possibly empty ``findings`` array for each row of ``docs``.

    Findings are sorted by start offset, then by the order of ``SECRET_PATTERNS``.
    """
    kind_rank = array_position(lit(list(SECRET_PATTERNS)), col("kind")).alias(
        "kind_rank"
    )
    detail_columns = [
        name for name in findings.columns if name not in (*_TEXT_KEYS, "start")
    ]
    sorted_findings = sort_array(
        collect_list(struct("start", kind_rank, *detail_columns))
    )
    findings_by_doc = findings.groupBy(struct(*_TEXT_KEYS).alias("row")).agg(
        sorted_findings.alias("findings")
    )
    doc_keys = select_texts(docs).select(
        struct("doc_id", text_hash().alias("text_hash")).alias("row")
    )
    joined = doc_keys.join(materialize_lookup(findings_by_doc), "row", "left")
    return joined.select("row.doc_id", coalesce("findings", array()).alias("findings"))


def _extract_matches(docs: DataFrame) -> DataFrame:
    """Extract each match and its gap from the previous one, as no built-in returns all offsets."""

    def build_match_array(kind: str, spec: SecretPattern) -> Column:
        def build_match_struct(pair: Column, index: Column) -> Column:
            secret = regexp_extract(pair["match"], spec.pattern, spec.secret_group)
            return struct(
                lit(kind).alias("kind"),
                index.alias("number"),
                length(pair["gap"]).alias("gap"),
                length(pair["match"]).alias("length"),
                (length(secret) >= spec.min_length).alias("long_enough"),
                _looks_random(secret).alias("looks_random"),
                sha2(secret, 256).alias("secret_sha256"),
            )

        gaps = F.slice(split("text", spec.pattern), 1, size(kind))
        pairs = arrays_zip(col(kind).alias("match"), gaps.alias("gap"))
        return when(size(kind) > 0, transform(pairs, build_match_struct)).otherwise(
            array()
        )

    raw_matches = {
        kind: regexp_extract_all("text", lit(spec.pattern), 0)
        for kind, spec in SECRET_PATTERNS.items()
    }
    all_matches = concat(
        *(build_match_array(kind, spec) for kind, spec in SECRET_PATTERNS.items())
    )
    scanned_docs = docs.withColumns({**raw_matches, "text_hash": text_hash()})
    return scanned_docs.select(*_TEXT_KEYS, "owner", "repository", inline(all_matches))


def _looks_random(secret: Column) -> Column:
    has_enough_distinct_chars = (
        size(array_distinct(split(secret, ""))) >= _MIN_DISTINCT_CHARS
    )
    has_required_char_classes = secret.rlike("[A-Za-z]") & secret.rlike("[0-9A-Z]")
    return (
        has_enough_distinct_chars
        & has_required_char_classes
        & ~secret.rlike(_PLACEHOLDER_WORDS)
    )


def _with_offsets(matches: DataFrame) -> DataFrame:
    running_window = Window.partitionBy(*_TEXT_KEYS, "kind").orderBy("number")
    end = F.sum(col("gap") + col("length")).over(running_window)
    deduplicated = matches.drop("owner", "repository").distinct()
    return deduplicated.withColumn("end", end).withColumn(
        "start", col("end") - col("length")
    )


def _count_secret_occurrences(matches: DataFrame) -> DataFrame:
    """Count repositories and owners per secret, in stages so skewed keys aggregate in parallel."""
    locations = matches.select("secret_sha256", "owner", "repository").distinct()
    counts_by_owner = locations.groupBy("secret_sha256", "owner").agg(
        count("repository").alias("held_in")
    )
    return counts_by_owner.groupBy("secret_sha256").agg(
        F.sum("held_in").alias("n_repositories"), count("owner").alias("n_owners")
    )
