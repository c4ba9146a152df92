"""Near-duplicate detection using SimHash fingerprints and bit-sliced comparison."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from matinee.llm.columns import (
    document_id,
    row_join_key,
    doc_id_sort_key,
    sanitize_text,
    row_struct,
)
from matinee.llm.components import connected_components
from matinee.llm.kernels.fingerprints import (
    FINGERPRINT_BITS,
    link_cells,
    replace_text_by_fingerprint,
)
from matinee.operators.joins import (
    broadcast_if_small,
    salted_lookup_join,
    salts_by_size,
)
from matinee.runtime.scratch import materialize


@dataclass(frozen=True)
class SimHashSettings:
    """Similarity and partitioning settings. Only ``shingle_words`` and ``max_distance`` affect the result.

    Fingerprints are split into ``max_distance + agreeing_bands`` bands, so near-duplicates match in at least
    ``agreeing_bands`` of them. More bands produce more, smaller buckets. A bucket with more than ``tile_rows``
    fingerprints is split into tiles, and each pair of tiles is compared in a separate task.
    """

    shingle_words: int = 3
    max_distance: int = 3
    agreeing_bands: int = 2
    tile_rows: int = 8192

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.agreeing_bands, self.tile_rows) < 1
            or not 0 <= self.max_distance < FINGERPRINT_BITS // 2
        ):
            raise ValueError(f"Unusable settings: {self}")

    def band_masks(self) -> list[int]:
        """Return a signed 64-bit mask for each combination of ``agreeing_bands`` bands."""
        n_bands = self.max_distance + self.agreeing_bands
        bands = [
            2 ** (FINGERPRINT_BITS * (band + 1) // n_bands)
            - 2 ** (FINGERPRINT_BITS * band // n_bands)
            for band in range(n_bands)
        ]
        masks = map(sum, combinations(bands, self.agreeing_bands))
        return [
            mask - 2**FINGERPRINT_BITS if mask >> (FINGERPRINT_BITS - 1) else mask
            for mask in masks
        ]


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each document's ``doc_id``, text ``digest`` and 64-bit SimHash ``fingerprint``.

    ASCII letters are lowercased and the text is split on ASCII whitespace. Each shingle of ``shingle_words`` words is
    joined with spaces and hashed with XXH64 (seed 42). A fingerprint bit is set if it is set in more than half of the
    hashes, so ties give zero. A text with fewer words forms a single shingle; a null text or one without words has
    fingerprint zero.
    """
    texts_df = documents.select(
        document_id(),
        xxhash64(sanitize_text()).alias("digest"),
        sanitize_text().alias("text"),
    )
    fingerprint_batches = partial(
        replace_text_by_fingerprint, shingle_words=shingle_words
    )
    return texts_df.mapInArrow(
        fingerprint_batches, "doc_id long, digest long, fingerprint long"
    )


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as the graph of all pairs within ``max_distance``.

    ``fingerprints_df`` must be a materialized table of distinct fingerprints. Each task reduces its matching pairs to a
    spanning forest, so a dense cluster yields about as many edges as it has members.
    """
    masks = lit(settings.band_masks()).cast("array<long>")
    exploded_df = fingerprints_df.select("fingerprint", explode(masks).alias("mask"))
    bucket = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
    bucketed_df = exploded_df.select("fingerprint", bucket.alias("bucket"))
    tile_counts_df = bucketed_df.groupBy("bucket").agg(
        ceil(count("*") / settings.tile_rows).alias("n_tiles")
    )
    tiled_df = salted_lookup_join(
        bucketed_df,
        broadcast_if_small(materialize(tile_counts_df.filter("n_tiles > 1"))),
        "bucket",
    )

    tile = pmod(xxhash64("fingerprint"), col("n_tiles"))
    other_tiles = array_remove(sequence(lit(0), col("n_tiles") - 1), tile)
    tile_pair_keys = transform(
        other_tiles,
        lambda other: xxhash64("bucket", least(tile, other), greatest(tile, other)),
    )
    cells_df = tiled_df.select(
        explode(coalesce(tile_pair_keys, array("bucket"))).alias("cell"), "fingerprint"
    )
    find_edges = partial(link_cells, radius=settings.max_distance)
    return (
        cells_df.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(find_edges, "a long, b long")
    )


def _group_fingerprints(
    documents: DataFrame, settings: SimHashSettings
) -> tuple[DataFrame, DataFrame]:
    """Return per-document fingerprints, and each distinct fingerprint's ``n_copies``, ``first`` document and ``root``."""
    fingerprints_df = materialize(
        compute_fingerprints(documents, settings.shingle_words)
    )
    first_doc = F.min(doc_id_sort_key("digest")).alias("first")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            first_doc, count("*").alias("n_copies")
        )
    )
    roots_df = connected_components(
        find_near_duplicate_edges(distinct_df, settings)
    ).withColumnRenamed("node", "fingerprint")
    return fingerprints_df, salted_lookup_join(
        distinct_df, roots_df, "fingerprint"
    ).withColumn("root", coalesce("root", "fingerprint"))


def find_near_duplicate_groups(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size``.

    Two documents are connected if their fingerprints (see :func:`compute_fingerprints`) differ in at most
    ``max_distance`` bits; no such pair is missed. ``component_id`` is the smallest ``doc_id`` in the connected
    component, and is null only if all of its ids are null. Duplicate rows each get an output row and each count towards
    the size. Texts without words match each other like any identical texts. Each distinct fingerprint is searched once,
    however many documents share it.

    Texts are never truncated, empty input returns no rows, and other columns are ignored.
    """
    fingerprints_df, groups_df = _group_fingerprints(documents, settings)
    groups_df = materialize(groups_df)
    components_df = groups_df.groupBy("root").agg(
        F.min("first.doc_id").alias("component_id"),
        F.sum("n_copies").alias("component_size"),
    )
    component_lookup_df = salted_lookup_join(
        groups_df.select("fingerprint", "root"), components_df, "root"
    ).drop("root")
    hot_keys = salts_by_size(groups_df, "fingerprint", col("n_copies"))
    return salted_lookup_join(
        fingerprints_df.drop("digest"), component_lookup_df, "fingerprint", hot=hot_keys
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row per group from :func:`find_near_duplicate_groups`, preserving all columns.

    The row with the smallest ``doc_id`` is kept, with nulls sorted last. Ties are broken by text hash, and arbitrarily
    among rows with the same id and text. Texts are shuffled only if many rows are dropped, or to deduplicate rows with
    the same id and text.
    """
    fingerprints_df, groups_df = _group_fingerprints(documents, settings)
    first_docs_df = groups_df.groupBy("root").agg(F.min("first").alias("first"))
    retained_keys_df = first_docs_df.select(
        row_join_key(col("first.doc_id"), col("first.digest")), lit(True).alias("stays")
    )
    key_counts_df = (
        fingerprints_df.groupBy(row_join_key(col("doc_id"), col("digest")))
        .count()
        .join(retained_keys_df, "row_key", "left")
    )
    duplicate_keys_df = materialize(key_counts_df.filter("stays IS NULL OR count > 1"))
    keyed_df = documents.select(
        row_struct(), row_join_key(document_id(), xxhash64(sanitize_text()))
    )
    deduplicated_df = salted_lookup_join(
        keyed_df,
        broadcast_if_small(duplicate_keys_df.select("row_key")),
        "row_key",
        "left_anti",
    )
    tied_keys_df = duplicate_keys_df.filter("stays").select("row_key")
    if n_tied_keys := tied_keys_df.count():
        tied_rows_df = salted_lookup_join(
            keyed_df,
            broadcast_if_small(tied_keys_df, n_tied_keys),
            "row_key",
            "left_semi",
        )
        deduplicated_df = deduplicated_df.union(
            tied_rows_df.dropDuplicates(["row_key"])
        )
    return deduplicated_df.select("row.*")
