"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Distinct fingerprints are compared exactly, one pair of tiles at a time, using XOR and popcount.
Two pruning rules skip nearly all comparisons without missing any match:

- Fingerprints within the radius match in at least two of `radius` + 2 bit blocks (Manku et al.,
  "Detecting Near-Duplicates for Web Crawling", 2007). For each pair of blocks, fingerprints are
  hash-partitioned into cells on those bits, and tiles are formed within a cell.
- The popcounts of matching fingerprints differ by at most the radius. Tiles are therefore built in
  popcount order, and tile pairs that are further apart are skipped.

A cell usually fits in one tile and one task. A skewed cell has many tiles, with one task per pair.
Each task returns a spanning forest of its matches rather than all matching pairs.
"""

import math
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acerto.llm.documents import (
    with_document_key,
    alias_extra_columns,
    restore_columns,
    text_or_empty,
)
from acerto.llm.execution import make_batched_udf
from acerto.operators.components import find_connected_components
from acerto.operators.joins import lookup_join
from acerto.workspace import ScratchFolder, scratch_space, staged

SHINGLE_WORDS = 3
RADIUS = 2

# Fingerprints per tile, and how many of them NumPy compares at once.
TILE_ROWS = 8192
_SUBTILE_ROWS = 128

_HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than one shingle is
    treated as a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *[words[offset:] for offset in range(min(shingle_words, len(words)))]
    )
    digests = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))
    bits = np.unpackbits(np.fromiter(digests, "<u8").view(np.uint8)).reshape(-1, 64)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(bits)
    return int(np.packbits(majority).view("<i8")[0])


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Group documents that are connected by fingerprints differing in at most `radius` bits.

    Null and empty texts have fingerprint 0, which is matched like any other. A null id is a group's
    minimum only if the group has no other id. Sharing an id does not connect two texts.

    Returns:
        For each row of `docs`: `doc_id`, `doc_key`, `fingerprint`, `component_id` (the minimum id
        in its group) and `is_first`, which is true for the group's representative document.
    """
    if shingle_words < 1 or not 0 <= radius <= 62 or tile_rows < 1:
        raise ValueError(
            "shingles and tiles cannot be empty, and the radius is from 0 to 62"
        )
    fingerprint_udf = make_batched_udf(
        partial(fingerprint, shingle_words=shingle_words), "long"
    )
    fingerprint_col = fingerprint_udf(text_or_empty().cast("binary")).alias(
        "fingerprint"
    )
    fingerprints = staged(
        with_document_key(docs).select("doc_id", "doc_key", fingerprint_col),
        "fingerprints",
    )
    sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", "doc_key")
    with scratch_space(docs.sparkSession, "simhash") as scratch:
        distinct = fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("copies")
        )
        distinct = scratch.staged(distinct, "distinct")
        edges = _links(distinct.select("fingerprint"), radius, tile_rows, scratch)
        roots = find_connected_components(edges).withColumnRenamed(
            "node", "fingerprint"
        )
        members = distinct.join(roots, "fingerprint", "left")
        members = members.withColumn("root", F.coalesce("root", "fingerprint"))
        members = scratch.staged(members, "members")
        representatives = members.groupBy("root").agg(
            F.min("first").alias("first"), F.count("*").alias("members")
        )
        representatives = scratch.staged(representatives, "firsts")
        groups = lookup_join(members.drop("first"), representatives, "root", "members")
        groups = staged(groups.drop("root", "members"), "simhash-groups")
    return lookup_join(fingerprints, groups, "fingerprint", "copies").select(
        *fingerprints.columns,
        F.col("first.doc_id").alias("component_id"),
        (F.col("first.doc_key") == F.col("doc_key")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep one row per `near_duplicate_groups` group: the document with the minimum id.

    If that document has several rows, the other columns, compared as strings, break the tie.
    """
    representatives = (
        near_duplicate_groups(docs, shingle_words, radius)
        .filter("is_first")
        .select("doc_key")
    )
    tiebreaker = F.struct(*alias_extra_columns(docs).drop("text").columns)
    # Spark applies the row limit before and after the shuffle, so duplicate rows cause no skew.
    dedup_window = Window.partitionBy("doc_key").orderBy(tiebreaker.cast("string"))
    deduplicated = (
        with_document_key(docs)
        .withColumn("repeat", F.row_number().over(dedup_window))
        .filter("repeat = 1")
    )
    return restore_columns(
        deduplicated.join(representatives.distinct(), "doc_key", "left_semi"), docs
    )


def _links(
    fingerprints: DataFrame, radius: int, tile_rows: int, scratch: ScratchFolder
) -> DataFrame:
    """Build (`node`, `token`) fingerprint edges that connect all fingerprints within the radius."""
    cells_per_mask = math.ceil(2 * max(fingerprints.count(), 1) / tile_rows)
    cells = [
        F.pmod(F.xxhash64(F.col("fingerprint").bitwiseAND(mask)), F.lit(cells_per_mask))
        + mask_index * cells_per_mask
        for mask_index, mask in enumerate(_build_block_masks(radius))
    ]
    cell_assignments = fingerprints.select(
        "fingerprint",
        F.bit_count("fingerprint").alias("ones"),
        F.explode(F.array(*cells)).alias("cell"),
    )
    popcount_ranges = scratch.staged(
        _compute_popcount_ranges(cell_assignments, radius), "layers"
    )

    def get_tile_index(position):
        return F.floor(position / tile_rows)

    tile = get_tile_index(
        F.col("before") + F.pmod(F.hash("fingerprint"), F.col("rows"))
    )
    candidate_tiles = F.sequence(
        get_tile_index(F.col("reach_start")), get_tile_index(F.col("reach_end") - 1)
    )
    candidates = cell_assignments.join(popcount_ranges, ["cell", "ones"]).select(
        "fingerprint",
        "cell",
        tile.alias("tile"),
        F.explode(candidate_tiles).alias("partner"),
    )
    tile_pairs = candidates.select(
        "fingerprint",
        "cell",
        "tile",
        F.least("tile", "partner").alias("low"),
        F.greatest("tile", "partner").alias("high"),
    ).groupBy("cell", "low", "high")
    forests = tile_pairs.applyInArrow(
        lambda pair: _build_spanning_forest(pair, radius), "node long, token long"
    )
    return scratch.staged(forests, "links")


def _build_block_masks(radius: int) -> list[int]:
    """Return a signed 64-bit mask for each pair of the `radius` + 2 bit blocks."""
    boundaries = [64 * block // (radius + 2) for block in range(radius + 3)]
    blocks = [
        (1 << end) - (1 << start) for start, end in zip(boundaries, boundaries[1:])
    ]
    masks = [left | right for left, right in combinations(blocks, 2)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _compute_popcount_ranges(cell_assignments: DataFrame, radius: int) -> DataFrame:
    """Compute each popcount's row offset within its cell and the row range of its candidates."""
    popcount_window = Window.partitionBy("cell").orderBy("ones")

    def count_rows_up_to(distance: int):
        frame = popcount_window.rangeBetween(Window.unboundedPreceding, distance)
        return F.coalesce(F.sum("rows").over(frame), F.lit(0))

    histogram = cell_assignments.groupBy("cell", "ones").agg(F.count("*").alias("rows"))
    return histogram.withColumns(
        {
            "before": count_rows_up_to(-1),
            "reach_start": count_rows_up_to(-radius - 1),
            "reach_end": count_rows_up_to(radius),
        }
    )


def _build_spanning_forest(tile_pair: pa.Table, radius: int) -> pa.Table:
    """Compare two tiles, or one with itself, and assign connected fingerprints the same token."""
    fingerprints = tile_pair["fingerprint"].to_numpy().view(np.uint64)
    order = np.lexsort((fingerprints, np.bitwise_count(fingerprints)))
    fingerprints = fingerprints[order]
    tiles = tile_pair["tile"].to_numpy()[order]
    popcounts = np.bitwise_count(fingerprints).astype(np.int64)
    left, right = (
        np.flatnonzero(tiles == tile_pair[side][0].as_py()) for side in ("low", "high")
    )
    right_popcounts = popcounts[right]
    roots = np.arange(len(fingerprints))
    for start in range(0, len(left), _SUBTILE_ROWS):
        rows = left[start : start + _SUBTILE_ROWS]
        bounds = np.searchsorted(
            right_popcounts,
            [popcounts[rows[0]] - radius, popcounts[rows[-1]] + radius + 1],
        )
        candidates = right[slice(*bounds)]
        is_match = (
            np.bitwise_count(fingerprints[rows, None] ^ fingerprints[candidates])
            <= radius
        )
        row_idx, candidate_idx = np.divmod(
            np.flatnonzero(is_match), max(len(candidates), 1)
        )
        roots = _union_sets(roots, rows[row_idx], candidates[candidate_idx])
    is_connected = np.bincount(roots)[roots] > 1
    signed = fingerprints.view(np.int64)
    return pa.table(
        {"node": signed[is_connected], "token": signed[roots[is_connected]]}
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of `left` and `right` pairwise (union-find) and return each element's root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
