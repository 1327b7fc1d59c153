"""Find strings that are one edit apart without a cross join.

A string's *deletion variants* are the string itself and each result of deleting one character. One
side generates its own variants, the other generates those of any string one edit away, and an
equi-join matches only those pairs. Distinct strings share a variant only if they differ in that one
character, so no join key is skewed, regardless of the row count.

The join uses digests, so the variants are not materialized for it. A digest is the XOR of the
hashes of each character and its position, so running XORs give all of a string's digests in time
linear in its length. Only pairs with matching digests are compared as strings.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acerto.operators.joins import filter_by_keys

REPLACE = "replace"
LENGTH = "length"
SWAP = "swap"

_NO_DELETION = 0

# Longer strings are keyed by their SHA-256, which is too long to collide with an unhashed key.
_MAX_NAME_LENGTH = 32


def find_single_edit_pairs(
    left: DataFrame,
    right: DataFrame,
    left_col: str,
    right_col: str,
    group_cols: Sequence[str],
) -> DataFrame:
    """Return every pair of rows that match on `group_cols` and whose strings differ by one `edit`.

    The edit is `replace` (substitution), `length` (insertion or deletion) or `swap` (adjacent
    transposition), and `place` is the 1-based position of the first difference. Each pair appears
    once.

    The inputs must share no columns except `group_cols`, and should be stored or checkpointed, as
    they are read several times. Pass the larger as `left`: it expands to one row per character,
    while `right` expands to four.
    """
    left_text = F.col(left_col)
    right_text = F.col(right_col)
    left_variants = _generate_deletion_variants(
        _explode_characters(
            _filter_candidates_by_length(
                left, left_text, right, right_text, group_cols
            ),
            group_cols,
        )
    )
    right_variants = _generate_adjacent_deletion_variants(
        _explode_characters(
            _filter_candidates_by_length(
                right, right_text, left, left_text, group_cols
            ),
            group_cols,
        )
    )
    join_keys = ["_digest", *group_cols, "_cut"]
    # Without the hint, Spark would use a side's pre-explode size estimate and might broadcast it.
    candidates = left_variants.select(
        *join_keys, F.col("_name").alias("_ours"), "_ends_run"
    ).join(
        right_variants.select(
            *join_keys, F.col("_name").alias("_theirs"), "edit", "place"
        ).hint("merge"),
        join_keys,
    )
    # Deleting any character in a run of identical ones gives the same string; keep only the last.
    is_duplicate = (
        (F.col("edit") == LENGTH)
        & (F.col("_cut") != _NO_DELETION)
        & ~F.col("_ends_run")
    )
    return (
        candidates.filter((F.col("_ours") != F.col("_theirs")) & ~is_duplicate)
        .join(left.withColumn("_ours", _name(left_text)), [*group_cols, "_ours"])
        .join(right.withColumn("_theirs", _name(right_text)), [*group_cols, "_theirs"])
        .filter(_is_edit(left_text, right_text))
        .drop("_digest", "_cut", "_ends_run", "_ours", "_theirs")
    )


def _filter_candidates_by_length(
    df: DataFrame,
    text: Column,
    other_df: DataFrame,
    other_text: Column,
    group_cols: Sequence[str],
) -> DataFrame:
    """Keep each `_text` whose length is within one of a string in the same group of `other_df`."""
    lengths = F.explode(F.sequence(F.length(other_text) - 1, F.length(other_text) + 1))
    texts = df.select(*group_cols, text.alias("_text"), F.length(text).alias("_length"))
    return filter_by_keys(
        texts, other_df.select(*group_cols, lengths.alias("_length")).distinct()
    )


def _explode_characters(texts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Explode each distinct string into one row per character plus an end marker, with digests."""
    pos = F.col("place")
    char = F.col("_character")
    next_char = F.col("_next")
    window = Window.partitionBy(*group_cols, "_name").orderBy(pos)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    char_hash = _hash(char, pos)
    shifted_hash = _hash(char, pos - 1)
    char_array = F.regexp_extract_all("_text", F.lit("(?s).|$"), 0)
    exploded = (
        texts.withColumn("_name", _name(F.col("_text")))
        .dropDuplicates([*group_cols, "_name"])
        .select(
            *group_cols,
            "_name",
            F.posexplode(char_array).alias("_before", "_character")
        )
        .withColumn("place", F.col("_before") + 1)
        .withColumns({"_here": char_hash, "_moved_up": shifted_hash})
    )
    prefix_hash = _xor(F.bit_xor("_here").over(running_window), F.col("_here"))
    suffix_hash = _xor(
        F.bit_xor("_moved_up").over(full_window),
        F.bit_xor("_moved_up").over(running_window),
    )
    swap_hashes = [_hash(c, p) for c in (char, next_char) for p in (pos, pos + 1)]
    return exploded.withColumns(
        {
            "_next": F.lead(char, default="").over(window),
            "_whole": F.bit_xor("_here").over(full_window),
            "_without": _xor(prefix_hash, suffix_hash),
        }
    ).withColumns(
        {
            "_swapped": _xor(F.col("_whole"), *swap_hashes),
            "_ends_run": char != next_char,
        }
    )


def _generate_deletion_variants(characters: DataFrame) -> DataFrame:
    """Add each variant's deletion position and digest; the end marker row is the full string."""
    deletion_pos = F.when(F.col("_character") == "", _NO_DELETION).otherwise(
        F.col("place")
    )
    return characters.withColumns({"_cut": deletion_pos, "_digest": F.col("_without")})


def _generate_adjacent_deletion_variants(characters: DataFrame) -> DataFrame:
    pos = F.col("place")
    no_deletion = F.lit(_NO_DELETION)
    ends_run = F.col("_ends_run")
    edit_specs = [
        (REPLACE, pos, F.when(F.col("_character") != "", F.col("_without"))),
        (LENGTH, pos, F.col("_whole")),
        (LENGTH, no_deletion, F.when(ends_run, F.col("_without"))),
        (
            SWAP,
            no_deletion,
            F.when(ends_run & (F.col("_next") != ""), F.col("_swapped")),
        ),
    ]
    variants = [
        F.struct(
            F.lit(edit).alias("edit"),
            deletion_pos.alias("_cut"),
            digest.alias("_digest"),
        )
        for edit, deletion_pos, digest in edit_specs
    ]
    return characters.select("*", F.inline(F.array(*variants))).dropna(subset="_digest")


def _is_edit(left_text: Column, right_text: Column) -> Column:
    pos = F.col("place")
    edit = F.col("edit")
    has_deletion = F.col("_cut") != _NO_DELETION
    swapped = F.overlay(right_text, F.reverse(F.substring(right_text, pos, 2)), pos)
    right_variant = F.when(edit == SWAP, swapped).when(
        (edit == LENGTH) & has_deletion, right_text
    )
    return F.when(has_deletion, _without(left_text)).otherwise(
        left_text
    ) == right_variant.otherwise(_without(right_text))


def _without(text: Column) -> Column:
    return F.overlay(text, F.lit(""), F.col("place"), 1)


def _name(text: Column) -> Column:
    return F.when(F.length(text) > _MAX_NAME_LENGTH, F.sha2(text, 256)).otherwise(text)


def _hash(char: Column, pos: Column) -> Column:
    return F.when(char != "", F.xxhash64(char, pos)).otherwise(0)


def _xor(*values: Column) -> Column:
    return reduce(lambda acc, value: acc.bitwiseXOR(value), values)
