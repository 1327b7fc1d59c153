"""Detect license notices by sentence matching.

Follows German et al., "A Sentence-Matching Method for Automatic License Identification of Source
Code Files" (2010). License-related sentences are normalized and mapped to known sentence
identifiers, then ordered rules map identifier sequences to licenses. Matching is insensitive to
comment markers, case and line breaks, but a missing clause changes the result. Uses only built-in
functions and requires no shuffle.
"""

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acerto.llm.documents import alias_extra_columns, restore_columns, text_or_empty
from acerto.llm.execution import with_columns_computed_once
from acerto.llm.license_catalog import CATEGORIES, CUES, RULES, SENTENCE_PATTERNS

# A period that does not end an abbreviation, or a blank line.
_SENTENCE_END = r"\.(?<!\bv\.|\bver\.|\binc\.|\bltd\.|\be\.g\.)\s|\n[^\w\n]*\n"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Detect the licenses declared anywhere in each row's text.

    Text without a notice, including null or empty text, gets no licenses and the category `none`.
    Unrecognized license grants are reported as `Unknown`. Duplicate rows are preserved.

    Returns:
        The documents with `license_sentences` (sentence identifiers in order of appearance),
        `licenses` (sorted names) and `license_category` (the most restrictive category found).
    """
    df = with_columns_computed_once(
        alias_extra_columns(docs), lower=F.lower(text_or_empty())
    )
    sentences = F.when(
        _has_license_keyword(F.col("lower")), F.split("lower", _SENTENCE_END)
    )
    sentence_ids = F.transform(
        F.filter(sentences, _has_license_keyword), _extract_identifiers
    )
    df = with_columns_computed_once(
        df, identifiers=F.coalesce(F.flatten(sentence_ids), F.array())
    )
    sequence = F.concat(F.lit("<"), F.array_join("identifiers", "><"), F.lit(">"))
    matched_rules = F.when(F.size("identifiers") > 0, _match_rules(sequence)).otherwise(
        F.array()
    )
    max_category_index = F.coalesce(F.array_max("matched.category"), F.lit(0))
    return restore_columns(
        with_columns_computed_once(df, matched=matched_rules),
        docs,
        license_sentences=F.col("identifiers"),
        licenses=F.sort_array(F.array_compact("matched.license")),
        license_category=F.lit(list(CATEGORIES))[max_category_index],
    )


def keep_licensed(
    docs: DataFrame,
    categories: Collection[str] = ("none", "public_domain", "permissive"),
) -> DataFrame:
    """Filter `docs` to rows whose most restrictive license category is in `categories`."""
    if unknown_categories := set(categories) - set(CATEGORIES):
        raise ValueError(
            f"no such licence category: {', '.join(sorted(unknown_categories))}"
        )
    scanned_df = scan_licenses(alias_extra_columns(docs))
    return restore_columns(
        scanned_df.filter(F.col("license_category").isin(list(categories))), docs
    )


def _has_license_keyword(text: Column) -> Column:
    """Check lowercased text for a `CUES` keyword, allowing any separator between its words."""
    word_matches = [text.contains(keyword) for keyword in CUES if " " not in keyword]
    phrase_matches = [
        text.rlike(keyword.replace(" ", "[^a-z0-9]++"))
        for keyword in CUES
        if " " in keyword
    ]
    return reduce(or_, [*word_matches, *phrase_matches])


def _extract_identifiers(sentence: Column) -> Column:
    """Return the identifiers of matching patterns. Several may match: notices often omit periods."""
    sentence = F.regexp_replace(sentence, r"(?<!\d)\.|\.(?!\d)", " ")
    sentence = F.regexp_replace(sentence, r"[^a-z0-9.]+", " ")
    sentence = F.replace(sentence, F.lit("licenc"), F.lit("licens"))
    for identifier, pattern in SENTENCE_PATTERNS:
        sentence = F.regexp_replace(sentence, pattern, f"<{identifier}>")
    return F.regexp_extract_all(sentence, F.lit("<([^>]+)>"))


def _match_rules(sequence: Column) -> Column:
    """Apply the rules in order and return those that match. Each match consumes its identifiers."""
    rules = F.array(
        *[
            F.struct(
                F.lit(rule.sequence).alias("sequence"),
                F.lit(rule.license).cast("string").alias("license"),
                F.lit(CATEGORIES.index(rule.category)).alias("category"),
            )
            for rule in RULES
        ]
    )
    # Prefilter with literal patterns, because a pattern read from a column is compiled on each use.
    match_flags = F.array(*[sequence.rlike(rule.sequence) for rule in RULES])
    candidates = F.array_compact(
        F.zip_with(match_flags, rules, lambda is_match, rule: F.when(is_match, rule))
    )

    def make_state(remaining: Column, matched_rules: Column) -> Column:
        return F.struct(remaining.alias("left"), matched_rules.alias("matched"))

    def apply_rule(state: Column, rule: Column) -> Column:
        remaining = F.regexp_replace(state["left"], rule["sequence"], F.lit("-"))
        next_state = make_state(remaining, F.array_append(state["matched"], rule))
        return F.when(remaining == state["left"], state).otherwise(next_state)

    return F.aggregate(
        candidates, make_state(sequence, F.slice(rules, 1, 0)), apply_rule
    )["matched"]
