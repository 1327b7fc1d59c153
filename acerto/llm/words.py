"""Column expressions for tokenising text and hashing words."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches one or more characters other than ASCII whitespace.
WHITESPACE_DELIMITED_WORD = r"[^\x20\x09-\x0D]+"


def extract_words(text: Column, pattern: str = WHITESPACE_DELIMITED_WORD) -> Column:
    """Return all matches of `pattern` in the text, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def index_range(count: Column) -> Column:
    """Return the indices 0 to `count` - 1, or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def hash_words(words: Column) -> Column:
    """Return a 64-bit hash of each word."""
    return F.transform(words, lambda word: F.xxhash64(word))


def doubled(hashes: Column, ngram_size: int) -> Column:
    """Combine the hashes of all n-grams of `ngram_size` words into the hashes of all 2n-grams."""
    count = F.greatest(F.size(hashes) - ngram_size, F.lit(0))
    return F.zip_with(
        F.slice(hashes, 1, count),
        F.slice(hashes, ngram_size + 1, count),
        lambda left_hash, right_hash: F.xxhash64(left_hash, right_hash),
    )
