"""Helpers for building small test corpora. All text is synthetic."""

import random
import string

from acerto.operators.frames import create_literal_df

DOCS_SCHEMA = "doc_id long, text string"


def table(spark, rows, schema=DOCS_SCHEMA):
    """Create a DataFrame from the given rows."""
    return create_literal_df(spark, rows, schema)


def make_docs(spark, texts):
    """Create a documents DataFrame from the given texts, with sequential IDs starting at 0."""
    return table(spark, list(enumerate(texts)))


def collect_in_id_order(df, column):
    """Collect one column's values, ordered by `doc_id`."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


def generate_text(seed, num_words, vocabulary=3000, lexicon_seed=0):
    """Generate random text with a Zipf-like word frequency distribution."""
    rng = random.Random(lexicon_seed)
    lexicon = [
        "".join(rng.choices(string.ascii_lowercase + "éñ", k=rng.randint(2, 9)))
        for _ in range(vocabulary)
    ]
    weights = [1 / (rank + 3) for rank in range(vocabulary)]
    return " ".join(random.Random(seed).choices(lexicon, weights, k=num_words))


def make_edge_case_rows():
    """Return null and duplicate IDs, duplicate rows, and null, empty, blank and very long texts."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n "),
        (903, "x"),
        (None, None),
        (None, generate_text(904, 60)),
        (905, generate_text(905, 60)),
        (905, generate_text(905, 60)),
        (906, generate_text(906, 60)),
        (906, generate_text(907, 60)),
        (908, "İSTANBUL ÉCOLE 😀 漢字\x00\x1c end "),
        (909, generate_text(909, 40_000)),
        (910, "y" * 100_000),
    ]


def to_contiguous_ranges(positions):
    """Collapse a set of integers into contiguous half-open (start, end) ranges."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    ends = sorted(pos + 1 for pos in positions if pos + 1 not in positions)
    return tuple(zip(starts, ends))
