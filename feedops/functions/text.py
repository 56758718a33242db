"""Character n-grams for comparing text that has no spaces between words."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract_all, substr, translate

from feedops.functions.columns import ColumnOrName


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase the letters A to Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def character_ngrams(text: ColumnOrName, size: int = 2) -> Column:
    """Return all n-grams of `size` code points from the ASCII-lowercased text.

    Duplicates are kept and order is unspecified. The text is split into chunks once per starting
    offset, which takes linear time, whereas indexing into UTF-8 would take quadratic time.
    """
    lowercased = ascii_lower(text)
    ngram_pattern = lit(f"(?s).{{{size}}}")
    suffixes = [substr(lowercased, lit(start)) for start in range(1, size + 1)]
    return concat(
        *[regexp_extract_all(suffix, ngram_pattern, 0) for suffix in suffixes]
    )
