"""Column expressions for corpus text: tokens, document names, number text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of ASCII letters and digits in the lower-cased
# line; every other character (punctuation, accents, other scripts, tabs)
# separates tokens.
WORD_PATTERN = "[a-z0-9]+"


def word_tokens(text: Column | str) -> Column:
    """Array of the line's tokens in order; null text gives null (no tokens)."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def base_name(path: Column | str) -> Column:
    """The file name after the last '/', unchanged."""
    return F.substring_index(path, "/", -1)


def is_hidden(name: Column | str) -> Column:
    """File names starting with '_' or '.' are hidden, as Hadoop input formats treat them."""
    name = F.col(name) if isinstance(name, str) else name
    return name.startswith("_") | name.startswith(".")


def ratio_two_decimals(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator/denominator written with two decimals, halves rounded up.

    Computed in integer arithmetic, so 9/8 gives '1.13' and 201/200 '1.01'
    exactly; printing the double would round some halves down.
    """
    n = (F.col(numerator) if isinstance(numerator, str) else numerator).cast("long")
    d = (F.col(denominator) if isinstance(denominator, str) else denominator).cast("long")
    scaled = n * 200 + d
    hundredths = ((scaled - scaled % (d * 2)) / (d * 2)).cast("long")
    whole = ((hundredths - hundredths % 100) / 100).cast("long")
    return F.concat(
        whole.cast("string"),
        F.lit("."),
        F.lpad((hundredths % 100).cast("string"), 2, "0"),
    )
