"""Normalization of player names and column headers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    create_map,
    left,
    length,
    lit,
    lower,
    octet_length,
    reflect,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    transform,
    try_element_at,
    upper,
    when,
)

from courtline.functions import ColumnOrName, as_column

TRIM_CHARS = " \t\r\n"

# Generational suffixes that are displayed in uppercase.
NUMERAL_SUFFIXES = ("ii", "iii", "iv")

# Map feed headers to column names: character replacements apply first, then exact-match renames.
HEADER_REPLACEMENTS = {"%": "_pct", "3": "three_"}
HEADER_RENAMES = {
    "to": "turnovers",
    "team_abbreviation": "team",
    "player_name": "player",
}


def strip_accents(text: ColumnOrName) -> Column:
    """Apply Unicode NFKD and remove combining marks. Stroked letters such as U+0141 are preserved.

    Spark has no built-in for this but bundles ICU, which is called for non-ASCII text only.
    Catalyst cannot push filters down past the ``reflect`` call, so filter the rows first.
    """
    normalizer = lit("com.ibm.icu.text.Normalizer")
    decomposed = reflect(normalizer, lit("decompose"), text, lit(True))
    has_non_ascii = octet_length(text) > length(text)
    return when(has_non_ascii, regexp_replace(decomposed, r"\p{M}", "")).otherwise(
        as_column(text)
    )


def plain_name(name: ColumnOrName) -> Column:
    """Remove accents and periods but preserve case and spaces, matching the feature tables."""
    return replace(strip_accents(name), lit("."))


def normalize_name(name: ColumnOrName) -> Column:
    """Normalize a name for matching: strip accents, lowercase, trim and remove periods."""
    trimmed = btrim(lower(strip_accents(name)), lit(TRIM_CHARS))
    return replace(trimmed, lit("."))


def display_name(key: ColumnOrName) -> Column:
    """A name key made fit to show: ``sam lee-ford iii`` gives ``Sam Lee-ford III``."""

    def capitalize(word: Column) -> Column:
        capitalized = concat(upper(left(word, lit(1))), substr(word, lit(2)))
        return when(word.isin(*NUMERAL_SUFFIXES), upper(word)).otherwise(capitalized)

    words = regexp_extract_all(key, lit(r"(?U)\S+"), 0)
    return array_join(transform(words, capitalize), " ")


def normalize_header(header: ColumnOrName) -> Column:
    """Convert a feed header to a column name, e.g. ``FG3_PCT`` to ``fgthree__pct``."""
    name = lower(header)
    for character, replacement in HEADER_REPLACEMENTS.items():
        name = replace(name, lit(character), lit(replacement))
    renames = create_map(
        *(lit(text) for pair in HEADER_RENAMES.items() for text in pair)
    )
    return coalesce(try_element_at(renames, name), name)
