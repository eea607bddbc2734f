"""Normalization and fuzzy matching for manually entered names."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

_END_OF_CYRILLIC = 0x530


def _fold_letter(letter: str) -> str:
    return unicodedata.normalize("NFD", letter)[0].lower()


# Maps Latin, Greek and Cyrillic letters to their unaccented lowercase form, where it differs.
_FOLDED_LETTERS = {
    letter: _fold_letter(letter)
    for letter in map(chr, range(_END_OF_CYRILLIC))
    if letter.isalpha() and _fold_letter(letter) != letter
}


def fold_case_and_accents(text: Column) -> Column:
    """Lowercase a string and strip its accents."""
    return F.translate(
        text, "".join(_FOLDED_LETTERS), "".join(_FOLDED_LETTERS.values())
    )


def normalize_spelling(text: Column) -> Column:
    """Remove non-alphanumeric characters, then lowercase and strip accents."""
    return fold_case_and_accents(F.regexp_replace(text, r"[^\p{L}\p{N}]+", ""))


def typo_signatures(text: Column, min_length: int = 0) -> Column:
    """Hash a string and each single-character deletion that is at least ``min_length`` long.

    Two strings share a signature if one character was inserted, deleted, substituted or moved,
    which covers adjacent transpositions. Fuzzy matches can therefore be found by grouping on the
    signature, without pairwise comparisons.
    """

    def hash_deletion(position: Column) -> Column:
        return F.xxhash64(F.overlay(text, F.lit(""), position, 1))

    past_end = F.length(text) + 1
    start = F.when(F.length(text) > min_length, 1).otherwise(past_end)
    return F.array_distinct(F.transform(F.sequence(start, past_end), hash_deletion))
