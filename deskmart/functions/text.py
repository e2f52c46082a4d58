"""Cleaning and comparison of free text: emails, names and labels."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskmart.functions import ColumnOrName, column

# Honorifics that prefix requester names but are omitted from investor profiles.
TITLES = ("Mr", "Mrs", "Ms", "Dr", "Miss", "Prof", "Sir", "Lady")

# Hangul syllable code points are ordered by leading consonant, vowel and optional trailing consonant.
_FIRST_SYLLABLE = "\uac00"
_LAST_SYLLABLE = "\ud7a3"
_HANGUL_LEADING_CONSONANTS = "".join(map(chr, range(0x1100, 0x1113)))
_HANGUL_VOWELS = "".join(map(chr, range(0x1161, 0x1176)))
_HANGUL_TRAILING_CONSONANTS = "".join(map(chr, range(0x11A8, 0x11C3)))


def folded(text: ColumnOrName) -> Column:
    """Trim and lowercase text for comparison."""
    return F.lower(F.trim(text))


def blank_to_null(text: ColumnOrName) -> Column:
    """Trim text, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def without_title(name: ColumnOrName) -> Column:
    """Trim a name and strip one leading honorific."""
    return F.regexp_replace(F.trim(name), rf"(?i)^(?:{'|'.join(TITLES)})\.?\s+", "")


def email_domain(email: ColumnOrName) -> Column:
    """Return the text after the last @, or null if there is no @."""
    return F.when(column(email).contains("@"), F.substring_index(email, "@", -1))


def without_accents(text: ColumnOrName) -> Column:
    """Apply canonical decomposition (NFD) and strip combining marks.

    Spark has no built-in Unicode normalisation. Ignoring marks, every character except a Hangul syllable decomposes
    to at most one base character, so `translate` can do the mapping. ASCII text skips this processing.
    """
    text = column(text)
    hangul_decomposed = F.array_join(
        F.transform(F.split(text, ""), _decompose_hangul), ""
    )
    expanded = F.when(
        text.rlike(f"[{_FIRST_SYLLABLE}-{_LAST_SYLLABLE}]"), hangul_decomposed
    ).otherwise(text)
    unaccented = F.regexp_replace(
        F.translate(expanded, *_build_base_character_mapping()), r"\p{M}", ""
    )
    return F.when(F.octet_length(text) > F.length(text), unaccented).otherwise(text)


@cache
def _build_base_character_mapping() -> tuple[str, str]:
    """Return the canonically decomposable characters, excluding Hangul syllables, and their base characters."""
    decomposable = filter(
        unicodedata.decomposition, map(chr, range(sys.maxunicode + 1))
    )
    base_by_char = {
        char: nfd[0]
        for char in decomposable
        if (nfd := unicodedata.normalize("NFD", char)) != char
    }
    return "".join(base_by_char), "".join(base_by_char.values())


def _decompose_hangul(char: Column) -> Column:
    """Decompose a Hangul syllable into jamo, leaving any other character unchanged."""
    syllable_index = F.ascii(char) - ord(_FIRST_SYLLABLE)
    trailing_count = len(_HANGUL_TRAILING_CONSONANTS) + 1
    lead_vowel_index = F.floor(syllable_index / trailing_count)
    trailing_index = syllable_index % trailing_count
    jamo = F.concat(
        F.substring(
            F.lit(_HANGUL_LEADING_CONSONANTS),
            F.floor(lead_vowel_index / len(_HANGUL_VOWELS)) + 1,
            1,
        ),
        F.substring(
            F.lit(_HANGUL_VOWELS), lead_vowel_index % len(_HANGUL_VOWELS) + 1, 1
        ),
        F.when(
            trailing_index > 0,
            F.substring(F.lit(_HANGUL_TRAILING_CONSONANTS), trailing_index, 1),
        ).otherwise(""),
    )
    return F.when(char.between(_FIRST_SYLLABLE, _LAST_SYLLABLE), jamo).otherwise(char)


def plain_name(name: ColumnOrName) -> Column:
    """Normalise a name for fuzzy matching: lowercase it, strip accents and separate words with single spaces."""
    return F.trim(F.regexp_replace(without_accents(F.lower(name)), r"[-\s]+", " "))
