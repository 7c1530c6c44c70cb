"""Text comparison under the warehouse's rules: case, accents and trailing spaces are ignored.

Strings are normalized to a match key instead of being compared under a collation. The key hashes
and sorts as bytes, so grouping on it uses hash aggregation rather than the much slower sort-based
aggregation that a collated key requires.

The key ignores case and accents only. Spark's ``UNICODE_CI_AI_RTRIM`` ignores more: strokes (``ø``,
``ł``, ``đ``), ligatures (``æ``), variant and compatibility forms such as widths, the script of a digit,
the style of a quotation mark, the two kana scripts, control characters, the marks of other scripts,
and whether Hangul is composed.

Unlike the collation, the key equates the dotless ``ı`` with ``i``, ``й`` with ``и``, an Arabic letter bearing
a hamza or madda with its base letter, and the Greek iota subscript with an iota. It also drops combining letters.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marks treated as accents: combining diacritics, Hebrew and Arabic points and kana voicing marks.
# Vowel signs of Indic and South-East Asian scripts distinguish words, so they are preserved.
# Letters with a stroke, such as those in Danish or Polish, are treated as distinct letters.
_ACCENTS = (
    r"[\u0300-\u036F\u05B0-\u05BD\u064B-\u065F\u1AB0-\u1AFF\u1DC0-\u1DFF\u3099-\u309A]"
)
_LAST_ACCENTED_LETTER = 0x30FF


def _build_unaccent_map() -> dict[str, str]:
    """Map each precomposed accented letter, uppercase or caseless, to its base letter."""
    mapping = {}
    for letter in map(chr, range(0x80, _LAST_ACCENTED_LETTER + 1)):
        if (
            unicodedata.decomposition(letter)
            and letter.isalpha()
            and letter == letter.upper()
        ):
            base_letter = re.sub(_ACCENTS, "", unicodedata.normalize("NFD", letter))
            if len(base_letter) == 1 and base_letter != letter:
                mapping[letter] = base_letter
    return mapping


_UNACCENT_MAP = _build_unaccent_map()


def normalize_text(text: Column | str) -> Column:
    """Uppercase ``text`` and strip its accents, with a fast path for ASCII."""
    uppercased = F.upper(text)
    unaccented = F.translate(
        uppercased, "".join(_UNACCENT_MAP), "".join(_UNACCENT_MAP.values())
    )
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, uppercased).otherwise(
        F.regexp_replace(unaccented, _ACCENTS, "")
    )


def normalize_literal(text: str) -> str:
    """Normalize a Python string, such as a search term, the same way as `normalize_text`."""
    return re.sub(_ACCENTS, "", text.upper().translate(str.maketrans(_UNACCENT_MAP)))


def match_key(text: Column | str) -> Column:
    """Return a normalized comparison key. Leading spaces are significant, and nulls are preserved."""
    return F.rtrim(normalize_text(text))


def strip_query_and_fragment(url: Column | str) -> Column:
    """Remove the query string and fragment from a URL."""
    return F.substring_index(F.substring_index(url, "?", 1), "#", 1)
