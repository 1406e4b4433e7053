"""Column expressions for normalizing and fuzzy matching player names."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that replace accented letters when the wrong encoding is used.
REPLACEMENT_CHARS = ["?", "\N{REPLACEMENT CHARACTER}"]

# Maps accented Latin letters to their ASCII base letter, where NFD decomposition yields one.
_ACCENT_FOLDING_MAP = {
    letter: base
    for letter in map(chr, range(0xC0, 0x250))
    if (base := unicodedata.normalize("NFD", letter)[0]).isascii()
}


def is_garbled(name: Column) -> Column:
    """Check whether the name contains a replacement character."""
    return F.greatest(*(name.contains(char) for char in REPLACEMENT_CHARS))


def has_non_ascii(name: Column) -> Column:
    """Check whether the name contains a non-ASCII character."""
    return F.octet_length(name) > F.length(name)


def skeleton(name: Column) -> Column:
    """Replace every non-ASCII character with ``?``, so a name and its garbled form share the same key."""
    return F.regexp_replace(name, r"[^\x00-\x7F]", "?")


def without_accents(name: Column) -> Column:
    """Replace accented Latin letters with their ASCII base letters."""
    folded = F.translate(
        name, "".join(_ACCENT_FOLDING_MAP), "".join(_ACCENT_FOLDING_MAP.values())
    )
    return F.when(has_non_ascii(name), folded).otherwise(name)


def _split_characters(name: Column) -> Column:
    return F.regexp_extract_all(name, F.lit("(?s)."), 0)


def replacement_char_mask(name: Column) -> Column:
    """Return a boolean array indicating which characters of the name are replacement characters."""
    return F.transform(
        _split_characters(name), lambda char: char.isin(REPLACEMENT_CHARS)
    )


def masked(name: Column, mask: Column) -> Column:
    """Replace characters with ``?`` wherever ``mask`` is true (see ``replacement_char_mask``)."""
    masked_chars = F.zip_with(
        _split_characters(name),
        mask,
        lambda char, is_masked: F.when(is_masked, "?").otherwise(char),
    )
    return F.array_join(masked_chars, "")


def pieces(name: Column) -> Column:
    """Split a name on spaces and dots into non-empty tokens."""
    return F.regexp_extract_all(name, F.lit("[^ .]+"), 0)


def surname(name: Column) -> Column:
    """Return the last token of a name, or null if it has no tokens."""
    return F.try_element_at(pieces(name), F.lit(-1))


def hash_halves(name: Column) -> list[Column]:
    """Build blocking keys by hashing both halves of a name, sized for its own length and for its length minus one.

    A single edit leaves one half unchanged, so names at edit distance 1 share at least one of the four hashes.
    """
    return [
        F.xxhash64(length, F.lit(side), take_half(name, F.shiftright(length + side, 1)))
        for length in (F.length(name), F.length(name) - 1)
        for side, take_half in enumerate((F.left, F.right))
    ]


def edit_positions(name: Column) -> Column:
    """List the positions where a single edit can occur: even values are insertion points, odd values are characters."""
    return F.sequence(F.lit(0), 2 * F.length(name))


def split_at_edit_position(name: Column, position: Column) -> tuple[Column, Column]:
    """Return the prefix and suffix around one of the name's ``edit_positions``.

    Two distinct names share such a pair if and only if they differ by one insertion, deletion or substitution.
    """
    return F.left(name, F.shiftright(position, 1)), F.substr(
        name, F.shiftright(position + 1, 1) + 1
    )
