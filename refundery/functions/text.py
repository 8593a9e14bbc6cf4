"""Text clean-up, column naming and name matching."""

import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property, which excludes the byte order mark.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# A word starts at an uppercase letter that follows a lowercase letter or digit, or precedes a lowercase letter.
_WORD_START = r"(?s)(?<=[a-z0-9])(?=[A-Z])|(?<=.)(?=[A-Z][a-z])"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def has_content(text: Column | str) -> Column:
    """Check whether `text` contains any character other than Unicode whitespace."""
    return F.rlike(text, F.lit(r"\P{IsWhite_Space}"))


def is_blank(text: Column | str) -> Column:
    """Check whether `text` is empty or contains only spaces (U+0020)."""
    return F.trim(text) == ""


def truncate_text(text: Column, width: int) -> Column:
    """Truncate `text` to `width` code points for display, ending in '...' if truncated."""
    if width < 4:
        raise ValueError(
            f"width must leave room for a character and '...', got {width}"
        )
    truncated = F.concat(F.substring(text, 1, width - 3), F.lit("..."))
    return F.when(F.length(text) > width, truncated).otherwise(text)


def snake_case(name: str) -> str:
    """Convert a camelCase name to snake_case: `possuiPDFAnexo` becomes `possui_pdf_anexo`."""
    return re.sub(_WORD_START, "_", name).lower()


def snake_case_value(text: Column | str) -> Column:
    """Convert column values to snake_case, using the same rules as `snake_case`."""
    return F.lower(F.regexp_replace(text, _WORD_START, "_"))


def fold_name(name: Column | str) -> Column:
    """Normalise a company name to unaccented uppercase letters and digits, with one space between words."""
    unaccented = F.regexp_replace(
        F.translate(name, *_build_accent_table()), r"\p{M}+", ""
    )
    return F.trim(F.regexp_replace(F.upper(unaccented), "[^A-Z0-9]+", " "))


def trigrams(text: Column) -> Column:
    """Return the distinct character trigrams of `text`."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))"), 1))


@cache
def _build_accent_table() -> tuple[str, str]:
    """Build the `translate` arguments that map accented Latin letters to their base letters.

    Spark has no Unicode normalisation, so the subset that `fold_name` needs is derived here.
    """
    base_chars = {
        chr(code): unicodedata.normalize("NFD", chr(code))[0]
        for code in range(0x80, 0xD800)
    }
    table = {
        letter: base
        for letter, base in base_chars.items()
        if base != letter and base.isalpha() and base.upper().isascii()
    }
    return "".join(table), "".join(table.values())
