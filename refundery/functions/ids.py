"""Parsing, normalisation and validation of claim numbers and company ids (CNPJ)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A company id has 8 digits for the group, 4 for the branch and 2 check digits.
ID_WIDTH = 14
GROUP_WIDTH = 8
PLACEHOLDER_ID = "0" * ID_WIDTH


def digits(text: Column | str) -> Column:
    """Strip all characters except ASCII digits. The result may be empty."""
    return F.regexp_replace(text, "[^0-9]+", "")


def has_digits(text: Column | str) -> Column:
    """Check for any ASCII digit. Cheaper as a filter than `digits`, since it stops at the first match."""
    return F.rlike(text, F.lit("[0-9]"))


def digits_or_null(text: Column | str) -> Column:
    """Return the ASCII digits in `text`, or null if there are none."""
    return F.when(has_digits(text), digits(text))


def normalize_id(text: Column | str, width: int = ID_WIDTH) -> Column:
    """Left-pad the digits with zeros to `width`, never truncating. Input without digits becomes all zeros."""
    id_digits = digits(text)
    return F.lpad(id_digits, F.greatest(F.length(id_digits), F.lit(width)), "0")


def tax_id_or_null(text: Column | str) -> Column:
    """Return the normalised id in `text`, or null if it has no digits."""
    return F.when(has_digits(text), normalize_id(text))


def group_root(tax_id: Column | str) -> Column:
    """Return the CNPJ root: the prefix of a normalised id shared by all branches of a company."""
    return F.substring(tax_id, 1, GROUP_WIDTH)


def plain_integer(text: Column | str) -> Column:
    """Parse optionally signed digits as a bigint, ignoring surrounding whitespace; return null for anything else."""
    value = F.col(text) if isinstance(text, str) else text
    return F.when(value.rlike(r"\A\s*[+-]?[0-9]+\s*\z"), value.try_cast("bigint"))


def id_verdict(tax_id: Column) -> Column:
    """Classify a normalised id as 'too_long', 'placeholder', 'bad_check_digits' or 'valid'."""
    number = tax_id.try_cast("bigint")
    has_valid_check_digits = _is_check_digit_valid(
        number, place=1
    ) & _is_check_digit_valid(number, place=0)
    return (
        F.when(F.length(tax_id) > ID_WIDTH, "too_long")
        .when(tax_id == F.repeat(tax_id.substr(1, 1), ID_WIDTH), "placeholder")
        .when(has_valid_check_digits, "valid")
        .otherwise("bad_check_digits")
    )


def _is_check_digit_valid(number: Column, place: int) -> Column:
    """Validate the mod-11 check digit at decimal `place`. Preceding digits' weights cycle 2 to 9 from the right."""

    def get_digit(pos: int) -> Column:
        return F.call_function("div", number, F.lit(10**pos)) % 10

    remainder = (
        sum(
            get_digit(pos) * (2 + offset % 8)
            for offset, pos in enumerate(range(place + 1, ID_WIDTH))
        )
        % 11
    )
    return get_digit(place) == F.when(remainder < 2, 0).otherwise(11 - remainder)
