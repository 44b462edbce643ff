"""Parsing of the text cells found in the raw exports.

Every function returns a Column built from built-in expressions, so the
parsing runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# The characters a plain decimal number may hold.
NUMBER_CHARACTERS = "0123456789.+-eE"

# The characters Java regular expressions call white space (\s).
WHITESPACE = " \t\n\x0b\f\r"


def parse_number(text: Column) -> Column:
    """Text to a finite double, or NULL when the text is not a plain number.

    A text made only of digits, signs, points and exponent letters that
    casts to a double is exactly a text matching ``NUMBER_PATTERN``: the
    cast rejects every other arrangement of those characters, and the
    character check rejects what the cast alone would take (NaN, Infinity,
    type suffixes such as '1d', hexadecimal). The check is a character map
    rather than a regular expression because it runs on every cell.
    """
    cleaned = F.trim(text)
    value = cleaned.try_cast("double")
    plain = F.translate(cleaned, NUMBER_CHARACTERS, "") == F.lit("")
    # Only an overflow such as '1e999' is not finite once the characters are plain.
    return F.when(plain & (F.abs(value) < F.lit(float("inf"))), value)


def parse_count(cell: Column) -> Column:
    """A vehicle count cell: blanks trimmed, '57.0' is 57, any non-number is NULL.

    Negative numbers are kept; deciding what they mean is left to the caller.
    """
    return parse_number(cell)


def parse_accuracy(cell: Column) -> Column:
    """An accuracy cell such as '85%', '85 %' or '85.5%' to a percentage.

    Blanks and one trailing '%' are removed. Unreadable text and negative
    values (the export writes '-1%' for missing) become NULL; '0%' is 0.
    """
    compact = F.translate(cell, WHITESPACE, "")
    stripped = F.when(compact.endswith("%"), F.substr(compact, F.lit(1), F.length(compact) - 1)) \
        .otherwise(compact)
    value = parse_number(stripped)
    return F.when(value >= 0, value)


def parse_usual_count(cell: Column) -> Column:
    """The same as ``parse_count``, with a short way for whole numbers, which nearly all cells are."""
    return F.when(cell.rlike(r"^[0-9]{1,15}\z"), cell.try_cast("double")).otherwise(parse_count(cell))


def parse_usual_accuracy(cell: Column) -> Column:
    """The same as ``parse_accuracy``, with a short way for a whole number and one '%', which nearly all cells are."""
    return F.when(cell.rlike(r"^[0-9]{1,15}%\z"), F.rtrim(cell, F.lit("%")).try_cast("double")).otherwise(parse_accuracy(cell))


# The same parsing in steps, for cells in a list: there each step uses the
# result of the one before it, which one expression would compute many times.
NUMBER_STEPS = (
    lambda text: F.trim(text),
    lambda text: F.when(F.translate(text, NUMBER_CHARACTERS, "") == F.lit(""), text),
    lambda text: text.try_cast("double"),
    lambda value: F.when(F.abs(value) < F.lit(float("inf")), value),
)
ACCURACY_STEPS = (
    lambda cell: F.translate(cell, WHITESPACE, ""),
    lambda text: F.when(text.endswith("%"), F.substr(text, F.lit(1), F.length(text) - 1)).otherwise(text),
    *NUMBER_STEPS,
    lambda value: F.when(value >= 0, value),
)
# What is left of them where a whole list holds only number characters.
QUICK_NUMBER_STEPS = NUMBER_STEPS[2:]
QUICK_ACCURACY_STEPS = (
    lambda text: text.try_cast("double"),
    lambda value: F.when((value >= 0) & (value < F.lit(float("inf"))), value),
)


def slot_timestamp(day: Column, hour: Column) -> Column:
    """Midnight of ``day`` plus ``hour`` hours, on the local wall clock without zone.

    Every day has 24 slots, daylight-saving days included, and the result
    does not depend on the session time zone.
    """
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day),
                                hour, F.lit(0), F.lit(0))


def hour_column_map(columns: list[str], pattern: str) -> list[tuple[int, str]]:
    """(hour, column) pairs for columns whose name matches ``pattern``.

    The first group of the pattern holds the two hour digits. Exactly 24
    distinct hours 0 to 23 must be present; otherwise the export is rejected.
    """
    import re

    regex = re.compile(pattern)
    pairs = []
    for name in columns:
        match = regex.match(name)
        if match:
            pairs.append((int(match.group(1)), name))
    hours = sorted(h for h, _ in pairs)
    if hours != list(range(24)):
        raise ValueError(
            f"expected 24 hour columns matching {pattern!r}, found {len(pairs)}: "
            f"{[n for _, n in pairs]}")
    return sorted(pairs)
