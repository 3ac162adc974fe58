"""Column rules of the catalog: identifiers, comma lists, numbers and dates.

Catalog deliveries are text.  These expressions decide how that text is read,
and they are all built from Spark's own functions so they run inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: ColumnLike) -> Column:
    """Text that is empty after removing U+0020 spaces at both ends.

    ``trim`` strips only the ASCII space, so tabs and other white space count
    as content.  NULL stays NULL (neither blank nor filled).
    """
    return F.length(F.trim(_col(c))) == 0


def is_valid_id(c: ColumnLike) -> Column:
    """A usable identifier: not NULL and not blank.  NULL input gives false."""
    c = _col(c)
    return c.isNotNull() & (F.length(F.trim(c)) > 0)


def tokens(c: ColumnLike, sep: str = ",") -> Column:
    """Split a comma list, strip U+0020 spaces from each piece, drop empty pieces.

    Order and repeats are kept; NULL text gives NULL.
    """
    return F.filter(F.transform(F.split(_col(c), sep), lambda t: F.trim(t)), lambda t: t != "")


def token_list(c: ColumnLike, sep: str = ",") -> Column:
    """``tokens`` with NULL text read as an empty list."""
    return F.coalesce(tokens(c, sep), F.array().cast("array<string>"))


def name_list(c: ColumnLike) -> Column:
    """Distinct tokens of a comma list, for people and genre sets; empty when NULL."""
    return F.array_distinct(token_list(c))


def first_int(c: ColumnLike) -> Column:
    """The first run of ASCII digits anywhere in the text, as an int.

    Units, signs and decimals are ignored ('1h 30min' gives 1, '-5' gives 5,
    '007' gives 7).  NULL when there is no digit or the number exceeds 32 bits.
    """
    return F.regexp_extract(_col(c), "[0-9]+", 0).try_cast("int")


def strict_int(c: ColumnLike) -> Column:
    """The text as an int only when it consists solely of ASCII digits.

    ' 2019', '+2020', '2019.0' and '20 21' give NULL, and so do numbers that do
    not fit 32 bits.  ``\\z`` anchors at the very end, so a trailing line break
    does not pass.
    """
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("int"))


def half_even_int(c: ColumnLike, default: int | None = 0) -> Column:
    """Round a double to an int, ties to even (98.5 gives 98); NULL gives ``default``."""
    rounded = F.bround(_col(c), 0).cast("int")
    return rounded if default is None else F.coalesce(rounded, F.lit(default))


def two_decimals(c: ColumnLike) -> Column:
    """A double as text with exactly two decimals and no grouping separators.

    ``format_number`` rounds the exact binary value half to even (1.125 gives
    1.12, 2.675 gives 2.67); only its thousands separators are removed.
    """
    return F.regexp_replace(F.format_number(_col(c), 2), ",", "")


def decade(year: ColumnLike) -> Column:
    """A non-negative year minus its remainder mod 10; NULL stays NULL."""
    y = _col(year)
    return y - y % 10


# English month names as they appear in date_added, in calendar order.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]

_ADDED_FORM = r"^(" + "|".join(MONTH_NAMES) + r") [1-9][0-9]?, [0-9]{4}\z"


def added_date(c: ColumnLike) -> Column:
    """Parse date_added of the form 'July 8, 2019' (U+0020 padding ignored).

    The day has no leading zero and the year four digits; anything else, and
    dates that do not exist, give NULL.
    """
    text = F.trim(_col(c))
    return F.when(text.rlike(_ADDED_FORM), F.try_to_date(text, "MMMM d, yyyy"))


def combinations(values: ColumnLike, k: int) -> Column:
    """All ``k``-element combinations (k = 1, 2 or 3) of an array, as arrays in array order.

    Combinations are made from positions, so a sorted, duplicate-free input
    yields each set once, sorted.
    """
    arr = _col(values)
    n = F.size(arr)

    def after(i: Column) -> Column:
        return F.slice(arr, i + 2, F.greatest(n - i - 1, F.lit(0)))

    if k == 1:
        return F.transform(arr, lambda a: F.array(a))
    if k == 2:
        return F.flatten(F.transform(arr, lambda a, i: F.transform(after(i), lambda b: F.array(a, b))))
    if k == 3:
        return F.flatten(F.flatten(F.transform(arr, lambda a, i: F.transform(
            after(i), lambda b, j: F.transform(
                F.slice(arr, i + j + 3, F.greatest(n - i - j - 2, F.lit(0))), lambda c: F.array(a, b, c))))))
    raise ValueError("k must be 1, 2 or 3")
