"""DuckDB SQL fragments that state the catalog's text rules.

The reference queries beside each plan are written with these fragments so
every query spells the same rules the same way: a valid identifier, a comma
list's tokens, the first number in a text, a strictly parsed integer.
"""

VALID = "(show_id IS NOT NULL AND length(trim(show_id, ' ')) > 0)"


def tokens(col: str) -> str:
    """Comma-list tokens, stripped of U+0020 spaces, empty ones dropped (NULL for NULL)."""
    return (f"list_filter(list_transform(string_split({col}, ','), lambda t: trim(t, ' ')), "
            f"lambda t: t <> '')")


def first_int(col: str) -> str:
    return f"TRY_CAST(regexp_extract({col}, '[0-9]+') AS INTEGER)"


def strict_int(col: str) -> str:
    return f"(CASE WHEN regexp_full_match({col}, '[0-9]+') THEN TRY_CAST({col} AS INTEGER) END)"


def half_even(col: str) -> str:
    return f"COALESCE(CAST(round_even({col}, 0) AS INTEGER), 0)"


def two_decimals(col: str) -> str:
    return f"printf('%.2f', {col})"


CODES = "(SELECT DISTINCT rating AS code FROM rating_codes)"
