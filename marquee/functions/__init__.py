"""Column expressions shared by all jobs."""

from marquee.functions.catalog import (
    added_date,
    decade,
    first_int,
    half_even_int,
    is_blank,
    is_valid_id,
    name_list,
    strict_int,
    token_list,
    tokens,
    two_decimals,
)
