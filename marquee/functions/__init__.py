"""Column expressions shared by the operators (all JVM-side built-ins)."""

from marquee.functions.parsing import (
    COUNTRY_ITEMS,
    LANGUAGE_ITEMS,
    NUMBER_PATTERN,
    ascii_digit_id,
    is_ascii_digits,
    is_empty_list,
    nan_to_null,
    parse_amount,
    parse_iso_date,
    parse_list,
    parse_release_date,
    percent,
    split_tokens,
    utc_date,
)
