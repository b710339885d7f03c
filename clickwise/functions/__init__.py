"""Column-expression rules: every cleaning step is a built-in Spark expression."""

from clickwise.functions.cleaning import (
    OS_ALIASES,
    clean_columns,
    daypart,
    epoch_day,
    epoch_hour,
    fill_missing,
    label_to_int,
    normalize_os,
    placeholder,
    quartile_bucket,
    stringify_size,
)
