"""Derived text columns. None of them fails on malformed input."""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    get,
    lit,
    split,
    translate,
    trim,
    when,
)


def email_domain(email: Column | str) -> Column:
    """Return the second ``@``-delimited field (``b`` for ``a@b@c``), or null without an ``@``."""
    return get(split(email, "@", 3), 1)


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Join the first and last name with a space, returning null if either is null."""
    return concat(first_name, lit(" "), last_name)


def fold_ascii(text: Column | str) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters only."""
    return translate(trim(text), ascii_uppercase, ascii_lowercase)


def concat_matching_names(conditions: Iterable[tuple[str, Column]]) -> Column:
    """Return the comma-separated names whose condition is true, or an empty string if none is."""
    return concat_ws(",", *[when(condition, name) for name, condition in conditions])
