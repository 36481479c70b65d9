"""Quote and resolve column names, and normalize headers from spreadsheet exports."""

from collections.abc import Sequence

# Separators in headers are replaced with underscores; punctuation is removed.
HEADER_SEPARATORS = " -/"
HEADER_PUNCTUATION = ".()='"

_HEADER_TRANSLATION = str.maketrans(
    HEADER_SEPARATORS, "_" * len(HEADER_SEPARATORS), HEADER_PUNCTUATION
)


def quoted(name: str) -> str:
    """Quote an identifier with backticks so that Spark does not parse dots as struct access."""
    return "`" + name.replace("`", "``") + "`"


def resolve_column_names(columns: Sequence[str], names: Sequence[str]) -> list[str]:
    """Return ``names`` as spelled in ``columns``. Matching is case-insensitive, as in Spark."""
    column_lookup = {column.lower(): column for column in columns}
    if missing := [name for name in names if name.lower() not in column_lookup]:
        raise ValueError(f"{missing} are not among the columns {list(columns)}")
    return [column_lookup[name.lower()] for name in names]


def clean_headers(headers: Sequence[str]) -> list[str]:
    """Turn headers into column names: ``Unit Cost (Est.)`` becomes ``Unit_Cost_Est``.

    Case is kept, but Spark ignores it, so two names that differ only in case are a clash.
    """
    names = [header.strip().translate(_HEADER_TRANSLATION) for header in headers]
    header_by_name: dict[str, str] = {}
    for header, name in zip(headers, names):
        if not name:
            raise ValueError(f"Header {header!r} cleans to an empty name")
        if name.lower() in header_by_name:
            raise ValueError(
                f"Headers {header_by_name[name.lower()]!r} and {header!r} both clean to {name!r}"
            )
        header_by_name[name.lower()] = header
    return names
