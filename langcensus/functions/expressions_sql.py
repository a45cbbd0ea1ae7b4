"""DuckDB SQL equivalents of this package's column expressions, for the ``*_sql`` reference modules used in tests."""

ENDANGERED = "status <> 'not endangered'"
SPLIT_COUNTRIES = "list_transform(string_split(nullif(countries, ''), ','), lambda item: trim(item, ' '))"
DISTINCT_COUNTRIES = f"coalesce(list_distinct(list_filter({SPLIT_COUNTRIES}, lambda item: item <> '')), [])"

_WHITE_SPACE = r"[\pZ\t-\r\x1c-\x1f\x85]"


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITE_SPACE}+|{_WHITE_SPACE}+$', '', 'g')"


def normalise_name(name: str) -> str:
    return f"nullif(lower({strip(name)}), '')"


def is_valid_code(text: str) -> str:
    return f"regexp_full_match({text}, '[a-z][a-z][a-z]')"


def resolved_label(label: str) -> str:
    return (
        f"CASE WHEN {label} <> '' AND NOT starts_with({label}, 'http') THEN {label} END"
    )


def number(text: str) -> str:
    """Build SQL that parses text as a decimal, yielding null for non-numeric text."""
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN trim({text})::DECIMAL(38, 12) END"


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Build SQL for a ratio of counts, rounded half up to three decimal places using integer arithmetic."""
    return f"((2000 * {numerator} + {denominator}) // nullif(2 * {denominator}, 0))::DOUBLE / 1000"
