"""SQL expressions for splitting CSV text into lines and fields and inferring field types."""

from foldwise.functions.sql import literal, literals

# Missing-value markers written by spreadsheets and data tools, matched against the whole field.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_NUMBER_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_BOOLEAN_PATTERN = r"\A(?i:true|false)\z"
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
_UNCLOSED_QUOTE_PATTERN = (
    r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
)

_BYTE_ORDER_MARK = literal("\ufeff")
_LF = literal("\n")
_CRLF = literal("\r\n")
_QUOTE = literal('"')
_DOUBLED_QUOTE = literal('""')

# Field types are bit flags so that ``bit_or`` can aggregate all types present in a column.
GAP = 1
INTEGER = 2
FLOAT = 4
BOOLEAN = 8
TEXT = 16


def normalize_nulls(field: str) -> str:
    """Replace any of ``NULL_TOKENS`` with NULL."""
    return f"IF({field} IN ({literals(NULL_TOKENS)}), NULL, {field})"


def is_number(field: str) -> str:
    """Match ASCII digits with an optional sign, decimal point, exponent and surrounding spaces."""
    return f"({field} RLIKE {literal(_NUMBER_PATTERN)})"


def is_integer(field: str) -> str:
    """Match a number that has no decimal point or exponent and fits in 64 bits."""
    fits_bigint = (
        f"(octet_length({field}) < 19 OR try_cast({field} AS BIGINT) IS NOT NULL)"
    )
    return f"({field} RLIKE {literal(_INTEGER_PATTERN)} AND {fits_bigint})"


def is_boolean(field: str) -> str:
    """Match ``true`` or ``false``, ignoring ASCII case; ``yes`` and ``no`` are treated as text."""
    ends_with_e = f"(endswith({field}, 'e') OR endswith({field}, 'E'))"
    return f"({ends_with_e} AND {field} RLIKE {literal(_BOOLEAN_PATTERN)})"


def infer_type_flag(value: str) -> str:
    """Infer the type flag of a field whose null tokens have already been replaced with NULL.

    Byte comparisons run first, so a typical field is tested against at most one regex.
    """
    return (
        f"CASE WHEN {value} IS NULL THEN {GAP}"
        f" WHEN {value} >= 'A' THEN IF({is_boolean(value)}, {BOOLEAN}, {TEXT})"
        f" WHEN NOT contains({value}, '.') AND {is_integer(value)} THEN {INTEGER}"
        f" WHEN {is_number(value)} THEN {FLOAT} ELSE {TEXT} END"
    )


def _normalize_text(text: str) -> str:
    body = f"IF(startswith({text}, {_BYTE_ORDER_MARK}), substr({text}, 2), {text})"
    return f"replace({body}, {_CRLF}, {_LF})"


def split_lines(text: str) -> str:
    """Split file contents into non-empty lines, stripping line endings and any byte order mark."""
    return f"array_remove(split({_normalize_text(text)}, {_LF}), '')"


def header_line(text: str) -> str:
    """Return the first non-empty line of the file contents, or NULL if there is none."""
    return f"nullif(substring_index(trim(LEADING {_LF} FROM {_normalize_text(text)}), {_LF}, 1), '')"


def split_fields(line: str) -> str:
    """Split a line into fields and unquote them. Lines without quotes take a fast path."""
    is_quoted = f"length(f) > 1 AND startswith(f, {_QUOTE}) AND endswith(f, {_QUOTE})"
    unescaped = f"replace(substr(f, 2, length(f) - 2), {_DOUBLED_QUOTE}, {_QUOTE})"
    raw_fields = (
        f"regexp_extract_all(concat({line}, ','), {literal(_FIELD_PATTERN)}, 1)"
    )
    unquoted_fields = f"transform({raw_fields}, f -> IF({is_quoted}, {unescaped}, f))"
    return f"IF(contains({line}, {_QUOTE}), {unquoted_fields}, split({line}, ','))"


def has_unclosed_quote(line: str) -> str:
    """Check if a physical line ends inside a quoted field. A mid-field quote does not open one."""
    return f"(contains({line}, {_QUOTE}) AND {line} RLIKE {literal(_UNCLOSED_QUOTE_PATTERN)})"
