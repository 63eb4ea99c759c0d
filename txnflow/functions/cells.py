"""Parse and classify raw string cells as missing, numeric, malformed or out of range.

A plain cast is not enough: it accepts `1d` and `NaN` as numbers, rejects `7.9` as an integer, and
cannot distinguish malformed input (which becomes 0) from overflow (which must fail the load). Each
cell's format is therefore validated first, and its value is then parsed as an exact decimal.
Doubles are only used to screen out extreme exponents, never to compute the result.
"""

from txnflow.functions.expressions import text, texts
from txnflow.schemas import MONEY_TYPE

# Strings treated as missing values.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Placeholder staged for a missing type or name.
MISSING_TEXT = "nan"

# Staging outcomes: filled with a default ("missing", "junk"), rejected ("unfit"), stored with a
# loss of precision ("rounded"), or preserved ("kept").
CELL_CLASSES = ("missing", "junk", "unfit", "rounded", "kept")

_NUMBER_PATTERN = (
    r"(?i)^ *+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|inf(?:inity)?) *+\z"
)

# Fast path: nearly all cells match these patterns and need no further checks.
_PLAIN_INTEGER_PATTERN = r"^-?\d{1,9}\z"
_PLAIN_MONEY_PATTERN = r"^-?\d{1,16}+(?:\.\d\d?)?\z"


def is_missing(cell: str, tokens: tuple[str, ...] = MISSING_TOKENS) -> str:
    """Check whether the cell is null or exactly matches a missing-value token. Never null."""
    return f"({cell} IS NULL OR {cell} IN ({texts(tokens)}))"


def is_number(cell: str) -> str:
    """Check whether the cell is a decimal (with optional exponent) or infinity. Never null."""
    return f"coalesce({cell} RLIKE {text(_NUMBER_PATTERN)}, false)"


def to_integer(cell: str) -> str:
    """Parse an integer, truncating toward zero; 0 if non-numeric, null on 32-bit overflow."""
    # The cast rounds to 28 decimal places, so a longer run of nines would carry into the integer
    # part. Zeroing every 14th nine of a run prevents that without altering any in-range integer.
    without_carry = f"replace({cell}, '{'9' * 14}', '{'9' * 13}0')"
    return f"""CASE
        WHEN {cell} RLIKE {text(_PLAIN_INTEGER_PATTERN)} THEN CAST({cell} AS INT)
        WHEN NOT {is_number(cell)} THEN 0
        WHEN {_magnitude(cell)} < 1e-3 THEN 0
        WHEN {_magnitude(cell)} < 1e10
            THEN try_cast(try_cast({without_carry} AS DECIMAL(38,28)) AS INT)
    END"""


def to_money(cell: str) -> str:
    """Parse an amount, rounded half away from zero to cents; 0 if non-numeric, null on overflow."""
    return f"""CASE
        WHEN {cell} RLIKE {text(_PLAIN_MONEY_PATTERN)} THEN try_cast({cell} AS {MONEY_TYPE})
        WHEN NOT {is_number(cell)} THEN 0
        WHEN {_magnitude(cell)} < 1e-3 THEN 0
        WHEN {_magnitude(cell)} < 1e17 THEN try_cast({cell} AS {MONEY_TYPE})
    END"""


def to_text(
    cell: str,
    max_length: int,
    fill_value: str = MISSING_TEXT,
    tokens: tuple[str, ...] = MISSING_TOKENS,
) -> str:
    """Return the string unchanged; `fill_value` if missing, null if longer than `max_length`."""
    return f"""CASE
        WHEN {is_missing(cell, tokens)} THEN {text(fill_value)}
        WHEN length({cell}) <= {max_length} THEN {cell}
    END"""


def classify_integer(cell: str) -> str:
    """Classify a cell of an integer column as one of `CELL_CLASSES`."""
    return _classify_number(cell, _PLAIN_INTEGER_PATTERN, to_integer(cell))


def classify_money(cell: str) -> str:
    """Classify a cell of a money column as one of `CELL_CLASSES`."""
    return _classify_number(cell, _PLAIN_MONEY_PATTERN, to_money(cell))


def classify_text(cell: str, max_length: int) -> str:
    """Classify a cell of a text column as one of `CELL_CLASSES`."""
    return f"IF({is_missing(cell)}, 'missing', IF(length({cell}) > {max_length}, 'unfit', 'kept'))"


def _classify_number(cell: str, plain_pattern: str, parsed: str) -> str:
    return f"""CASE
        WHEN {cell} RLIKE {text(plain_pattern)} THEN 'kept'
        WHEN {is_missing(cell)} THEN 'missing'
        WHEN NOT {is_number(cell)} THEN 'junk'
        WHEN {parsed} IS NULL THEN 'unfit'
        WHEN {_significant_digits(cell)} = {_significant_digits(f"string({parsed})")} THEN 'kept'
        ELSE 'rounded'
    END"""


def _magnitude(number: str) -> str:
    return f"abs(try_cast({number} AS DOUBLE))"


def _significant_digits(number: str) -> str:
    return f"trim(BOTH '0' FROM regexp_replace({number}, '[eE].*|[^0-9]', ''))"
