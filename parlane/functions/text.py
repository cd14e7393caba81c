"""Column expressions for parsing vendor CSV text into lines, cells and typed values.

Spark's CSV parser silently repairs malformed quoting and accepts ``1.5d`` or ``Infinity`` as numbers, so it
can't distinguish valid files from corrupt ones. These expressions strictly validate both quoting and numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parlane.functions.expressions import evaluate_once

# Tokens that represent null in vendor files.
NULL_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Non-missing cells that normalize to one of these tokens are stored as empty strings.
BLANKED_TOKENS = ("NULL", "N/A")

_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_QUOTED_CELL_PATTERN = r'"(?:[^"]++|"")*+"'
_CELL_PATTERN = rf' *+({_QUOTED_CELL_PATTERN}|(?!")[^,]*+)'
_BALANCED_QUOTES_PATTERN = r'(?=[^"]*+(?:"[^"]*+"[^"]*+)*+\z)'
_VALID_LINE_PATTERN = (
    rf"\A{_BALANCED_QUOTES_PATTERN}{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z"
)
_NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_NUMBER_LIMIT = 1e18


def split_lines(content: Column) -> Column:
    """Split text on LF or CRLF line endings, ignoring a single trailing newline."""
    lines = F.split(F.replace(content, F.lit("\r\n"), F.lit("\n")), "\n")
    return evaluate_once(
        lines,
        lambda x: F.when(
            F.element_at(x, -1) == "", F.slice(x, 1, F.size(x) - 1)
        ).otherwise(x),
    )


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return F.ltrim(line) == ""


def is_malformed(line: Column) -> Column:
    """Check whether a line has unbalanced quotes or a quoted cell that doesn't end at its closing quote."""
    return line.contains('"') & ~line.rlike(_VALID_LINE_PATTERN)


def split_cells(line: Column) -> Column:
    """Split a well-formed line into unquoted cells, skipping the spaces before each cell."""
    cells = F.transform(
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"{_CELL_PATTERN},")),
        _unquote,
    )
    return F.when(line.contains('"'), cells).otherwise(F.split(F.ltrim(line), ", *+"))


def get_cell(line: Column, index: int) -> Column:
    """Return the cell at a zero-based index in a well-formed line, or an empty string if out of range."""
    return evaluate_once(
        F.regexp_extract(line, rf"\A(?:{_CELL_PATTERN},){{{index}}}{_CELL_PATTERN}", 2),
        _unquote,
    )


def _unquote(cell: Column) -> Column:
    inner = F.substring(cell, 2, F.length(cell) - 2)
    return F.when(
        cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


def is_missing(cell: Column) -> Column:
    """Check whether a cell is null, empty or an exact match for one of ``NULL_TOKENS``."""
    return cell.isNull() | cell.isin("", *NULL_TOKENS)


def raw_text(cell: Column) -> Column:
    """Convert empty strings to null, leaving other values unchanged."""
    return F.when(cell != "", cell)


def clean_text(cell: Column) -> Column:
    """Trim and uppercase a cell, returning null if it is missing."""
    normalized = F.upper(F.btrim(cell, F.lit(_WHITESPACE)))
    return F.when(
        ~is_missing(cell),
        evaluate_once(
            normalized,
            lambda text: F.when(text.isin(*BLANKED_TOKENS), "").otherwise(text),
        ),
    )


def to_number(cell: Column, groups_digits: bool = False) -> Column:
    """Parse a cell as a double, returning null unless it is a decimal number with magnitude below 1e18."""
    numeric_text = _remove_commas(cell) if groups_digits else cell
    value = numeric_text.try_cast("double")
    return F.when(
        numeric_text.rlike(_NUMBER_PATTERN) & (F.abs(value) < _NUMBER_LIMIT), value
    )


def checked_number(cell: Column) -> Column:
    """Parse a cell already validated as numeric or missing, at a third of the cost of ``to_number``."""
    return F.when(~is_missing(cell), _remove_commas(cell).try_cast("double"))


def to_integer(cell: Column, groups_digits: bool = False) -> Column:
    """Parse a cell with ``to_number`` and truncate toward zero. Integers stay exact even beyond double precision."""

    def truncate(number: Column) -> Column:
        exact = F.when(F.abs(number) >= 2**53, _remove_commas(cell).try_cast("bigint"))
        return F.coalesce(exact, number.cast("bigint"))

    return evaluate_once(to_number(cell, groups_digits), truncate)


def _remove_commas(cell: Column) -> Column:
    return F.replace(cell, F.lit(","))
