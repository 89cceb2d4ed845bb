"""Parse a single CSV line into cells.

Spark's CSV reader maps columns by position, the same way for all files, and cannot distinguish a short row from one
with extra empty cells or an unclosed quote. Validating each file against its own header requires the raw cells.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows for cells of any length.
_QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"[^,]*+|(?!")[^,]*+)'
_UNCLOSED_QUOTE_PATTERN = rf'^(?:{_CELL_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}\z'


def split_cells(line: Column) -> Column:
    """Split a line into an array of unquoted cells."""
    raw_cells = regexp_extract_all(
        concat(lit(","), line), lit(f",({_CELL_PATTERN})"), 1
    )
    return when(line.contains('"'), transform(raw_cells, _unquote)).otherwise(
        split(line, ",")
    )


def has_open_quote(line: Column) -> Column:
    """Check whether a cell starts with a quote that is never closed on that line, as in a truncated file."""
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)


def _unquote(cell: Column) -> Column:
    unquoted = replace(
        regexp_replace(cell, f'^"({_QUOTED_TEXT_PATTERN})"', "$1"), lit('""'), lit('"')
    )
    return when(cell.startswith('"'), unquoted).otherwise(cell)
