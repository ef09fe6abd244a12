"""CSV cells of raw text lines, parsed on the JVM.

Lines of pattern and result files arrive as text. These expressions split them
like a CSV reader: double quotes enclose a cell, a doubled quote inside a quoted
cell is one quote, and a comma ends an unquoted cell.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stands for a doubled quote while single quotes are looked for; texts do not hold it.
_DOUBLED = "\ue000\u0001"


def first_csv_cell(line: Column) -> Column:
    """The first cell of a CSV line, unquoted; NULL for an empty line."""
    behind = F.replace(line.substr(F.lit(2), F.length(line)), F.lit('""'), F.lit(_DOUBLED))
    quoted = F.replace(F.substring_index(behind, '"', 1), F.lit(_DOUBLED), F.lit('"'))
    return (F.when(F.length(line) == 0, F.lit(None))
            .when(line.startswith('"') & behind.contains('"'), quoted)
            .otherwise(F.substring_index(line, ",", 1)))


def csv_field_count(line: Column) -> Column:
    """Number of CSV fields in a line; commas inside quoted cells do not count."""
    # Quotes part the line by turns into text outside and inside cells; behind an unclosed quote all is outside.
    pieces = F.split(line, '"', -1)
    outside = F.filter(pieces, lambda _, i: (i % 2 == 0) | (i == F.size(pieces) - 1))
    return F.size(F.split(F.array_join(outside, ""), ",", -1))


def csv_fields(line: Column, n: int) -> Column:
    """The first ``n`` cells of a CSV line as a struct of strings ``c0`` .. ``c{n-1}``.

    Missing cells are NULL; extra cells are ignored.
    """
    schema = ", ".join(f"c{i} STRING" for i in range(n))
    return F.from_csv(line, schema, {"escape": '"', "mode": "PERMISSIVE", "nullValue": "\u0000",
                                     "ignoreLeadingWhiteSpace": "false",
                                     "ignoreTrailingWhiteSpace": "false"})
