"""Split one CSV line into its cells with Spark's regular expressions.

Handles double-quote quoting with doubled quotes inside and quoted commas.
The result is an array of any width, so files with different column sets can
be read in one job and their columns found by header name afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One cell: a quoted cell ("..." with "" inside) or anything up to the next comma.
# The look-behind anchors each cell at the line start or right after a comma.
CELL_PATTERN = r'(?<=^|,)("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'


def strip_line_end(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(line, "\r\\z", "")


def csv_cells(line: Column) -> Column:
    """Cells of a CSV line as ``array<string>``, quotes removed and doubled quotes undone."""
    raw = F.regexp_extract_all(line, F.lit(CELL_PATTERN), 1)

    def unquote(c: Column) -> Column:
        quoted = (F.length(c) >= 2) & c.startswith('"') & c.endswith('"')
        inner = F.substring(c, F.lit(2), F.length(c) - 2)
        return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(c)

    return F.transform(raw, unquote)
