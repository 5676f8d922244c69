"""Format CSV lines with the minimal quoting that RFC 4180 requires."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.text import evaluate_once, null_to_empty


def csv_cell(value: Column) -> Column:
    """Quote the value if it contains a comma, a quote or a line break. Null becomes an empty string."""
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(F.greatest(*map(value.contains, ',"\r\n')), quoted).otherwise(
        null_to_empty(value)
    )


def format_sparse_cells(positions: Column, cells: Column, width: Column) -> Column:
    """Format ``width`` comma-prefixed cells, placing ``cells`` at the 1-based ``positions`` and leaving the rest empty.

    Empty cells are written as repeated commas, so the cost scales with the number of populated cells.
    """

    def make_cell(position: Column, text: Column) -> Column:
        return F.struct(position.alias("number"), text.alias("text"))

    def prefix_commas(cell: Column, previous_position: Column) -> Column:
        return F.concat(
            F.repeat(F.lit(","), cell["number"] - previous_position), cell["text"]
        )

    def join_cells(row: Column) -> Column:
        return F.array_join(
            F.zip_with(row, F.array_prepend(row["number"], 0), prefix_commas), ""
        )

    return evaluate_once(
        F.array_append(
            F.sort_array(F.zip_with(positions, cells, make_cell)),
            make_cell(width, F.lit("")),
        ),
        join_cells,
    )
