"""Looking at physical plans."""

import io
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def get_physical_plan(rows: DataFrame) -> str:
    """The physical plan as text, the last step first."""
    with redirect_stdout(io.StringIO()) as printed:
        rows.explain()
    return printed.getvalue()
