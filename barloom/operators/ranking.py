"""Top-N ranking."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number


def top_n_rows(
    df: DataFrame, n: int, rank_col: str, *order_by: Column | str
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, with a 1-based ``rank_col`` as the first column.

    Each task keeps only its local top rows, so the ranking window sees at most ``n`` rows.
    """
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(rank.alias(rank_col), "*")
