"""Build close-price chart series from a directory of labelled CSV price files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, replace, translate, when

from barloom.operators.price_files import close_points, unlabelled_files
from barloom.sources.csv_files import read_price_folder, write_csv

UNLABELLED_FILES_DIR = "unlabelled_files"


def read_close_series(input_dir: str, labels: DataFrame, output_dir: str) -> DataFrame:
    """Return each labelled file's close prices, numbered by date, with their source line numbers.

    Files missing from ``labels`` are listed in ``<output_dir>/unlabelled_files``, which is
    overwritten on each run.
    """
    files = read_price_folder(labels.sparkSession, input_dir, labels)
    unlabelled = unlabelled_files(files).select("file_name", "reason")
    write_csv(unlabelled, output_dir, UNLABELLED_FILES_DIR, ["file_name"])

    # Exports repeat the symbol in every record, so a newline in it must not split the record.
    escaped_symbol = replace("symbol", lit('"'), lit('""'))
    sanitized_text = replace(
        "csv_text", escaped_symbol, translate(escaped_symbol, "\n", " ")
    )
    text = when(escaped_symbol.contains("\n"), sanitized_text).otherwise(
        col("csv_text")
    )
    return close_points(files.withColumn("csv_text", text), "line_no").drop("file_id")
