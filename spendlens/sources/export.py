"""Headered CSV exports that read back unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Writer options: RFC 4180 quoting (doubled quotes), no trimming, empty text kept
# distinct from NULL.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
}

# Reader options: an unquoted empty field is NULL and a quoted one ("") is empty text;
# the null marker is set to a character that never occurs in text so that "" is kept.
CSV_READ_OPTIONS = {
    "header": "true",
    "nullValue": "\u0000",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _write_csv(df: DataFrame, path: str, header: bool) -> None:
    df.write.mode("errorifexists").options(**{**CSV_WRITE_OPTIONS, "header": str(header).lower()}).csv(path)


def export_csv(df: DataFrame, path: str, single_file: bool = True) -> int:
    """Write ``df`` as CSV with one header line under ``path`` (which must not exist yet) and return its row count.

    ``single_file`` writes one part file, for report-sized extracts. Larger tables keep their partitions: the header
    line is a part in ``0-header`` and the rows are in ``1-rows``, so that all parts joined in order of their names
    (``cat path/*/part-*``) are one valid file, and no task writes the whole table.
    """
    if single_file:
        _write_csv(df.coalesce(1), path, header=True)
    else:
        names = df.sparkSession.createDataFrame([tuple(df.columns)], ", ".join(f"c{i} string" for i in range(len(df.columns))))
        _write_csv(names.coalesce(1), f"{path}/0-header", header=False)
        _write_csv(df, f"{path}/1-rows", header=False)
    return read_csv_export(df.sparkSession, path, df.schema, single_file).count()


def read_csv_export(spark: SparkSession, path: str, schema, single_file: bool = True) -> DataFrame:
    """Read an export back with the given schema (a StructType or DDL string)."""
    options = {**CSV_READ_OPTIONS, "header": str(single_file).lower()}
    return spark.read.schema(schema).options(**options).csv(path if single_file else f"{path}/1-rows")
