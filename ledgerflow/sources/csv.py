"""The raw transaction export as a headered comma-separated text file.

Every column is read as text with an explicit schema, matched against the
file's header: a header that lists the columns in another order, or misses
one, fails the read.  Quoted fields may hold commas, doubled quotes and line
breaks; CRLF line ends are accepted; an empty unquoted field is NULL, an empty
quoted one is an empty text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRANSACTION_EXPORT_COLUMNS = [
    "transactionid", "accountid", "transactiondate", "transactionamount", "transactiontype",
    "transactionchannel", "productid", "status", "received_at",
]


#: What the parser puts for an empty unquoted field; no export holds this character.
_NOTHING = "\x00"


def all_text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def read_csv_export(spark: SparkSession, path: str, columns: list[str] | None = None,
                    multiline: bool = True) -> DataFrame:
    """Read a headered CSV export with every column typed as text.

    ``multiline`` allows line breaks inside quoted fields; such files are read
    one task per file, so large exports should arrive as many files.  Exports
    known to hold no embedded line breaks can pass ``multiline=False`` to let
    Spark split each file.
    """
    schema = all_text_schema(columns or TRANSACTION_EXPORT_COLUMNS)
    return (spark.read.schema(schema)
            .option("header", True)
            .option("enforceSchema", False)
            .option("multiLine", multiline)
            .option("quote", '"')
            .option("escape", '"')
            .option("nullValue", _NOTHING)
            .option("mode", "FAILFAST")
            .csv(path))


def read_raw_csv(spark: SparkSession, csv_dir: str, table: str, multiline: bool = True) -> DataFrame:
    """Read one raw table exported as ``<csv_dir>/<table>.csv``, every column as text.

    Header names are matched without regard to case (``CustomerID`` fills
    ``customerid``), so columns come out with the lower-case raw names.
    """
    from ledgerflow.sources.raw import RAW_SCHEMAS
    columns = [f.name for f in RAW_SCHEMAS[table].fields]
    return read_csv_export(spark, f"{csv_dir.rstrip('/')}/{table}.csv", columns, multiline)
