"""Read and write directories of feed records in JSON Lines format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.schema import FEED_FIELDS

# Fail on malformed lines instead of producing rows of nulls, and keep timestamp-like values as
# strings.
_READ_OPTIONS = {"mode": "FAILFAST", "inferTimestamp": "false", "lineSep": "\n"}


def write_json(records: DataFrame, path: str) -> None:
    """Write `records` to a new directory, omitting null fields."""
    records.write.option("ignoreNullFields", "true").json(path)


def read_json(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read JSON records whose fields may differ from line to line.

    If `schema` is omitted, it is inferred from all records, which takes an extra pass. Missing feed
    fields are then added as null string columns, so the result always includes every feed field.
    """
    reader = spark.read.options(**_READ_OPTIONS)
    if schema is not None:
        return reader.schema(schema).json(path)
    records = reader.option("samplingRatio", "1.0").json(path)
    missing_fields = [field for field in FEED_FIELDS if field not in records.columns]
    return records.withColumns(
        dict.fromkeys(missing_fields, F.lit(None).cast("string"))
    )
