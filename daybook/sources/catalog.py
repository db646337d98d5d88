"""Register date-partitioned tables in the Spark SQL catalog."""

from collections.abc import Collection

from pyspark.sql.types import StructType

from daybook.functions.text import quoted
from daybook.sources.day_table import Day, DayTable, parse_partition_date


def refresh_catalog(
    table: DayTable, name: str, changed: Collection[Day] | None = None
) -> set[Day]:
    """Register `table` as the external table `name`, or update its existing catalog entry.

    Adds new partitions and any new columns found in the files; those columns are null for older
    files. If `changed` is given, Parquet footers are read only for new and changed partitions.
    Returns the newly registered partition dates.
    """
    spark = table.spark
    stored_dates = table.days()
    registered_dates = set()
    if spark.catalog.tableExists(name):
        _check_location(table, name)
        registered_dates = get_registered_partitions(table, name)
        _add_columns(
            table,
            name,
            (
                None
                if changed is None
                else stored_dates - (registered_dates - set(changed))
            ),
        )
    else:
        _create_table(table, name)
    _add_partitions(table, name, stored_dates - registered_dates)
    spark.catalog.refreshTable(name)
    return stored_dates - registered_dates


def get_registered_partitions(table: DayTable, name: str) -> set[Day]:
    """Return the partition dates registered in the catalog for the table `name`."""
    partitions_df = table.spark.sql(
        "SHOW PARTITIONS IDENTIFIER(:name)", args={"name": name}
    )
    return {parse_partition_date(partition) for (partition,) in partitions_df.collect()}


def _create_table(table: DayTable, name: str) -> None:
    table.files.make_folder(table.path)
    statement = (
        f"CREATE TABLE IDENTIFIER(:name) ({_format_columns_ddl(table.find_schema())}) USING parquet "
        f"PARTITIONED BY ({quoted(table.by)}) LOCATION :path"
    )
    with table.tuned():
        table.spark.sql(statement, args={"name": name, "path": table.path})


def _check_location(table: DayTable, name: str) -> None:
    details = table.spark.sql(
        "DESCRIBE EXTENDED IDENTIFIER(:name)", args={"name": name}
    ).collect()
    locations = [row.data_type for row in details if row.col_name == "Location"]
    if not locations or table.files.qualified(locations[-1]) != table.path:
        raise ValueError(f"The catalog's table {name} is not the one at {table.path}.")


def _add_partitions(table: DayTable, name: str, dates: Collection[Day]) -> None:
    """Add partitions explicitly to avoid listing the files of already registered partitions."""
    if dates:
        values = (f"'{day.isoformat()}'" if day else "NULL" for day in dates)
        partition_specs = " ".join(
            f"PARTITION ({quoted(table.by)} = {value})" for value in values
        )
        statement = f"ALTER TABLE IDENTIFIER(:name) ADD IF NOT EXISTS {partition_specs}"
        table.spark.sql(statement, args={"name": name})


def _add_columns(table: DayTable, name: str, dates: Collection[Day] | None) -> None:
    existing_columns = {column.lower() for column in table.spark.table(name).columns}
    new_fields = [
        field
        for field in table.find_schema(dates)
        if field.name.lower() not in existing_columns
    ]
    if new_fields:
        statement = f"ALTER TABLE IDENTIFIER(:name) ADD COLUMNS ({_format_columns_ddl(StructType(new_fields))})"
        table.spark.sql(statement, args={"name": name})


def _format_columns_ddl(schema: StructType) -> str:
    return ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
    )
