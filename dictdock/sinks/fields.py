"""Column mapping for storing many dictionaries with evolving schemas in one columnar table.

A DataFrame has one schema, and writing each dictionary separately would take hundreds of jobs. Instead, a dictionary's
fields are mapped to numbered physical columns in order of first appearance, and the table's index stores the mapping.
A single write then covers all dictionaries, reading a field scans one Parquet column, and a new field gets the next
numbered column, which reads as null in older files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, expr, posexplode, transform

from dictdock.functions.columns import (
    collection_literal,
    deduplicate_column_names,
    with_columns_evaluated_once,
)
from dictdock.operators.layouts import most_columns
from dictdock.sinks.stores import LoadTable
from dictdock.workspace import collect_metadata


class FieldCatalog:
    """The field-to-column mapping of each dictionary in a table.

    After registering fields for a load, pass ``notes`` with that load to persist the mapping.
    """

    def __init__(self, table: LoadTable):
        self._fields: dict[str, list[str]] = table.notes().get("fields", {})

    @property
    def notes(self) -> dict:
        return {"fields": self._fields}

    def admit(self, files: DataFrame) -> DataFrame:
        """Register new fields from the files' ``columns`` and add ``places``, each stored field's index in the file."""
        file_fields = files.select(
            "table_name", posexplode("columns").alias("position", "field")
        )
        distinct_fields = (
            file_fields.groupBy("table_name", "field")
            .min("position")
            .select("min(position)", "table_name", "field")
        )
        for _, table, field in sorted(
            collect_metadata(distinct_fields, most_columns(), "columns")
        ):
            if field not in self._fields.setdefault(table, []):
                self._fields[table].append(field)
        stored_fields = collection_literal(self._fields, "map<string,array<string>>")[
            col("table_name")
        ]
        field_positions = transform(
            stored_fields,
            lambda field: array_position("columns", field).cast("int") - 1,
        )
        return with_columns_evaluated_once(files, places=field_positions)

    def stored_columns(self) -> list[Column]:
        """Return expressions that map a record's ``cells`` to physical columns using its file's ``places``."""
        num_columns = max(map(len, self._fields.values()), default=0)
        return [
            expr(f"get(cells, get(places, {index})) AS field_{index}")
            for index in range(num_columns)
        ]

    def named_columns(self, table: str, reserved_names: Sequence[str]) -> list[Column]:
        """Return one dictionary's physical columns, aliased to its field names."""
        names = deduplicate_column_names(self._fields.get(table, []), reserved_names)
        return [col(f"field_{index}").alias(name) for index, name in enumerate(names)]
