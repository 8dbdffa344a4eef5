"""Table specs: declared columns, key, required columns and text length limits.

One spec drives creating a table empty, aligning a batch to it before an append,
and checking a loaded table against it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)  # bytes of UTF-8
    int_range: tuple[str, ...] = ()  # whole-number columns that must fit 32 bits

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(self.schema.fieldNames())


def schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])
