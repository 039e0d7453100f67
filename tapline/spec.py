"""Dataset specification of the brewery directory.

A record of the paged API is a flat JSON object. Its declared keys, in the
order the API emits them, are shared by every layer.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Declared keys of a directory record, in the API's key order.
DECLARED_FIELDS: tuple[str, ...] = (
    "id",
    "name",
    "brewery_type",
    "address_1",
    "address_2",
    "address_3",
    "city",
    "state_province",
    "postal_code",
    "country",
    "longitude",
    "latitude",
    "phone",
    "website_url",
    "state",
    "street",
)


@dataclass(frozen=True)
class DatasetSpec:
    """Schema, casts and keys of one paged dataset."""

    fields: tuple[str, ...] = DECLARED_FIELDS
    key: str = "id"
    coordinates: tuple[tuple[str, float], ...] = (("latitude", 90.0), ("longitude", 180.0))
    silver_partitions: tuple[str, ...] = ("country", "state")
    group_keys: tuple[str, ...] = ("brewery_type", "country", "state")
    gold_partitions: tuple[str, ...] = ("brewery_type", "country")
    count_column: str = "brewery_count"
    stamp_column: str = "ingestion_date"
    # Columns that cleaning trims, lower-cases or fills from a fallback column.
    lower_case: tuple[str, ...] = ("brewery_type",)
    fallbacks: tuple[tuple[str, str], ...] = (("state", "state_province"), ("street", "address_1"))
    unknown: str = "unknown"
    extra: dict = field(default_factory=dict)

    @property
    def text_schema(self) -> T.StructType:
        """All declared fields as nullable strings (the bronze read schema)."""
        return T.StructType([T.StructField(c, T.StringType(), True) for c in self.fields])

    @property
    def coordinate_names(self) -> tuple[str, ...]:
        return tuple(c for c, _ in self.coordinates)

    @property
    def silver_schema(self) -> T.StructType:
        """Declared fields with coordinates as double, plus the load stamp."""
        cols = [
            T.StructField(c, T.DoubleType() if c in self.coordinate_names else T.StringType(), True)
            for c in self.fields
        ]
        cols.append(T.StructField(self.stamp_column, T.DateType(), True))
        return T.StructType(cols)

    @property
    def gold_schema(self) -> T.StructType:
        cols = [T.StructField(c, T.StringType(), True) for c in self.group_keys]
        cols.append(T.StructField(self.count_column, T.LongType(), True))
        return T.StructType(cols)


BREWERIES = DatasetSpec()
