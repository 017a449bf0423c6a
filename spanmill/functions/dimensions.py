"""Grouping dimensions for span metrics."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from spanmill.functions.attributes import attribute_text
from spanmill.functions.series import ILLEGAL_NAME_CHARACTER
from spanmill.functions.spans import service_name, span_kind

BUILT_IN_DIMENSIONS = ("span.name", "span.kind", "status.code")


def column_name(key: str) -> str:
    return re.sub(ILLEGAL_NAME_CHARACTER, "_", key)


@dataclass(frozen=True)
class Dimension:
    """A dimension read from a span attribute, falling back to the resource attribute and then to ``default``."""

    key: str
    default: str = ""

    def column(self) -> Column:
        values = [
            attribute_text(attributes_col, self.key)
            for attributes_col in ("attributes", "resource_attributes")
        ]
        return coalesce(*values, lit(self.default)).alias(column_name(self.key))


# Default attribute dimensions for span metrics.
HTTP_METHOD = Dimension("http.method", default="GET")
HTTP_STATUS_CODE = Dimension("http.status_code")


@dataclass(frozen=True)
class Dimensions:
    """What tells one span-metrics series from another.

    A resource is identified by its service name and any ``resource_keys``, so by default the instances of a
    service merge. Within it, series differ by the built-in dimensions that are not ``excluded`` and by the
    ``extra`` ones.
    """

    extra: tuple[Dimension, ...] = (HTTP_METHOD, HTTP_STATUS_CODE)
    excluded: tuple[str, ...] = ("status.code",)
    resource_keys: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not set(self.excluded) <= set(BUILT_IN_DIMENSIONS):
            raise ValueError(
                f"Only {BUILT_IN_DIMENSIONS} can be excluded, not {self.excluded}."
            )
        if len({name.lower() for name in self.names}) < len(self.names):
            raise ValueError(f"Two dimensions share a column name: {self.names}.")

    @property
    def resource_names(self) -> list[str]:
        return ["service_name", *map(column_name, self.resource_keys)]

    @property
    def built_in_names(self) -> list[str]:
        return [
            column_name(key) for key in BUILT_IN_DIMENSIONS if key not in self.excluded
        ]

    @property
    def names(self) -> list[str]:
        return [
            *self.resource_names,
            *self.built_in_names,
            *(column_name(dimension.key) for dimension in self.extra),
        ]

    def columns(self) -> list[Column]:
        """Return a span's dimensions as string columns, in the same order as ``names``."""
        built_in_columns = {
            "span_name": col("span_name"),
            "span_kind": span_kind(),
            "status_code": col("status_code").cast("string"),
        }
        resource_columns = {
            key: attribute_text("resource_attributes", key)
            for key in self.resource_keys
        }
        return [
            service_name(),
            *(
                coalesce(value, lit("")).alias(column_name(key))
                for key, value in resource_columns.items()
            ),
            *(built_in_columns[name].alias(name) for name in self.built_in_names),
            *(dimension.column() for dimension in self.extra),
        ]
