"""Infer typed columns for JSON documents from the types observed at each path.

Integers mixed with doubles widen to double, and other mixed primitives widen to string. If a key
has values of different forms (array, object or scalar), such as a list of lines and an error
object, the first form keeps the key's name and each other form gets a sibling column, such as
``payload__object``. A key that differs from an earlier one only in case gets a numeric suffix, such
as ``Source__2``. Keys without their own column are stored as JSON text in the ``__other_keys`` map.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import chain, count
from typing import Self

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    map_filter,
    size,
    struct,
    to_json,
    transform,
    transform_values,
    when,
)

from slotcast.operators.json_fields import Steps

# Marker included in a path's observed types when its objects have keys without a column.
OTHER_KEYS = "__other_keys"

_OTHER_KEYS_TYPE = "map<string, string>"
_PRIMITIVE_TYPES = {
    ("boolean",): "boolean",
    ("integer",): "bigint",
    ("double",): "double",
    ("double", "integer"): "double",
}


@dataclass(frozen=True)
class JsonColumn:
    """A column or nested field for the values of a JSON ``key``, limited to ``only_form`` if set."""

    key: str | None
    name: str | None
    type_name: str
    parts: tuple[Self, ...] = ()
    only_form: str | None = None

    @classmethod
    def for_documents(cls, types_by_path: Mapping[Steps, Sequence[str]]) -> Self:
        """Infer the root column. Paths and their types must be in first-seen order."""
        return _infer_column(types_by_path, (), ["object"])

    def ddl(self) -> str:
        """Return the column's full data type as a DDL string."""
        if self.type_name == "struct":
            fields = (
                f"`{part.name.replace('`', '``')}`: {part.ddl()}" for part in self.parts
            )
            return f"struct<{', '.join(fields)}>"
        return f"array<{self.parts[0].ddl()}>" if self.parts else self.type_name

    def nested(self) -> Iterator[tuple[Steps, Self]]:
        """Recursively yield each nested field with its path of column names."""
        for part in self.parts:
            yield (part.name,), part
            for path, descendant in part.nested():
                yield (part.name, *path), descendant

    def read(self, variant: Column) -> Column:
        """Extract this column from a variant value, or null if the value has a different form."""
        as_array, as_object = map(
            variant.try_cast, ("array<variant>", "map<string, variant>")
        )
        if self.only_form and not self.parts:
            form = when(as_array.isNotNull(), "array").when(
                as_object.isNotNull(), "object"
            )
            return when(
                form.otherwise("value") == self.only_form, variant.try_cast(self.ddl())
            )
        if not any(
            part.only_form or part.name != part.key for _, part in self.nested()
        ):
            return variant.try_cast(self.ddl())
        if self.type_name == "array":
            return transform(as_array, self.parts[0].read)
        # Bind the object to a lambda variable so Spark does not repeat the cast for every field.
        return transform(array(as_object), self._read_object)[0]

    def _read_object(self, entries: Column) -> Column:
        fields = [
            self._read_part(part, entries).alias(part.name) for part in self.parts
        ]
        return when(entries.isNotNull(), struct(fields))

    def _read_part(self, part: Self, entries: Column) -> Column:
        if part.key is not None:
            return part.read(entries[part.key])
        known_keys = [sibling.key for sibling in self.parts if sibling.key is not None]
        extra_entries = map_filter(entries, lambda key, _: ~key.isin(known_keys))
        return when(
            size(extra_entries) > 0,
            transform_values(extra_entries, lambda _, v: to_json(v)),
        )


def _infer_column(
    types_by_path: Mapping[Steps, Sequence[str]], path: Steps, json_types: Sequence[str]
) -> JsonColumn:
    """Infer one column for all ``json_types``, using JSON text where Parquet has no suitable type."""
    key = path[-1] if path else None
    if json_types == ["array"]:
        element = _infer_column(
            types_by_path,
            (*path, None),
            _get_observed_types(types_by_path, (*path, None)),
        )
        return JsonColumn(key, key, "array", (element,))
    if json_types == ["object"]:
        child_paths = [
            p for p in types_by_path if p and p[:-1] == path and p[-1] is not None
        ]
        fields = [
            field
            for p in child_paths
            for field in _infer_columns_by_form(types_by_path, p)
        ]
        if OTHER_KEYS in types_by_path.get(path, ()):
            fields.append(JsonColumn(None, OTHER_KEYS, _OTHER_KEYS_TYPE))
        if fields:
            return JsonColumn(
                key, key, "struct", tuple(_resolve_name_collisions(fields))
            )
    return JsonColumn(
        key, key, _PRIMITIVE_TYPES.get(tuple(sorted(json_types)), "string")
    )


def _infer_columns_by_form(
    types_by_path: Mapping[Steps, Sequence[str]], path: Steps
) -> Iterator[JsonColumn]:
    types_by_form: dict[str, list[str]] = {}
    for json_type in _get_observed_types(types_by_path, path):
        types_by_form.setdefault(
            json_type if json_type in ("object", "array") else "value", []
        ).append(json_type)
    for index, (form, json_types) in enumerate(types_by_form.items()):
        name = f"{path[-1]}__{form}" if index else path[-1]
        column = _infer_column(types_by_path, path, json_types)
        yield (
            replace(column, name=name, only_form=form)
            if len(types_by_form) > 1
            else column
        )


def _get_observed_types(
    types_by_path: Mapping[Steps, Sequence[str]], path: Steps
) -> list[str]:
    return [
        json_type
        for json_type in types_by_path.get(path, ())
        if json_type != OTHER_KEYS
    ]


def _resolve_name_collisions(fields: Iterable[JsonColumn]) -> Iterator[JsonColumn]:
    """Suffix colliding names. Unlike JSON keys, Spark column names are case-insensitive."""
    used_names = set()
    for field in fields:
        candidates = chain(
            [field.name], (f"{field.name}__{suffix}" for suffix in count(2))
        )
        name = next(
            name for name in candidates if name and name.lower() not in used_names
        )
        used_names.add(name.lower())
        yield replace(field, name=name)
