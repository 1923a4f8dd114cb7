"""Flattening of nested documents whose arrays run in parallel (one element per position)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def normalize_nested(
    docs: DataFrame,
    id_col: str,
    nested_col: str,
    parent_col: str = "parent_id",
    index_col: str = "list_idx",
) -> dict[str, DataFrame]:
    """Split documents into a root table and one child table per array field of `nested_col`.

    The root keeps every column except the arrays (non-array fields of the struct stay, as
    `<nested_col>__<field>`). Each child table is `(parent_id, list_idx, value)` with one row
    per array element, 0-based, and is named `<nested_col>__<field>`. `id_col` must be unique
    per document: it becomes the parent id that ties children to their root row. Documents
    whose array is NULL have no child rows. No shuffle is involved: every table is a
    projection or an explode of the document rows.
    """
    struct_type = docs.schema[nested_col].dataType
    if not isinstance(struct_type, StructType):
        raise TypeError(f"{nested_col} is not a struct column")
    array_fields = [f.name for f in struct_type.fields if isinstance(f.dataType, ArrayType)]
    plain_fields = [f.name for f in struct_type.fields if not isinstance(f.dataType, ArrayType)]
    root_cols = [F.col(c) for c in docs.columns if c != nested_col]
    root_cols += [F.col(nested_col).getField(f).alias(f"{nested_col}__{f}") for f in plain_fields]
    tables = {"root": docs.select(*root_cols)}
    for field in array_fields:
        child = docs.select(
            F.col(id_col).cast("string").alias(parent_col),
            F.posexplode(F.col(nested_col).getField(field)).alias(index_col, "value"),
        )
        tables[f"{nested_col}__{field}"] = child.withColumn(index_col, F.col(index_col).cast("int"))
    return tables


def positional_rows(
    docs: DataFrame,
    spine: Column,
    values: dict[str, Column],
    keep: list[str],
    index_col: str = "list_idx",
    spine_col: str = "spine",
) -> DataFrame:
    """One row per element of the `spine` array, with element `i` of each array in `values`.

    The spine drives: a shorter or NULL value array gives NULL, a longer one is cut. This is
    the same result as joining the child tables of `normalize_nested` on parent id and list
    index, computed without a shuffle.
    """
    exploded = docs.select(*keep, *[v.alias(f"__arr_{k}") for k, v in values.items()],
                           F.posexplode(spine).alias(index_col, spine_col))
    out = [F.col(c) for c in keep] + [F.col(index_col).cast("int").alias(index_col), F.col(spine_col)]
    out += [F.get(F.col(f"__arr_{k}"), F.col(index_col)).alias(k) for k in values]
    return exploded.select(*out)
