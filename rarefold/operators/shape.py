"""DataFrame reshaping: rename, cast, flatten, unpivot and union."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StructType

from rarefold.functions.columns import column, columns
from rarefold.functions.numbers import as_double


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Replace the spaces in column names with underscores."""
    return df.toDF(*(name.replace(" ", "_") for name in df.columns))


def cast_columns(
    df: DataFrame, data_type: DataType | str, cols: Sequence[str] | None = None
) -> DataFrame:
    """Cast the given columns (all columns by default) to `data_type`."""
    names = df.columns if cols is None else cols
    return df.withColumns({name: column(name).cast(data_type) for name in names})


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def flatten_structs(df: DataFrame, separator: str = ".") -> DataFrame:
    """Flatten nested structs into top-level columns named by field path. Arrays are unchanged."""

    def iter_leaves(value: Column, data_type: DataType, path: str) -> Iterator[Column]:
        if isinstance(data_type, StructType):
            for field in data_type:
                yield from iter_leaves(
                    value[field.name], field.dataType, path + separator + field.name
                )
        else:
            yield value.alias(path)

    return df.select(
        *(
            leaf
            for field in df.schema
            for leaf in iter_leaves(column(field.name), field.dataType, field.name)
        )
    )


def unwrap_singleton_arrays(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows where every array in `cols` has one element, and replace each with that element."""
    for name in cols:
        df = df.filter(F.size(column(name)) == 1)
    return df.withColumns({name: F.get(column(name), 0) for name in cols})


def unpivot_columns(
    df: DataFrame, cols: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `cols` into rows of `id_cols`, `column_name` and `value`, dropping null values."""
    return _unpivot(df, columns(cols), id_cols)


def unpivot_numeric_columns(
    df: DataFrame, cols: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot like `unpivot_columns`, casting values to double to support mixed numeric types."""
    return _unpivot(df, [as_double(name).alias(name) for name in cols], id_cols)


def aggregate_to_rows(df: DataFrame, agg_structs: Iterable[Column]) -> DataFrame:
    """Evaluate structs of global aggregates in a single scan and return one row per struct."""
    return df.agg(F.array(*agg_structs).alias("records")).select(F.inline("records"))


def union_with_tag(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames with the same columns, prepending `tag_col` with each source's name."""
    tagged_dfs = (
        df.select(F.lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )
    return reduce(lambda acc, df: acc.unionByName(df), tagged_dfs)


def _unpivot(
    df: DataFrame, value_cols: list[Column], id_cols: Sequence[str]
) -> DataFrame:
    unpivoted_df = df.unpivot(columns(id_cols), value_cols, "column_name", "value")
    return unpivoted_df.filter(F.col("value").isNotNull())
