"""Array functions: typed construction, append and order-keeping concatenation."""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def array_construct(inputs: list[Column | str], data_type: T.DataType | str = "string") -> Column:
    """A typed array of the inputs in order (NULL inputs stay NULL elements); empty when no inputs."""
    if isinstance(data_type, str):
        return F.array(*[_col(c) for c in inputs]).cast(f"array<{data_type}>")
    return F.array(*[_col(c) for c in inputs]).cast(T.ArrayType(data_type, True))


def array_append(array: Column | str, element: Column | str) -> Column:
    """The array with one element added at the end (a NULL element is kept)."""
    return F.array_append(_col(array), _col(element))


def array_concat(first: Column | str, second: Column | str) -> Column:
    """Concatenation keeping order and duplicates (unlike ``array_union``)."""
    return F.concat(_col(first), _col(second))
