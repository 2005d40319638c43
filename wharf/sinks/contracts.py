"""Column contracts: a declared list of columns and types that a stored result must have."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


class ContractError(TypeError):
    """A result lacks a declared column or has it with another type."""


def enforce_contract(df: DataFrame, contract: Sequence[tuple[str, str]]) -> DataFrame:
    """Check names and types against the declaration; return exactly the declared columns in order.

    Types are compared by their simple names (``bigint``, ``decimal(22,2)``...).
    Extra result columns are dropped.  Nothing is computed: only the schema is read.
    """
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    problems = []
    for name, declared in contract:
        if name not in actual:
            problems.append(f"missing column {name}")
        elif actual[name] != declared.replace(" ", "").lower():
            problems.append(f"{name} is {actual[name]}, declared {declared}")
    if problems:
        raise ContractError("; ".join(problems))
    return df.select(*[F.col(name) for name, _ in contract])
