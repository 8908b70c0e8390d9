"""Writing rows to an outside keyed store through prepared statements.

Rows are hash-partitioned on the store's key, so all writes to one key go
through one task, in write order; each task opens one client, prepares the
statement once, executes it per row and records the row's outcome. A row
that fails is reported and the task goes on; the client is closed in every
case. The result is a table of outcomes, one per row.

:func:`check_rows` tells beforehand, without a client, which rows a store's column
types would refuse.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import TYPE_CHECKING, Any, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

if TYPE_CHECKING:
    import pandas as pd

OUTCOME_FIELDS = "ok boolean, error string"


class Session(Protocol):
    """What the sink needs from a store client (a CQL session has this shape)."""

    def prepare(self, statement: str) -> Any: ...

    def execute(self, prepared: Any, values: tuple) -> Any: ...

    def shutdown(self) -> None: ...


def _writer(factory: Callable[[], Session], statement: str, columns: list[str]):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        session = factory()
        try:
            prepared = session.prepare(statement)
            for batch in batches:
                ok, errors = [], []
                for values in batch[columns].itertuples(index=False, name=None):
                    try:
                        session.execute(prepared, values)
                        ok.append(True)
                        errors.append(None)
                    except Exception as exc:  # one bad row must not stop the others
                        ok.append(False)
                        errors.append(f"{type(exc).__name__}: {exc}")
                out = batch.copy()
                out["ok"] = ok
                out["error"] = errors
                yield out
        finally:
            session.shutdown()
    return write


def write_rows(df: DataFrame, factory: Callable[[], Session], statement: str,
               columns: Sequence[str], keys: Sequence[str],
               order: Sequence[str] = ()) -> DataFrame:
    """Execute ``statement`` once per row with ``columns`` bound, in ``order``
    within each key; return the rows with ``ok`` and ``error`` added."""
    columns = list(columns)
    spread = df.repartition(*[F.col(k) for k in keys])
    if order:
        spread = spread.sortWithinPartitions(*keys, *order)
    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in df.schema.fields)}, {OUTCOME_FIELDS}"
    return spread.mapInPandas(_writer(factory, statement, columns), schema)


def check_rows(df: DataFrame, types: Mapping[str, str], keys: Sequence[str]) -> DataFrame:
    """Add ``ok`` and ``error``: whether every column of ``types`` fits its type and no key is null."""
    problem = F
    for name, kind in types.items():
        value = F.col(name)
        if name in keys:
            problem = problem.when(value.isNull(), f"{name} is null")
        problem = problem.when(value.isNotNull() & value.try_cast(kind).isNull(), f"{name} is no {kind}")
    error = problem.otherwise(F.lit(None).cast("string"))
    return df.withColumn("error", error).withColumn("ok", F.col("error").isNull()).select(
        *df.columns, "ok", "error")
