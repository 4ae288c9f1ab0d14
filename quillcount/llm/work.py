"""Shared helpers: intermediate tables, Arrow batches of text and whole key groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillcount.session import new_work_dir

LAST_ID = (1 << 63) - 1


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back.

    Later uses read the written table, so they neither recompute it nor
    depend on executors that held parts of it.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_or_last(id_col: str) -> Column:
    """The id as a long; a missing id counts as larger than every other."""
    return F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID))


def keeps_underscored(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let a table have columns that begin with ``_``, as the operator's own helper columns do.

    They carry another name while the operator works on its first table, also
    where an argument names one of them.
    """

    @wraps(operator)
    def run(*args, **kwargs) -> DataFrame:
        at = next(i for i, a in enumerate(args) if isinstance(a, DataFrame))
        taken, names = set(args[at].columns), {}
        for column in args[at].columns:
            if column.startswith("_"):
                names[column] = "own" + column
                while names[column] in taken:
                    names[column] = "own" + names[column]
                taken.add(names[column])
        named = lambda value: names.get(value, value) if isinstance(value, str) else value
        args = [args[at].withColumnsRenamed(names) if i == at else named(a) for i, a in enumerate(args)]
        out = operator(*args, **{key: named(value) for key, value in kwargs.items()})
        return out.withColumnsRenamed({new: old for old, new in names.items()})

    return run


def text_slices(batch: pa.RecordBatch, text: str = "text", max_bytes: int = 1 << 19) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Row slices of a batch with their texts in UTF-8, each of about ``max_bytes``.

    A longer text forms a slice of its own, whole. A null text is empty.
    """
    column = batch.column(batch.schema.get_field_index(text))
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        part = batch.slice(at, upto - at)
        texts = column.slice(at, upto - at).cast(pa.large_binary()).to_pylist()
        yield part, [t or b"" for t in texts]
        at = upto


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no group of equal ``key`` is cut in two.

    Rows must arrive sorted by ``key``. Only the last, unfinished group is
    carried over to the next batch.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(batch.schema.get_field_index(key)).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1], "left"))
        if cut or (held and held[-1].column(batch.schema.get_field_index(key))[0].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = [batch.slice(cut)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)
