"""Ridge regression on features that lie in a DataFrame.

Each task sums the normal equations of its own rows; the sums, whose size
doesn't depend on the number of rows, are added up row by row of the matrix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SUMS = "row int, sums array<double>"


def vectors(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix; NULL lists aren't allowed."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def add_up(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum of the vectors that the tasks have for one row of the matrix."""
    total = sum(vectors(p.column(1)).sum(axis=0) for p in parts)
    yield pa.RecordBatch.from_pydict({"row": pa.array([key[0].as_py()], pa.int32()), "sums": [total]})


def solve(
    rows: DataFrame, inputs: str, targets: str, expand: Callable[[np.ndarray], np.ndarray], penalty: float
) -> np.ndarray | None:
    """Weights of `expand(inputs)`, one column per target; None if there are no rows.

    `inputs` and `targets` are columns of equally long number lists. A constant
    feature is added at the end. `penalty` is relative to the number of rows.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                x = expand(vectors(part.column(0)))
                x = np.hstack([x, np.ones((len(x), 1))]).astype(np.float64)
                found = x.T @ np.hstack([x, vectors(part.column(1))])
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_pydict({"row": pa.array(range(len(total)), pa.int32()), "sums": list(total)})

    sums = rows.select(inputs, targets).mapInArrow(partial, SUMS).groupBy("row").applyInArrow(add_up, SUMS).collect()
    if not sums:
        return None
    both = np.array([r.sums for r in sorted(sums, key=lambda r: r.row)])
    n = len(both)
    damp = np.full(n, penalty * both[-1, n - 1])
    damp[-1] = 0
    return np.linalg.solve(both[:, :n] + np.diag(damp + 1e-9), both[:, n:])
