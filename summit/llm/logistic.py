"""Small logistic models, fitted on a bounded sample of labelled documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, id_col: str = "doc_id", seed: int = 5) -> DataFrame:
    """``docs`` with their labels, for at most ``rows`` labelled ids chosen by hash.

    At most ``rows`` labels are broadcast. Labels must not share other column names with ``docs``.
    """
    chosen = labels.where(F.col(id_col).isNotNull()).dropDuplicates([id_col]).orderBy(F.xxhash64(F.lit(seed), id_col), id_col).limit(rows)
    return docs.join(F.broadcast(chosen), id_col)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-6, 1 - 1e-6)
    return np.log(p / (1 - p))


def fit(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 12) -> np.ndarray:
    """Weights of a ridge-penalised logistic model by Newton steps; the last one is the constant."""
    x = np.column_stack([x, np.ones(len(x))])
    share = (y.sum() + 0.5) / (len(y) + 1)
    weights = np.zeros(x.shape[1])
    weights[-1] = logit(share)
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(steps):
        p = sigmoid(x @ weights)
        slope = x.T @ (p - y) + penalty * weights
        curve = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(penalty)
        change = np.linalg.solve(curve, slope)
        weights -= change * min(1.0, 5 / max(np.abs(change).max(), 1e-12))
        if np.abs(change).max() < 1e-4:
            break
    return weights


def predict(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return sigmoid(x @ weights[:-1] + weights[-1])


def flat_lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and the row of each."""
    lists = column.combine_chunks()
    lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
    sizes = np.diff(lists.offsets.to_numpy())
    return lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), sizes)
