"""Runs of equal keys in sorted batches."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd


def whole_runs(batches: Iterable[pd.DataFrame], by: list[str],
               most: float = math.inf) -> Iterator[pd.DataFrame]:
    """Regroup sorted rows so that no run of equal ``by`` is cut, unless it has ``most`` rows."""
    waiting = None
    for batch in batches:
        rows = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
        if rows.empty:
            continue
        same = (rows[by] == rows[by].iloc[-1]).all(axis=1).to_numpy()
        start = len(rows) - int(same[::-1].argmin()) if not same.all() else 0
        if start == 0 and len(rows) >= most:
            start = len(rows)
        if start:
            yield rows.iloc[:start].reset_index(drop=True)
        waiting = rows.iloc[start:].reset_index(drop=True)
    if waiting is not None and len(waiting):
        yield waiting


def starts_of(rows: pd.DataFrame, by: list[str]) -> np.ndarray:
    """Where the runs of equal ``by`` start in the sorted ``rows``."""
    values = rows[by].to_numpy()
    return np.flatnonzero(np.append(True, (values[1:] != values[:-1]).any(axis=1)))
