"""Exact best inner products from columns of numbers, dimension by dimension."""

from __future__ import annotations

import numpy as np

from ledgerlens.session import ship_by_value

FIRST_DIMENSIONS = 4  # dimensions read before the first look at the bounds; each later step doubles them


def best_in_windows(columns: np.ndarray, low: np.ndarray, high: np.ndarray, query: np.ndarray,
                    windows: list[tuple[float, float]], most: int, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of ``rows``, all that can be among the ``most`` best of a window, with their inner products.

    ``columns`` holds one dimension per line, ``low`` and ``high`` each dimension's
    smallest and largest value.  Dimensions are read in descending order of the
    query's magnitude.  What the unread ones can still add or take bounds each
    row's product: a row goes once it can't reach any window, or once ``most`` other
    rows of the window are sure to stay ahead of it.
    """
    order = np.argsort(-np.abs(query), kind="stable")
    ends = np.stack([query * low, query * high])[:, order]
    least = np.append(np.cumsum(ends.min(axis=0)[::-1])[::-1], 0)
    largest = np.append(np.cumsum(ends.max(axis=0)[::-1])[::-1], 0)
    known, at, step = np.zeros(len(rows), columns.dtype), 0, FIRST_DIMENSIONS
    while len(rows) and at < len(order):
        read = order[at:at + step]
        part = columns[read] if len(rows) == columns.shape[1] else columns[read[:, None], rows]
        known = known + query[read] @ part
        at, step = at + len(read), 2 * step
        under, over = known + least[at], known + largest[at]
        useful = np.zeros(len(rows), bool)
        for lowest, highest in windows:
            fits = (over >= lowest) & (under <= highest)
            sure = under[(under >= lowest) & (over <= highest)]
            if len(sure) >= most:
                fits &= over >= np.partition(sure, len(sure) - most)[len(sure) - most]
            useful |= fits
        rows, known = rows[useful], known[useful]
    return rows, known


ship_by_value(__name__)
