"""Customer segments, and the time machines spend on networks."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from parley.operators import segments
from parley.plans import features


def test_customers_of_a_segment_rank_alike(spark, data_root):
    rows = features.customer_segments(spark, str(data_root / "sf0.1")).collect()
    assert len(rows) >= 100 and {r["segment"] for r in rows} == set(range(5))
    measures = np.array([[r[m] for m in segments.MEASURES] for r in rows], float)
    shares = np.stack([[(c < v).mean() + (c == v).mean() / 2 for v in c] for c in measures.T], axis=1)
    segment = np.array([r["segment"] for r in rows])
    within = sum(((shares[segment == s] - shares[segment == s].mean(axis=0)) ** 2).sum() for s in range(5))
    assert within <= 0.35 * ((shares - shares.mean(axis=0)) ** 2).sum()


def test_measures_of_customers(spark):
    day = lambda d: dt.datetime(2011, 3, d, 12)
    lines = [("1", 2, day(1), 1.5, 7.0), ("1", 1, day(1), 1.0, 7.0), ("C2", -1, day(4), 1.5, 7.0), ("3", 1, day(9), 1.0, None), ("C4", -1, day(2), 2.0, 8.0)]
    table = spark.createDataFrame(lines, "InvoiceNo string, Quantity int, InvoiceDate timestamp, UnitPrice double, CustomerID double")
    assert {tuple(r) for r in segments.purchase_measures(table).collect()} == {(7.0, 5, 1, 2.5), (8.0, 7, 0, -2.0)}
    assert segments.customer_segments(table.limit(0)).count() == 0
