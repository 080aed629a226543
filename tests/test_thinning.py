"""Thinned price lines and exact medians against plain versions."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from marketpulse.functions.quantiles import exact_medians
from marketpulse.operators.views import thin_series


def plain_thinning(points, n):
    """The rule written out row by row; ``points`` are (date, close) in order."""
    m = len(points)
    if m <= n:
        return points
    closes = [c for _, c in points]
    special = {closes.index(max(closes)), closes.index(min(closes))}
    groups = [range(1 + i * (m - 2) // (n - 2), (i + 1) * (m - 2) // (n - 2) + 1) for i in range(n - 2)] + [[m - 1]]
    day = [d.toordinal() for d, _ in points]
    kept = [0]
    for group, following in zip(groups, groups[1:]):
        best = [j for j in group if j in special]
        if not best:
            a = kept[-1]
            cx = sum(day[j] for j in following) / len(following)
            cy = sum(closes[j] for j in following) / len(following)
            areas = [round(abs((day[a] - cx) * (closes[j] - closes[a]) - (day[a] - day[j]) * (cy - closes[a])) / 2, 6) for j in group]
            best = [group[areas.index(max(areas))]]
        kept += best
    return [points[j] for j in [*kept, m - 1]]


@pytest.mark.parametrize("n", [3, 10, 37])
def test_lines_keep_their_shape(spark, n):
    rng, lines = random.Random(n), {}
    for ticker, m in (("A", 1), ("B", n), ("C", n + 1), ("D", 300), ("E", 100)):
        start, close = dt.date(2020, 1, 1), 50.0
        lines[ticker] = []
        for i in range(m):
            close += rng.choice([-1.5, 0.25, 1.0, 0.0]) if ticker != "E" else 0
            lines[ticker].append((start + dt.timedelta(i + i // 5 * 2), close))
    rows = [(t, d, c, 1) for t, line in lines.items() for d, c in line]
    rng.shuffle(rows)
    got = thin_series(spark.createDataFrame(rows, "ticker string, date date, close double, volume int"), n).collect()
    for ticker, line in lines.items():
        assert sorted((r.date, r.close) for r in got if r.ticker == ticker) == plain_thinning(line, n)


def test_medians_of_large_and_small_groups(spark):
    rng = random.Random(1)
    values = {g: [rng.randrange(size * 3) for _ in range(size)] for g, size in enumerate((1, 2, 3, 10, 60_001))}
    rows = spark.createDataFrame([(g, v) for g, vs in values.items() for v in [*vs, vs[0], None]], "g int, v long").repartition(5)
    got = {r.g: r["median"] for r in exact_medians(rows, "g", "v").collect()}
    assert got == {g: sorted(set(vs))[(len(set(vs)) + 1) // 2 - 1] for g, vs in values.items()}
    assert exact_medians(rows.where(F.col("g") > 9), "g", "v").count() == 0
