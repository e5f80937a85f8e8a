"""Parallel reads: the conditions of the day ranges take each row of a table exactly once."""

import datetime as dt

import duckdb
import pytest

from quoteflow.sources.jdbc import _as_core, day_ranges


@pytest.mark.parametrize("parts", [1, 2, 7, 500])
def test_day_ranges_take_each_row_once(parts):
    con = duckdb.connect()
    con.execute("""CREATE TABLE days AS SELECT TIMESTAMP '2024-02-20' + i * INTERVAL 7 HOUR AS date
                   FROM range(100) r(i) UNION ALL SELECT NULL UNION ALL SELECT TIMESTAMP '1999-01-01'""")
    ranges = day_ranges("date", dt.date(2024, 2, 20), dt.date(2024, 3, 10), parts)
    assert len(ranges) == min(parts, 20)
    taken = " + ".join(f"coalesce(CAST(({r}) AS INT), 0)" for r in ranges)
    assert con.execute(f"SELECT min({taken}), max({taken}), count(*) FROM days").fetchone() == (1, 1, 102)


def test_a_ticker_s_table_becomes_core_history(spark):
    stored = spark.createDataFrame([(5, 1.5)], "DAY_VOLUME int, day_open double")
    row = _as_core(stored, "AAA").first()
    assert (row.ticker, row.day_volume, row.day_open, row.company) == ("AAA", 5, 1.5, None)
