"""Hand-sized cases with known answers: frames, calendar weeks, casting, keys."""

import datetime as dt
import math


from pyspark.sql import functions as F

from barflow.operators import clean, periods, rolling
from barflow.schemas import BAR_SCHEMA


def _bars(spark, rows):
    return spark.createDataFrame(rows, BAR_SCHEMA)


def _ramp(spark):
    start = dt.date(2020, 1, 1)
    rows = [("RAMP", start + dt.timedelta(days=i - 1), 1.0, 1.0, 1.0, float(i), 1.0, 100) for i in range(1, 251)]
    rows += [("SHORT", start + dt.timedelta(days=i), 1.0, 1.0, 1.0, float(i), 1.0, 100) for i in range(19)]
    return _bars(spark, rows)


def test_ramp_trailing_means(spark):
    out = {
        (r["StockName"], r["Close"]): r
        for r in rolling.rolling_avg(_ramp(spark)).collect()
    }
    expect = {19: (None, None, None), 20: (10.5, None, None), 21: (11.5, None, None),
              50: (40.5, 25.5, None), 200: (190.5, 175.5, 100.5), 250: (240.5, 225.5, 150.5)}
    for i, (m20, m50, m200) in expect.items():
        r = out[("RAMP", float(i))]
        assert (r["Close_ma20"], r["Close_ma50"], r["Close_ma200"]) == (m20, m50, m200), i
        assert r["Volume_ma20"] == (None if m20 is None else 100.0)
    short = [r for k, r in out.items() if k[0] == "SHORT"]
    assert len(short) == 19
    assert all(r["Close_ma20"] is None and r["Close_ma200"] is None for r in short)


def test_ramp_inclusive_frames(spark):
    out = {r["Close"]: r for r in rolling.rolling_avg_inclusive(_ramp(spark)).collect() if r["StockName"] == "RAMP"}
    assert out[20.0]["Close_inc20"] is None
    assert out[21.0]["Close_inc20"] == 11.0
    assert (out[50.0]["Close_inc20"], out[50.0]["Close_inc50"]) == (40.0, None)
    assert (out[200.0]["Close_inc50"], out[200.0]["Close_inc200"]) == (175.0, None)
    assert (out[250.0]["Close_inc20"], out[250.0]["Close_inc50"], out[250.0]["Close_inc200"]) == (240.0, 225.0, 150.0)


def test_blocks_do_not_change_means(spark):
    """Small blocks force many halo groups; the means must not change."""
    bars = _ramp(spark)
    positioned = rolling.bar_positions(bars)
    small = rolling.rolling_means(positioned, rolling.ma_spans(), block=200).drop("pos")
    big = rolling.rolling_avg(bars)
    assert small.exceptAll(big).count() == 0 and big.exceptAll(small).count() == 0


def test_same_day_bars_are_separate_positions(spark):
    d = dt.date(2021, 1, 4)
    rows = [("X", d + dt.timedelta(days=i // 2), 1.0, 1.0, 1.0, float(i), 1.0, 1) for i in range(40)]
    out = rolling.rolling_avg(_bars(spark, rows), (20,)).orderBy("Date", "Close").collect()
    assert out[18]["Close_ma20"] is None
    assert out[19]["Close_ma20"] == sum(range(20)) / 20


def _calendar_bars(spark):
    rows = [
        ("A", dt.date(2020, 12, 31), 1.0, 1.0, 1.0, 10.0, 1.0, 1),
        ("A", dt.date(2021, 1, 1), 1.0, 1.0, 1.0, 20.0, 1.0, 1),
        ("A", dt.date(2021, 1, 3), 1.0, 1.0, 1.0, 30.0, 1.0, 1),
        ("A", dt.date(2021, 1, 4), 1.0, 1.0, 1.0, 40.0, 1.0, 1),
        ("A", dt.date(2021, 3, 31), 1.0, 1.0, 1.0, 50.0, 1.0, 1),
        ("A", dt.date(2021, 4, 1), 1.0, 1.0, 1.0, 60.0, 1.0, 1),
    ]
    return _bars(spark, rows)


def test_sunday_weeks(spark):
    weeks = {r["Date"]: r["Week"] for r in periods.bar_calendar(_calendar_bars(spark)).collect()}
    assert weeks[dt.date(2020, 12, 31)] == 52
    assert weeks[dt.date(2021, 1, 1)] == 0
    assert weeks[dt.date(2021, 1, 3)] == 1 and weeks[dt.date(2021, 1, 4)] == 1
    assert weeks[dt.date(2021, 3, 31)] == 13 and weeks[dt.date(2021, 4, 1)] == 13


def test_labelled_report(spark):
    out = periods.avg_grouping_sets(_calendar_bars(spark)).collect()
    by_level = {}
    for r in out:
        by_level.setdefault(r["Averages"], []).append(r)
    assert {k: len(v) for k, v in by_level.items()} == {"YEARLY": 2, "QUARTERLY": 3, "MONTHLY": 4, "WEEKLY": 5}
    get = lambda level, **k: [r for r in by_level[level] if all(r[a] == b for a, b in k.items())]
    assert get("YEARLY", Year=2021)[0]["avg_Close"] == 40.0
    assert get("QUARTERLY", Year=2021, Quarter=1)[0]["avg_Close"] == 35.0
    assert get("MONTHLY", Year=2021, Month=1)[0]["avg_Close"] == 30.0
    assert get("WEEKLY", Year=2021, Week=1)[0]["avg_Close"] == 35.0
    assert sorted(r["avg_Close"] for r in get("WEEKLY", Year=2021, Week=13)) == [50.0, 60.0]
    union = periods.avg_union_all(_calendar_bars(spark))
    labelled = periods.avg_grouping_sets(_calendar_bars(spark)).drop("Averages")
    assert union.exceptAll(labelled).count() == 0 and labelled.exceptAll(union).count() == 0


def test_null_dates_keep_their_level_label(spark):
    rows = [("A", None, 1.0, 1.0, 1.0, 5.0, 1.0, 1), ("A", dt.date(2021, 1, 4), 1.0, 1.0, 1.0, 7.0, 1.0, 1)]
    out = periods.avg_grouping_sets(_bars(spark, rows)).collect()
    nulls = sorted(r["Averages"] for r in out if r["Year"] is None)
    assert nulls == ["MONTHLY", "QUARTERLY", "WEEKLY", "YEARLY"]


def test_bar_cast_spellings(spark):
    # Made-up raw rows covering every spelling a feed uses, plus broken values.
    raw = spark.createDataFrame(
        [
            ("2021-01-04", "A", "1.5", "57.230000", " 2 ", "NaN", "1.0", "100.0"),
            ("2021-01-04 10:00:00", "A", "1.5", "1", "1", "1", "1", "100"),
            ("2021-01-04T00:00:00", "A", "NA", "null", "", None, "x1", "1.5"),
            ("2021-02-30", "A", "1", "1", "1", "1", "1", "100"),
            ("01/04/2021", "A", "1", "1", "1", "1", "1", ""),
        ],
        "Date string, StockName string, Open string, High string, Low string, Close string, AdjClose string, Volume string",
    )
    out = clean.bars_cast(raw).collect()
    assert out[0]["Date"] == dt.date(2021, 1, 4) and out[0]["Open"] == 1.5 and out[0]["High"] == 57.23
    assert out[0]["Low"] == 2.0 and math.isnan(out[0]["Close"]) and out[0]["Volume"] == 100
    assert out[1]["Date"] == dt.date(2021, 1, 4) and out[1]["Volume"] == 100
    assert out[2]["Date"] == dt.date(2021, 1, 4)
    assert [out[2][c] for c in ("Open", "High", "Low", "Close", "AdjClose", "Volume")] == [None] * 6
    assert out[3]["Date"] is None and out[4]["Date"] is None and out[4]["Volume"] is None
    kept = clean.bars_drop_missing(clean.bars_cast(raw)).count()
    assert kept == 1


def test_cleaning_keeps_revisions_and_drops_copies(spark):
    d = dt.date(2021, 1, 4)
    raw = spark.createDataFrame(
        [("2021-01-04", "A", "1", "1", "1", "1", "1", "1"), ("2021-01-04", "A", "1.0", "1", "1", "1", "1", "1.0"),
         ("2021-01-04", "A", "1", "1", "1", "2", "1", "1"), ("2021-01-04", "a", "1", "1", "1", "1", "1", "1")],
        "Date string, StockName string, Open string, High string, Low string, Close string, AdjClose string, Volume string",
    )
    out = clean.bars_clean(raw).collect()
    assert len(out) == 3
    assert {(r["StockName"], r["Close"]) for r in out} == {("A", 1.0), ("A", 2.0), ("a", 1.0)}
    assert all(r["Date"] == d for r in out)


def test_rejects_name_first_bad_field(spark):
    raw = spark.createDataFrame(
        [("f", 2, "2021-01-04", None, "1", "1", "1", "NA", "1", "1"),
         ("f", 2, "2021-01-04", None, "1", "1", "1", "NA", "1", "1"),
         ("f", 3, "2021-01-04", "A", "1", "1", "1", "1", "1", ""),
         ("f", 4, "2021-01-04", "A", "1", "1", "1", "1", "1", "5")],
        "file_key string, line_no long, Date string, StockName string, Open string, High string, Low string, "
        "Close string, AdjClose string, Volume string",
    )
    out = {(r["line_no"], r["reason"]) for r in clean.bars_rejected(raw).collect()}
    assert out == {(2, "StockName"), (3, "Volume")}


def test_exact_means_do_not_depend_on_order(spark):
    prices = [0.1, 0.2, 0.3, 1e-6, 12345.678901, 0.7] * 5
    rows = [("P", dt.date(2021, 1, 1) + dt.timedelta(days=i), p, p, p, p, p, 1) for i, p in enumerate(prices)]
    bars = _bars(spark, rows)
    a = rolling.rolling_avg(bars.repartition(7), (20,)).orderBy("Date").collect()
    b = rolling.rolling_avg(bars.coalesce(1), (20,)).orderBy("Date").collect()
    assert [r["Close_ma20"] for r in a] == [r["Close_ma20"] for r in b]


def test_symbol_results_do_not_depend_on_other_symbols(spark, sf001):
    from barflow.plans.bars import clean_bars

    bars = clean_bars(spark, sf001)
    everything = rolling.rolling_avg(bars)
    for sym in [r["StockName"] for r in bars.groupBy("StockName").count().orderBy("count").collect()[-2:]]:
        alone = rolling.rolling_avg(bars.where(F.col("StockName") == sym))
        mine = everything.where(F.col("StockName") == sym)
        assert alone.count() == mine.count() > 0
        assert alone.exceptAll(mine).count() == 0
