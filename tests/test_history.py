"""Earlier values of bars, missing days and unnamed files over small made-up rows."""

from datetime import date, datetime

from barflow.operators.history import bar_versions, name_files, trading_gaps

VALUES = "Open double, High double, Low double, Close double, AdjClose double, Volume long"


def _bar(close):
    return (1.0, 2.0, 0.5, close, close, 10)


def _day(k):
    return date(2024, 1, k)


def test_versions_follow_corrections_and_returns(spark):
    def at(k):
        return datetime(2024, 2, k)

    # Landed out of order; a repeat starts no span, and of one delivery the last line of the last file counts.
    lines = [("X", _day(2), *_bar(close), at(k), key, line) for close, k, key, line in [
        (3.0, 4, "a", 1), (1.0, 1, "a", 1), (1.0, 2, "b", 1), (2.0, 3, "b", 1), (9.0, 3, "a", 7), (1.0, 5, "c", 2), (1.0, 5, "c", 2)]]
    table = spark.createDataFrame(lines, f"StockName string, Date date, {VALUES}, file_time timestamp, file_key string, line_no long")
    spans = sorted((r["valid_from"], r["valid_to"], r["Close"]) for r in bar_versions(table).collect())
    assert spans == [(at(1), at(3), 1.0), (at(3), at(4), 2.0), (at(4), at(5), 3.0), (at(5), None, 1.0)]


def test_gaps_count_trading_days_and_damaged_lines(spark):
    own = [("X", _day(k)) for k in (2, 3, 5, 9)] + [("Y", _day(k)) for k in (2, 3, 4, 5, 6, 8)] + [("Z", _day(4))]
    damaged = [("X", _day(4)), ("X", _day(7)), ("X", _day(8)), ("X", _day(5)), ("X", _day(8)), ("Z", _day(2)), ("W", _day(3))]
    schema = "StockName string, Date date"
    rows = trading_gaps(spark.createDataFrame(own, schema), spark.createDataFrame(damaged, schema)).collect()
    assert sorted(map(tuple, rows)) == [("X", _day(4), _day(4), 1, 1), ("X", _day(6), _day(8), 2, 1)]


def test_files_are_named_by_their_prices(spark):
    known = [("X", _day(k), *_bar(float(k))) for k in (2, 3, 4)] + [("Y", _day(k), *_bar(float(k))) for k in (4, 5)]
    lines = [("one", None, _day(k), *_bar(float(k))) for k in (2, 3, 4, 8)] + [
        ("tie", None, _day(4), *_bar(4.0)), ("none", None, _day(9), *_bar(4.0)), ("named", "X", _day(2), *_bar(2.0)),
        ("named", None, _day(3), *_bar(3.0)), ("one", None, None, *_bar(1.0))]
    bars, unnamed = name_files(spark.createDataFrame(lines, f"file_key string, StockName string, Date date, {VALUES}"),
                               spark.createDataFrame(known, f"StockName string, Date date, {VALUES}"))
    assert sorted((r["file_key"], r["StockName"], r["Date"].day) for r in bars.collect()) == [("one", "X", k) for k in (2, 3, 4, 8)]
    assert sorted(r["file_key"] for r in unnamed.collect()) == ["none", "tie"]
