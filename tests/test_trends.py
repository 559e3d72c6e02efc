"""Calendar arithmetic of the monthly series, on rows built here (made up)."""

from builders import street_row, write_tables
from incident_analytics.functions.columns import month_from_index, month_index, month_span
from incident_analytics.plans import trends


def test_month_index_round_trip_across_years(spark):
    months = ["2017-01", "2017-12", "2018-01", "2019-06"]
    df = spark.createDataFrame([(m,) for m in months], "m string")
    got = [r[0] for r in df.select(month_from_index(month_index("m") - 1)).collect()]
    assert got == ["2016-12", "2017-11", "2017-12", "2019-05"]
    assert month_span("2017-11", "2018-02") == ["2017-11", "2017-12", "2018-01", "2018-02"]


def test_previous_and_rolling_months_use_the_calendar_not_the_rows(spark, scratch):
    f = "x/2018-01-kelmoor-street.csv"
    rows = [street_row("a", month="2017-11", source=f)] * 2 + [street_row("b", month="2018-01", source=f)] * 3
    rows += [street_row("c", month="2017-12", source="x/2017-12-other-street.csv")]
    folder = write_tables(spark, f"{scratch}/t", rows, [])
    mom = {(r.month, r.districtName): (r.crimes, r.previous, r.change)
           for r in trends.month_over_month_change(spark, folder).collect()}
    assert mom[("2018-01", "kelmoor")] == (3, 0, 3)
    assert mom[("2017-11", "kelmoor")] == (2, 0, 2)
    roll = {(r.month, r.districtName): r.crimes_3m for r in trends.rolling_three_month_counts(spark, folder).collect()}
    assert roll[("2018-01", "kelmoor")] == 5


def test_trend_line_through_a_rising_series(spark, scratch):
    f = "x/2017-01-kelmoor-street.csv"
    rows = []
    for t, m in enumerate(month_span()):
        rows += [street_row(f"k{t}-{i}", month=m, source=f) for i in range(t)]
    folder = write_tables(spark, f"{scratch}/t", rows, [])
    (r,) = trends.monthly_trend_forecast(spark, folder).collect()
    assert abs(r.slope - 1.0) < 1e-9 and abs(r.intercept) < 1e-9 and abs(r.forecast - 24.0) < 1e-9
