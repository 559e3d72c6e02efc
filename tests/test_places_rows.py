"""Place jobs on small tables built here (all rows made up for the test)."""

from builders import street_row, write_tables
from incident_analytics.plans import places


def test_grid_cells_floor_negative_coordinates(spark, scratch):
    rows = [street_row("a", lat="51.56", lon="-0.01"), street_row("b", lat="51.50", lon="-0.10"),
            street_row("c", lat="51.59", lon="-0.0001"), street_row("d", lat=None, lon="1.0")]
    folder = write_tables(spark, f"{scratch}/t", rows, [])
    got = {(r.cell_lat, r.cell_lon): r.rows for r in places.grid_cell_counts(spark, folder).collect()}
    assert got == {(51.5, -0.1): 3}


def test_top_places_break_ties_by_name_and_skip_missing(spark, scratch):
    f = "x/2018-09-k-street.csv"
    rows = [street_row(str(i), source=f, location=loc) for i, loc in enumerate(
        ["B", "B", "A", "A", "C", "D", "E", "F", None, None, None])]
    folder = write_tables(spark, f"{scratch}/t", rows, [])
    got = [(r.location, r.rows, r.rank) for r in
           places.top_locations_per_district(spark, folder).orderBy("rank").collect()]
    assert got == [("A", 2, 1), ("B", 2, 2), ("C", 1, 3), ("D", 1, 4), ("E", 1, 5)]
