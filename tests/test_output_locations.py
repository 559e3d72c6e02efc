"""The output-location guard: writing over or inside the input is refused before any job runs."""

import pytest

from incident_analytics.sources.tables import check_output_location


@pytest.mark.parametrize("out,inp", [
    ("/data/feeds", "/data/feeds"),
    ("/data/feeds/published", "/data/feeds"),
    ("/data", "/data/feeds"),
    ("file:///data/feeds/x", "/data/feeds"),
    ("/data/feeds/../feeds/out", "/data/feeds/"),
    ("s3a://bucket/feeds/out", "s3a://bucket/feeds"),
])
def test_overlapping_outputs_are_refused(out, inp):
    with pytest.raises(ValueError, match="overlaps"):
        check_output_location(out, [inp])


@pytest.mark.parametrize("out,inp", [
    ("/data/feeds-published", "/data/feeds"),
    ("/data/published", "/data/feeds"),
    ("s3a://bucket/published", "s3a://bucket/feeds"),
])
def test_separate_outputs_are_accepted(out, inp):
    check_output_location(out, [inp])
