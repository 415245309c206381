from datetime import date, datetime, timedelta, timezone

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.rows import at
from wattweave.period import EARLIEST, Period, format_hour, to_utc


def test_to_utc_treats_naive_timestamps_as_utc_and_converts_aware_ones():
    assert to_utc("2022-01-01 05:00") == at(5)
    assert to_utc(date(2022, 1, 2)) == at(day=1)
    assert to_utc(datetime(2022, 1, 1, 7, tzinfo=timezone(timedelta(hours=2)))) == at(5)


@pytest.mark.parametrize("moment", [at(13), EARLIEST])
def test_format_hour_round_trips(moment):
    assert to_utc(format_hour(moment)) == moment


@pytest.mark.parametrize("bounds", [(at(0.5), at(2)), (at(2), at(1))])
def test_period_rejects_partial_hours_and_reversed_bounds(bounds):
    with pytest.raises(ValueError):
        Period(*bounds)


def test_period_end_is_exclusive():
    evening = Period(at(23), at(day=1))
    assert evening.days() == [date(2022, 1, 1)]
    assert not evening.has_midnight()
    assert Period.hour(at(day=1)).has_midnight()
    assert Period(at(23), at(25)).whole_days() == Period(at(), at(day=2))


def test_trailing_days_start_at_midnight():
    assert Period.hour(at(5, 9)).with_trailing_days(7) == Period(at(day=2), at(6, 9))


@given(st.integers(0, 100), st.integers(1, 100))
def test_period_days_match_dates_of_its_hours(start, n_hours):
    period = Period(at(start), at(start + n_hours))
    hours = [at(start + n) for n in range(n_hours)]
    assert period.days() == sorted({hour.date() for hour in hours})
    assert period.has_midnight() == any(hour.hour == 0 for hour in hours)
