"""Deliveries appended once, and the nowcast against a triangle worked out by hand.  All rows are made up for these tests."""

from datetime import date, datetime, timezone

import pytest

from compare import diff
from martwright.plans.deliveries import deliver, incident_deliveries_append, nowcast, read_deliveries
from martwright.sources.tables import read_table


def test_table_equals_the_incidents_and_reruns_write_nothing(spark, sf0001, scratch):
    first = incident_deliveries_append(spark, sf0001, f"{scratch}/table").collect()
    files = set(read_deliveries(spark, f"{scratch}/table").inputFiles())
    assert incident_deliveries_append(spark, sf0001, f"{scratch}/table").collect() == first
    stored = read_deliveries(spark, f"{scratch}/table")
    assert set(stored.inputFiles()) == files
    assert not diff(stored.drop("delivery").collect(), read_table(spark, sf0001, "incidents").collect())


def test_failed_delivery_leaves_no_rows(spark, sf0001, scratch):
    rows = read_table(spark, sf0001, "incidents").filter("received_at < '2016-01-01'").repartition(4)
    first, second = rows.filter("received_at < '2015-07-01'"), rows.filter("received_at >= '2015-06-01'")
    months = [f"2015-{m:02d}-01" for m in range(1, 13)]
    assert deliver(first, f"{scratch}/table") == months[:6]
    # One of the tasks fails after others have written their files.
    with pytest.raises(Exception, match="broken off"):
        deliver(second.filter("id % 50 <> 0 or raise_error('broken off') is null"), f"{scratch}/table")
    assert read_deliveries(spark, f"{scratch}/table").count() == first.count()
    assert deliver(second, f"{scratch}/table") == months[6:] and deliver(rows, f"{scratch}/table") == []
    assert not diff(read_deliveries(spark, f"{scratch}/table").drop("delivery").collect(), rows.collect())


def test_nowcast_equals_a_triangle_by_hand(spark):
    def report(k, month, received, day=5):
        return k, datetime(*received, 12, tzinfo=timezone.utc), date(2019, month, day)

    # Reports by delay in months: October 2, 1, 1; November 3, 1; December 4; one of December and one of November came in 2020.
    rows = [report(1, 10, (2019, 10, 9)), report(2, 10, (2019, 10, 31)), report(3, 10, (2019, 11, 1)), report(4, 10, (2019, 12, 31)),
            report(5, 11, (2019, 11, 6)), report(6, 11, (2019, 11, 7)), report(7, 11, (2019, 11, 8)), report(8, 11, (2019, 12, 1)),
            report(9, 12, (2019, 12, 6)), report(10, 12, (2019, 12, 6)), report(11, 12, (2019, 12, 7)), report(12, 12, (2019, 12, 8)),
            report(13, 12, (2020, 1, 1)), report(14, 11, (2020, 3, 1)),
            report(1, 10, (2019, 12, 9)), report(9, 11, (2020, 1, 9)), (15, datetime(2019, 5, 5, tzinfo=timezone.utc), None)]
    found = nowcast(spark.createDataFrame(rows, "id long, received_at timestamp, date date")).orderBy("month").collect()
    after_one, after_two = (3 + 4) / (2 + 3), 4 / 3
    assert [(r.month.month, r.reported, r.arrived_later) for r in found] == [(10, 4, 0), (11, 4, 1), (12, 4, 1)]
    assert [r.expected for r in found] == pytest.approx([4, 4 * after_two, 4 * after_one * after_two])
