"""The database reader splits its work; a stand-in records what is asked of the database."""

import datetime

import pytest

from contrail.sources import jdbc


class Reader:
    """Made up for this test: keeps the options and answers the range query."""

    def __init__(self, bounds: tuple):
        self.bounds, self.asked = bounds, {}

    @property
    def read(self):
        return Reader(self.bounds)

    def format(self, kind: str):
        assert kind == "jdbc"
        return self

    def options(self, **options):
        self.asked |= options
        return self

    def option(self, name: str, value: str):
        return self.options(**{name: value})

    def load(self):
        return self

    def first(self) -> tuple:
        assert self.asked["query"] == "SELECT MIN(day) AS low, MAX(day) AS high FROM t"
        return self.bounds


@pytest.mark.parametrize("split_by,bounds,expected", [
    (None, (), {}), ("day", (None, None), {}),
    ("day", (datetime.date(2019, 1, 1), datetime.date(2023, 12, 31)),
     {"partitionColumn": "day", "lowerBound": "2019-01-01", "upperBound": "2023-12-31", "numPartitions": "4"})])
def test_ranges_are_looked_up_and_split(split_by, bounds, expected):
    found = jdbc.read(Reader(bounds), "jdbc:x", "t", {"user": "u"}, split_by, partitions=4)
    assert found.asked == {"url": "jdbc:x", "user": "u", "dbtable": "t"} | expected
