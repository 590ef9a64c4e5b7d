"""The listing as a Spark data source over a made-up service whose odd pages fail at first."""

import json

import pytest

from reeltrack.sources.listing_source import listing_source, read_listing


def _service(fails):
    class Service:
        def __init__(self):
            self.asked = {}

        def get(self, path):
            page = int(path.rpartition("=")[2])
            self.asked[page] = self.asked.get(page, 0) + 1
            if page % 2 and self.asked[page] <= fails:
                return 503, None
            return 200, json.dumps({"results": [{"id": 10 * page + i, "title": f"t{i}", "vote_average": 7} for i in range(2)]})

    return Service


def test_pages_are_read_in_ranges_and_retried(spark):
    spark.dataSource.register(listing_source(_service(fails=2)))
    records = read_listing(spark, 3, 9, pagesPerPartition=3, waitSeconds=0)
    assert records.rdd.getNumPartitions() == 3
    assert [(r.page, r.position, r.id, r.vote_average) for r in records.orderBy("id").collect()] == [
        (p, i, 10 * p + i, 7.0) for p in range(3, 10) for i in range(2)]
    assert read_listing(spark, 5, 5).count() == 2
    assert read_listing(spark, 5, 4).count() == 0


def test_a_page_that_keeps_failing_fails_the_read(spark):
    spark.dataSource.register(listing_source(_service(fails=9)))
    with pytest.raises(Exception, match="page 1 of the listing failed 2 times"):
        read_listing(spark, 1, 2, attempts=2, waitSeconds=0).collect()
