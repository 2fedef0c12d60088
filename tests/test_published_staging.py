"""Quarantine spreads from parents to children, and what is published passes its checks."""

from __future__ import annotations

import datetime as dt
from roomledger.plans.publishing import publish_checked
from roomledger.plans.staging import stage_hosts, stage_listings, stage_reviews

DAY = dt.datetime(2024, 5, 1)


def test_quarantine_spreads_with_its_reasons(spark, tmp_path):
    hosts = [(1, "Ann", "t", DAY, DAY), (2, None, "f", DAY, DAY), (3, "Future", "t", dt.datetime(2030, 1, 1), DAY)]
    listings = [(10, "u", "Loft", "entire", 2, 1, "80", DAY, DAY), (11, "u", "Loft", "entire", 2, 2, "80", DAY, DAY),
                (12, "u", None, "entire", None, 1, "1.2.3", DAY, DAY), (13, "u", "Loft", "x", 2, 99, "80", DAY, DAY)]
    reviews = [(10, DAY, "Bo", "fine", "good"), (11, DAY, "Bo", "fine", "good"), (12, DAY, None, "fine", None),
               (77, DAY, "Bo", "fine", "good"), (10, DAY, None, "fine", "good")]
    staged = {
        "stg_hosts": stage_hosts(spark.createDataFrame(
            hosts, "id long, name string, is_superhost string, created_at timestamp, updated_at timestamp")),
        "stg_listings": stage_listings(spark.createDataFrame(
            listings, "id long, listing_url string, name string, room_type string, minimum_nights int, host_id long, "
                      "price string, created_at timestamp, updated_at timestamp")),
        "stg_reviews": stage_reviews(spark.createDataFrame(
            reviews, "listing_id long, date timestamp, reviewer_name string, comments string, sentiment string"))}
    target = str(tmp_path)
    assert publish_checked(staged, target) == [("stg_hosts", 3, 1, 2), ("stg_listings", 4, 1, 3), ("stg_reviews", 5, 1, 4)]

    def reasons(name, key):
        rows = spark.read.parquet(f"{target}/quarantined_{name}").collect()
        return sorted((r[key], sorted(r.broken_checks)) for r in rows)
    assert reasons("stg_hosts", "host_id") == [(2, ["host_name not_null"]), (3, ["days_as_host expression"])]
    assert reasons("stg_listings", "listing_id") == [
        (11, ["host_id relationships"]), (12, ["listing_name not_null", "minimum_nights not_null", "price not_null"]),
        (13, ["host_id relationships"])]
    assert reasons("stg_reviews", "listing_id") == [
        (10, ["reviewer_name not_null"]), (11, ["listing_id relationships"]),
        (12, ["listing_id relationships", "reviewer_name not_null"]), (77, ["listing_id relationships"])]
