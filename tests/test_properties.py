"""Tests for cross-job invariants that must hold for any input data."""

import pytest
from pyspark.sql import functions as F

from landfall.plans import discovery, queue
from tests.support import load_tables, values


def test_every_queued_link_is_either_new_or_seen(spark, awkward_dir):
    new, seen = (
        set(values(job(spark, awkward_dir), "url", "display_name"))
        for job in (queue.new_links, queue.seen_links)
    )
    queued = {
        (row["url"], row["display_name"])
        for row in load_tables(awkward_dir)["link_queue"]
    }
    assert new and seen and new | seen == queued and not new & seen


def test_monthly_counts_sum_to_total_discovered_links(spark, awkward_dir):
    [n_links] = (
        discovery.discovery_counts(spark, awkward_dir).agg(F.sum("n_links")).first()
    )
    assert n_links == discovery.discover_links(spark, awkward_dir).count()
