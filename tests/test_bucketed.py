"""Jobs on the bucketed table layout give the same results with fewer shuffles."""

import contextlib
import io
import uuid

import pytest

from ledgerflow import jobs
from ledgerflow.sources.tables import write_bucketed_tables
from tests.compare import rows_of_spark, assert_same_rows


def exchanges(df) -> int:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue().count("Exchange hashpartitioning")


@pytest.fixture(scope="module")
def bucketed(spark, sf001, tmp_path_factory):
    db = "lf_" + uuid.uuid4().hex[:8]
    location = str(tmp_path_factory.mktemp("warehouse"))
    return write_bucketed_tables(spark, sf001, db, buckets=8, location=location)


@pytest.mark.parametrize("job", [jobs.contact_line_counts, jobs.order_line_order_join,
                                 jobs.orphan_order_lines, jobs.current_addresses,
                                 jobs.address_history_scd2])
def test_same_results(spark, sf001, bucketed, job):
    assert_same_rows(rows_of_spark(job(spark, bucketed)), rows_of_spark(job(spark, sf001)))


def test_fewer_shuffles(spark, sf001, bucketed):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plain = exchanges(jobs.order_line_order_join(spark, sf001))
        co_located = exchanges(jobs.order_line_order_join(spark, bucketed))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plain == 2 and co_located == 0
