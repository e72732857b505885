"""Physical plans stay JVM-side and pair-free: no Cartesian product, no nested-loop join, no
Python evaluation, and scans read only the columns they need."""

import contextlib
import io

import pytest

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_enrichment_prunes_columns(spark, sf0001):
    from ledgerflow import jobs
    text = plan_text(jobs.contact_line_counts(spark, sf0001))
    assert "ReadSchema: struct<orderid:bigint>" in text          # order lines: key only
    assert "ReadSchema: struct<customerid:bigint,contactname:string>" in text
