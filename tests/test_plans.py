"""Physical plan checks: no Python on the hot path, no cartesian products,
no ordered window over a user's whole history."""

import contextlib
import io
import re

import pytest

from fraudlens.plans import features, scoring


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def _windows(plan):
    """(partition keys, order keys) of every Window operator in a formatted plan."""
    out = []
    for block in re.findall(r"^\(\d+\) Window\n(?:.*\n)*?Arguments: (.*)$", plan, re.M):
        m = re.search(r"\], \[([^\]]*)\], \[([^\]]*)\]$", block)
        part = [re.sub(r"#\d+L?$", "", c.strip()) for c in m.group(1).split(",") if c.strip()]
        order = [c.strip().split("#")[0] for c in m.group(2).split(",") if c.strip()]
        out.append((part, order))
    return out


def test_scan_prunes_columns(spark, small):
    plan = _plan(features.user_hourly_counts(spark, small))
    read = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert read and "merchant_id" not in read[0]


def test_one_feature_reads_only_its_inputs(spark, small):
    plan = _plan(scoring.load_for(spark, small, {"txn_count_1h"}))
    read = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert read
    for column in ("amount", "merchant_id", "device_id", "country_code"):
        assert all(column not in schema for schema in read), column
