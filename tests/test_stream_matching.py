"""Batches in either order, a stop in the middle and rows that land late, against one pass."""

from __future__ import annotations

import datetime as dt

import pytest

from leadlens.session import scratch_path
from leadlens.sources import schemas
from leadlens.sources.extracts import read_extracts
from leadlens.streaming import matching

DAY = dt.date(2026, 3, 1)


def touch(who, seq, day, landed, source="google"):
    return (who, seq, str(DAY + dt.timedelta(day)), source, "cpc", None, dt.datetime(2026, 3, 1) + dt.timedelta(landed))


def lead(who, day, landed):
    return (who, 1, str(DAY + dt.timedelta(day)), "google", "cpc", None, 1, None, None, dt.datetime(2026, 3, 1) + dt.timedelta(landed))


# The hottest prospect's touches, re-sends, rows too late and rows just in time.
TOUCHES = [
    [touch("a", 1, 0, 1), touch("a", 1, 0, 2, "bing"), touch("b", 1, 0, 90), touch("c", 1, 0, 91), touch("d", 1, 400, 95)],
    [touch("a", 1, 0, 96, "bing"), touch("a", 2, 31, 97), touch("e", 1, 50, 139)],
    [touch("z", 1, 300, 300)],
]
LEADS = [[lead("a", 30, 40), lead("a", 30, 41), lead("b", 30, 45)], [lead("c", 5, 50), lead("d", 420, 60), lead("e", 60, 150)], [lead("a", 31, 121), lead("z", 299, 299)]]
EXPECTED = {("a", 1, 30), ("b", 1, 30), ("d", 1, 20), ("a", 2, 0), ("e", 1, 10)}


@pytest.mark.parametrize("order", [1, -1])
def test_matches_do_not_depend_on_batches(spark, small_dir, order, monkeypatch):
    base = scratch_path(spark, "landing")
    mapping = read_extracts(spark, small_dir).channel_mapping
    spark.createDataFrame([], schemas.TOUCHPOINTS).coalesce(1).write.parquet(f"{base}/touches/0")
    spark.createDataFrame([], schemas.CRM_LEAD_TIMELINE).coalesce(1).write.parquet(f"{base}/leads/0")
    steps = [(t, x) for t, x in zip(TOUCHES, LEADS)] if order > 0 else [([], x) for x in LEADS] + [(t, []) for t in TOUCHES]

    def run():
        query = matching.start_touch_lead_match(spark, f"{base}/touches/*", f"{base}/leads/*", mapping, f"{base}/out")
        query.awaitTermination()
        return query.exception()

    for i, (touches, leads) in enumerate(steps):
        for name, rows, schema in (("touches", touches, schemas.TOUCHPOINTS), ("leads", leads, schemas.CRM_LEAD_TIMELINE)):
            if rows:
                spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{base}/{name}/{i + 1}")
        if i == 1:
            with monkeypatch.context() as patch:
                patch.setattr(matching, "commit_version", lambda *_: 1 / 0)
                with pytest.raises(Exception, match="ZeroDivision"):
                    run()
        assert run() is None
    found = [(r.prospect_id, r.touch_seq, r.days_before_lead) for r in matching.matched_touches(spark, f"{base}/out").collect()]
    assert sorted(found) == sorted(EXPECTED)
    if order > 0:
        last = max(matching.committed_versions(spark, f"{base}/out"))
        assert spark.read.parquet(f"{base}/out/kept/{last}/touches").where("prospect_id in ('a', 'b')").count() == 0
