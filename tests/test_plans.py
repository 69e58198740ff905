"""Physical plans: built-in expressions stay on the JVM, filters reach the scan, windows are partitioned."""

import re

import pytest

from rivulet.plans import ads, behavior, events, pairs, profiles, text, trades

JVM_ONLY = [
    ("item_window_counts", behavior.item_window_counts_job),
    ("group_collapse_repeats", behavior.group_collapse_repeats_job),
    ("idle_timeout_count", behavior.idle_timeout_count_job),
    ("join_full", ads.join_full),
    ("retract_changelog", ads.retract_changelog_job),
    ("session_window_sums", trades.session_window_sums_job),
    ("tumbling_top_n", trades.tumbling_top_n_job),
    ("running_word_count", text.running_word_count_job),
    ("token_sequence", text.token_sequence),
    ("count_window_clicks", events.count_window_clicks_job),
    ("score_with_latest_model", lambda s, d: events.score_with_latest_model(events.train_events(s, d), events.window_models(events.train_events(s, d)))),
    ("profile_pattern_match", profiles.profile_pattern_match_job),
    ("iterate_until", pairs.iterate_until_job),
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,job", JVM_ONLY, ids=[j[0] for j in JVM_ONLY])
def test_no_python_in_plan(spark, sf001, name, job):
    plan = plan_text(job(spark, sf001))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas", plan)


def test_view_filter_reaches_scan(spark, sf001):
    plan = plan_text(behavior.item_window_counts_job(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [IsNotNull(behavior), EqualTo(behavior,pv), IsNotNull(ts)]" in scan
    assert "ReadSchema: struct<item_id:bigint,behavior:string,ts:bigint>" in scan


def test_top_n_limits_before_shuffle(spark, sf001):
    plan = plan_text(trades.tumbling_top_n_job(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def unkeyed_windows(plan: str) -> list[tuple[int, list[str]]]:
    """Window operators whose spec starts with a sort key, i.e. has no partition key."""
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        m = re.search(r"Window \[.*?windowspecdefinition\((.*?)specifiedwindowframe", line)
        if m and re.match(r"[^,]*(ASC|DESC)", m.group(1)):
            found.append((i, lines[i + 1 : i + 6]))
    return found


def test_unkeyed_window_detected(spark, sf001):
    plan = text.token_sequence(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert unkeyed_windows(plan), "the global token numbering scans chunk totals in one window"


@pytest.mark.parametrize("name,job", JVM_ONLY, ids=[j[0] for j in JVM_ONLY])
def test_unkeyed_windows_only_over_summaries(spark, sf001, name, job):
    # A window with no partition key runs in one task; it may only see
    # per-chunk summary rows, which come out of an aggregate.
    plan = job(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    for _, below in unkeyed_windows(plan):
        text_below = "\n".join(below)
        assert "HashAggregate" in text_below or "SortAggregate" in text_below, f"{name}: {text_below[:300]}"
