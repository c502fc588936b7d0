"""Plan checks: pushed filters, pruned scans, no Python in the table jobs,
and windows partitioned by slice."""

from __future__ import annotations

from gridform.operators.kickoff_form import form_known_at_kickoff
from gridform.operators.versions import current_versions, stat_lines
from gridform.plans import features, leaderboard
from gridform.sources.tables import read_archive, read_feed, read_schedule


def plan_text(df) -> str:
    """The formatted physical plan, as ``DataFrame.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_leaderboard_pushes_filters_and_prunes_columns(spark, sf001):
    text = plan_text(leaderboard.weekly_leaderboard_job(spark, sf001))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert pushed and all("EqualTo(league_id,1)" in p and "EqualTo(season,2025)" in p for p in pushed)
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and not any("fumbles_lost" in s or "passing_yards" in s for s in schemas)
    assert "TakeOrderedAndProject" in text


def test_feature_jobs_stay_in_the_jvm(spark, sf001):
    for job in (features.training_set_job, features.upcoming_features_job, features.weekly_form_replay_job,
                features.defense_form_as_coded_job, leaderboard.weekly_leaderboards_job):
        text = plan_text(job(spark, sf001))
        assert "Python" not in text, job.__name__
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, job.__name__


def test_player_windows_are_partitioned_by_slice_and_player(spark, sf001):
    lines = plan_text(features.player_form_history_job(spark, sf001)).splitlines()
    arguments = next(line for line in lines if line.startswith("Arguments") and "AS fp_roll3" in line)
    partition_keys = arguments.rsplit("], [", 2)[-2]
    for key in ("league_id", "season", "position", "player_id"):
        assert key in partition_keys


def test_all_slice_leaderboard_limits_groups_before_the_shuffle(spark, sf001):
    text = plan_text(leaderboard.weekly_leaderboards_job(spark, sf001))
    assert "WindowGroupLimit" in text


def test_one_projected_slice_reads_only_its_season(spark, sf001):
    from gridform.plans.context import StatData

    lines = StatData(spark, sf001).season_lines("ppr", 1000001, 2025)
    pushed = [line for line in plan_text(lines).splitlines() if line.startswith("PushedFilters")]
    assert len(pushed) == 2 and all("EqualTo(league_id,1000001)" in p and "EqualTo(season,2025)" in p for p in pushed)


def steps(df) -> list[str]:
    """The operators of the physical plan, outermost first."""
    tree = plan_text(df).split("\n\n")[0]
    return [line.strip(" :+-*").split(" (")[0].removeprefix("(1) ") for line in tree.splitlines()]


def test_stat_lines_are_shuffled_once(spark, sf0001):
    feed, archive = read_feed(spark, sf0001), read_archive(spark, sf0001)
    for lines in (current_versions(feed), stat_lines(feed, archive)):
        plan = steps(lines)
        assert plan.count("Exchange") == 1
        # Nothing sorts or groups an input partition before the shuffle.
        assert not [step for step in plan[plan.index("Exchange"):] if "Sort" in step or "Aggregate" in step]


def test_form_at_kickoff_sorts_no_pairs_of_games(spark, sf0001):
    plan = steps(form_known_at_kickoff(read_feed(spark, sf0001), read_schedule(spark, sf0001)))
    join = next(i for i, step in enumerate(plan) if "Join" in step)
    assert not [step for step in plan[:join] if "Sort" in step or "Aggregate" in step or "Window" in step]
