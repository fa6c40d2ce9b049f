"""Printed lines both ways, and the replay reports over split reads."""

import pytest

from eventide.operators.lines import parse_lines
from eventide.plans import lines as line_plans
from eventide.plans import replay as plans
from helpers import assert_matches_sql

# Made-up printed output for the test, including junk lines.
LINES = [
    (1, "Statistics{bucket=bucket-7, count=2, min=5, max=9}"),
    (2, "2> 3: key--6=-1155484576\r"),
    (3, "Output: KV{key--5, [1, 1]}  "),
    (4, "STATISTICS{BUCKET=BUCKET-7, COUNT=2, MIN=5, MAX=9}"),
    (5, "Statistics{bucket=bucket-7, count=2, min=5"),
    (6, "Output: KV{key-1, []}"),
    (7, "1> Statistics{bucket=bucket-0, count=99999999999999999999, min=1, max=2}"),
    (8, ""),
    (9, "12> Output: KV{key-3, [1]}"),
]


def test_parse_forms_and_junk(spark):
    df = spark.createDataFrame(LINES, "line_id long, line string")
    out = {r["line_id"]: r for r in parse_lines(df).collect()}
    assert [out[i]["kind"] for i in range(1, 10)] == [
        "stats", "replay", "session", "junk", "junk", "junk", "junk", "junk", "session"]
    assert (out[1]["key"], out[1]["count"], out[1]["min"], out[1]["max"]) == ("bucket-7", 2, 5, 9)
    assert (out[2]["task"], out[2]["split_idx"], out[2]["key"], out[2]["number"]) == \
        (2, 3, "key--6", -1155484576)
    assert (out[3]["key"], out[3]["count"], out[3]["task"]) == ("key--5", 2, None)
    assert out[9]["task"] == 12 and out[9]["count"] == 1
    assert all(out[4][c] is None for c in ("task", "key", "count", "min", "max"))


def test_line_round_trip(spark, small_dir):
    written = sorted(r[0] for r in line_plans.line_sink_job(spark, small_dir).collect())
    rendered = sorted(r["line"] for r in line_plans.statistics_lines_table(spark, small_dir).collect())
    assert written == rendered
    parsed = parse_lines(spark.createDataFrame([(i, s) for i, s in enumerate(rendered)],
                                               "line_id long, line string"))
    assert parsed.where("kind <> 'stats'").count() == 0


def test_latest_printed_stats_takes_the_last_line(spark, small_dir):
    out = line_plans.latest_printed_table(spark, small_dir).collect()
    assert out and len({r["key"] for r in out}) == len(out)


@pytest.mark.parametrize("job,sql", [
    (plans.seeded_splits_table, plans.SEEDED_SPLITS_SQL),
    (plans.resume_splits_table, plans.RESUME_SPLITS_SQL),
    (plans.sequence_audit_table, plans.SEQUENCE_AUDIT_SQL),
    (plans.gap_report_table, plans.GAP_REPORT_SQL),
    (plans.replay_dedupe_table, plans.REPLAY_DEDUPE_SQL),
    (plans.checkpoint_positions_table, plans.CHECKPOINT_POSITIONS_SQL),
    (plans.duplicate_report_table, plans.DUPLICATE_REPORT_SQL),
    (plans.remainder_key_table, plans.REMAINDER_KEY_SQL),
    (plans.replay_key_stats_table, plans.REPLAY_KEY_STATS_SQL),
    (plans.replay_job, plans.REPLAY_JOB_SQL),
    (plans.restart_table, plans.RESTART_SQL),
    (plans.checkpoint_health_table, plans.CHECKPOINT_HEALTH_SQL),
    (plans.read_progress_table, plans.READ_PROGRESS_SQL),
    (line_plans.statistics_lines_table, line_plans.STATISTICS_LINES_SQL),
    (line_plans.line_sink_job, line_plans.LINE_SINK_SQL),
    (line_plans.parse_lines_job, line_plans.PARSED_LINES_SQL),
    (line_plans.latest_printed_table, line_plans.LATEST_PRINTED_SQL),
])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_sequence_audit_finds_corruption(spark, odd_dir):
    from test_keys_and_sequences import java_random_ints
    reads = spark.read.parquet(f"{odd_dir}/split_reads.parquet").collect()
    seeds = {r["split_idx"]: r["seed"]
             for r in spark.read.parquet(f"{odd_dir}/source_splits.parquet").collect()}
    longest = max(r["seq"] for r in reads) + 1
    expected_values = {s: java_random_ints(seeds[s], longest)
                       for s in {r["split_idx"] for r in reads} if s in seeds}
    expect = []
    for r in reads:
        exp = expected_values[r["split_idx"]][r["seq"]] if r["split_idx"] in seeds else None
        problem = ("null" if r["number"] is None else "unknown_split" if exp is None
                   else "mismatch" if r["number"] != exp else None)
        if problem:
            expect.append((r["split_idx"], r["seq"], r["attempt"], r["number"], exp, problem))
    got = [(r["split_idx"], r["seq"], r["attempt"], r["number"], r["expected"], r["problem"])
           for r in plans.sequence_audit_table(spark, odd_dir).collect()]
    assert sorted(got, key=str) == sorted(expect, key=str)
    assert any(p[-1] == "mismatch" for p in got)


def test_resume_splits_continue_each_sequence(spark, small_dir):
    from test_keys_and_sequences import java_random_ints
    out = plans.resume_splits_table(spark, small_dir, n=5).collect()
    seeds = {r["split_idx"]: r["seed"]
             for r in spark.read.parquet(f"{small_dir}/source_splits.parquet").collect()}
    assert out
    for r in out:
        assert r["number"] == java_random_ints(seeds[r["split_idx"]], r["seq"] + 1)[-1]


def test_generated_replay_lines(spark, small_dir):
    out = plans.generated_replay_table(spark, small_dir).collect()
    assert len(out) == 3000 and len({r["key"] for r in out}) == 19
    first = [r for r in out if r["split_idx"] == 0 and r["seq"] == 0][0]
    assert first["line"] == "0: key--6=-1155484576"
