"""Jobs that write: restarts, idempotent merges, streams in several batches,
report files and ordering."""

from __future__ import annotations

import csv
import glob
import io
import os
import shutil
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import obs, write_tables
from yardstick.plans.inputs import SCORING_COLUMNS
from yardstick.plans import ingest, publish, scoring
from yardstick.sources.tables import SCHEMAS
from yardstick.streaming import jobs as streaming


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_merge_keeps_latest_entry_and_is_idempotent(spark, scratch_dir):
    early, late = datetime(2022, 11, 1), datetime(2023, 1, 5)
    data = write_tables(
        spark,
        f"{scratch_dir}/in",
        observations=[
            obs(1, "10/01/2022", 5.0, created_on=early),
            obs(1, "10/01/2022", 7.0, created_on=late),
            obs(1, "10/01/2022", 7.0, created_on=late),
            obs(2, "09/01/2022", 3.0, created_on=early),
        ],
    )
    out = f"{scratch_dir}/kept"
    first = _rows(ingest.merge_observation_exports(spark, data, out))
    again = _rows(ingest.merge_observation_exports(spark, data, out))
    assert first == again
    assert [(r[0], r[3]) for r in first] == [(1, 7.0), (2, 3.0)]


def test_merge_writes_only_changed_years(spark, scratch_dir):
    """The second export adds to FY2023 and repeats or precedes what is kept of the other years."""
    early, late = datetime(2022, 8, 1), datetime(2022, 12, 1)
    first = [obs(1, "10/01/2020", 5.0, created_on=late), obs(1, "10/01/2021", 6.0, created_on=late), obs(1, "07/01/2022", 7.0, created_on=early)]
    second = [first[0], obs(1, "10/01/2021", 9.0, created_on=early), obs(1, "07/01/2022", 8.0, created_on=late), obs(2, "10/01/2022", 1.0)]
    out = f"{scratch_dir}/kept"
    for number, rows in enumerate((first, second, second)):
        merged = ingest.merge_observation_exports(spark, write_tables(spark, f"{scratch_dir}/{number}", observations=rows), out)
    assert sorted(r.value_ytd for r in merged.collect()) == [1.0, 5.0, 6.0, 8.0]
    written = sorted(os.path.relpath(p, out).split(os.sep) for p in glob.glob(f"{out}/v*/year=*"))
    assert [(int(version[1:]), year) for version, year in written] == [(1, "year=2021"), (1, "year=2022"), (1, "year=2023"), (2, "year=2023")]


def test_merge_split_into_exports_equals_one_merge(spark, scratch_dir):
    rows = [obs(i % 5, f"{m:02d}/01/2022", float(i), created_on=datetime(2022, m, 20)) for i, m in enumerate(range(1, 10))]
    raw = spark.createDataFrame(rows, SCHEMAS["observations"])
    whole = ingest.merge_export(spark.createDataFrame([], ingest.export_rows(raw).schema), ingest.export_rows(raw))
    kept = spark.createDataFrame([], ingest.export_rows(raw).schema)
    for lo, hi in ((1, 4), (4, 7), (7, 10)):
        part = raw.filter((F.month("created_on") >= lo) & (F.month("created_on") < hi))
        kept = ingest.merge_export(kept, ingest.export_rows(part))
    assert _rows(kept) == _rows(whole)


def test_merge_fails_on_a_tie_between_different_rows(spark):
    same = datetime(2022, 11, 1)
    raw = spark.createDataFrame([obs(1, "10/01/2022", 5.0, created_on=same), obs(1, "10/01/2022", 6.0, created_on=same)], SCHEMAS["observations"])
    empty = spark.createDataFrame([], ingest.export_rows(raw).schema)
    with pytest.raises(Exception, match="conflicting"):
        ingest.merge_export(empty, ingest.export_rows(raw)).collect()


def test_ingest_quarantines_bad_rows_and_writes_by_year(spark, scratch_dir):
    data = write_tables(
        spark,
        f"{scratch_dir}/in",
        observations=[
            obs(1, "10/01/2022", 5.0),
            obs(1, "10/01/2022", 5.0),
            obs(2, "13/45/2022", 5.0, fy=2023),
            obs(3, "10/01/2022", 5.0, fy=2022),
            obs(4, "10/01/2022", 5.0, critical="Maybe"),
            obs(5, "10/01/2022", float("nan")),
        ],
    )
    out = f"{scratch_dir}/ingest"
    typed = ingest.ingest_observations(spark, data, out)
    assert sorted(r.indicator_id for r in typed.collect()) == [1, 5]
    assert typed.filter("indicator_id = 5").first().value_ytd is None
    reasons = {r.indicator_id: r.reason for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert set(reasons) == {2, 3, 4}
    assert os.path.isdir(f"{out}/observations/fiscal_year=2023")


def _stream_source(spark, folder, rows, name):
    spark.createDataFrame(rows, SCHEMAS["observations"]).coalesce(1).write.mode("overwrite").parquet(f"{folder}/tmp_{name}")
    (part,) = glob.glob(f"{folder}/tmp_{name}/part-*.parquet")
    shutil.copyfile(part, f"{folder}/observations_{name}.parquet")


def test_stream_dedupe_survives_restart_without_repeats(spark, scratch_dir):
    src = f"{scratch_dir}/src"
    os.makedirs(src)
    out = f"{scratch_dir}/out"
    a = [obs(1, "10/01/2022", 5.0), obs(2, "10/01/2022", 6.0)]
    _stream_source(spark, src, a + a, "a")
    first = streaming.stream_dedupe_observations(spark, src, out, file_glob="observations_*.parquet")
    assert first.count() == 2
    # A later file repeats one row and adds one; the restarted job emits only the new row.
    _stream_source(spark, src, [a[0], obs(3, "10/01/2022", 7.0)], "b")
    second = streaming.stream_dedupe_observations(spark, src, out, file_glob="observations_*.parquet")
    assert sorted(r.indicator_id for r in second.collect()) == [1, 2, 3]


def test_stream_coverage_and_late_rows_equal_batch_results(spark, scratch_dir):
    from yardstick.operators import profile
    from yardstick.operators.prepare import clean_observations

    src = f"{scratch_dir}/src"
    os.makedirs(src)
    rows = [
        obs(1, "10/01/2022", 5.0, created_on=datetime(2023, 3, 1)),
        obs(1, "09/01/2022", None),
        obs(2, "10/01/2022", 6.0),
        obs(2, "10/01/2022", 6.0),
    ]
    _stream_source(spark, src, rows[:2], "a")
    _stream_source(spark, src, rows[1:], "b")
    raw = spark.createDataFrame(rows, SCHEMAS["observations"])
    clean = clean_observations(raw, ["indicator_id", "value_date", "value_ytd"], check=False)
    expected = _rows(profile.reporting_coverage(clean))
    got = streaming.stream_reporting_coverage(spark, src, f"{scratch_dir}/cov", file_glob="observations_*.parquet")
    assert _rows(got) == expected
    late = {r.reporting_agency: r for r in streaming.stream_late_rows(spark, src, f"{scratch_dir}/late", file_glob="observations_*.parquet").collect()}
    assert late["Agency A"].rows == 3 and late["Agency A"].late_rows == 1


@pytest.mark.parametrize("layout", ["file", "folder", "partitioned"])
def test_streams_read_the_whole_table_in_every_layout(spark, data_root, scratch_dir, layout):
    from yardstick.plans import profiling

    lookups = f"{data_root}/sf0.001"
    raw = spark.read.parquet(f"{lookups}/observations.parquet")
    table = f"{scratch_dir}/in/observations.parquet"
    if layout == "file":
        os.makedirs(f"{scratch_dir}/in")
        raw.coalesce(1).write.parquet(f"{scratch_dir}/one")
        (part,) = glob.glob(f"{scratch_dir}/one/part-*.parquet")
        shutil.copyfile(part, table)
    elif layout == "folder":
        raw.repartition(5).write.parquet(table)
    else:
        raw.filter(F.col("fiscal_year") >= 2021).repartition("value_date").write.partitionBy("value_date").parquet(table)
    src = f"{scratch_dir}/in"
    coverage = streaming.stream_reporting_coverage(spark, src, f"{scratch_dir}/cov", max_files=2)
    assert _rows(coverage) == _rows(profiling.reporting_coverage(spark, src))
    batches = len(glob.glob(f"{scratch_dir}/cov/results/batch*"))
    assert batches == 1 if layout == "file" else batches > 2
    late = streaming.stream_late_rows(spark, src, f"{scratch_dir}/late")
    assert _rows(late.select("reporting_agency", "rows")) == _rows(
        spark.read.parquet(table)
        .select("reporting_agency", "indicator_id", "value_date", "created_on")
        .distinct()
        .groupBy("reporting_agency")
        .count()
    )
    kept = streaming.stream_dedupe_observations(spark, src, f"{scratch_dir}/dedupe")
    assert kept.count() == spark.read.parquet(table).select("indicator_id", "value_date").distinct().count()
    card = streaming.stream_agency_scorecard(spark, src, f"{scratch_dir}/card", lookup_dir=lookups)
    if layout != "partitioned":
        assert _rows(card) == _rows(scoring.agency_scorecard_critical(spark, lookups))
    assert card.count() > 0


def test_streams_fail_without_files(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/none")
    with pytest.raises(Exception, match="(?i)path does not exist|no files|PATH_NOT_FOUND"):
        streaming.stream_late_rows(spark, f"{scratch_dir}/none", f"{scratch_dir}/out")
    with pytest.raises(FileNotFoundError):
        streaming.stream_late_rows(spark, f"{scratch_dir}/none", f"{scratch_dir}/out", file_glob="observations_*.parquet")


def test_stream_scorecard_equals_batch_scorecard(spark, data_root, scratch_dir):
    src = f"{scratch_dir}/src"
    os.makedirs(src)
    raw = spark.read.parquet(f"{data_root}/sf0.001/observations.parquet")
    halves = raw.randomSplit([0.5, 0.5], seed=7)
    for i, half in enumerate(halves):
        _stream_source(spark, src, half.collect(), f"part{i}")
    got = streaming.stream_agency_scorecard(spark, src, f"{scratch_dir}/card", file_glob="observations_*.parquet", lookup_dir=f"{data_root}/sf0.001")
    expected = scoring.agency_scorecard_critical(spark, f"{data_root}/sf0.001")
    assert _rows(got) == _rows(expected)


def test_stream_scorecard_rescores_touched_indicators_across_restarts(spark, data_root, scratch_dir):
    src = f"{scratch_dir}/src"
    os.makedirs(src)
    out = f"{scratch_dir}/card"
    lookups = f"{data_root}/sf0.001"
    raw = spark.read.parquet(f"{lookups}/observations.parquet")
    first, second = raw.randomSplit([0.6, 0.4], seed=11)
    # The second file repeats some rows of the first, as re-sent exports do.
    _stream_source(spark, src, first.collect(), "part0")
    streaming.stream_agency_scorecard(spark, src, out, file_glob="observations_*.parquet", lookup_dir=lookups, buckets=8)
    _stream_source(spark, src, second.collect() + first.limit(50).collect(), "part1")
    got = streaming.stream_agency_scorecard(spark, src, out, file_glob="observations_*.parquet", lookup_dir=lookups, buckets=8)
    expected = scoring.agency_scorecard_critical(spark, lookups)
    assert _rows(got) == _rows(expected)
    batches = {os.path.basename(p) for p in glob.glob(f"{out}/kept/batch=*")}
    assert batches == {"batch=0", "batch=1"}
    assert all(0 <= int(p.rsplit("=", 1)[1]) < 8 for p in glob.glob(f"{out}/kept/batch=*/bucket=*"))


def test_stream_scorecard_keeps_only_columns_that_scoring_reads(spark, data_root, scratch_dir):
    streaming.stream_agency_scorecard(spark, f"{data_root}/sf0.001", f"{scratch_dir}/card", buckets=2)
    kept = spark.read.parquet(f"{scratch_dir}/card/kept")
    assert set(kept.columns) == {*SCORING_COLUMNS, "batch", "bucket"}


def test_published_scorecards_keep_names_exactly(spark, data_root, scratch_dir):
    """Made-up agency names: one with spaces around it, one empty, one that reads like a missing value."""
    for table in ("observations", "flag_overrides", "scale_overrides", "crosswalk", "unit_staffing", "unit_members", "agency_staffing"):
        rows = spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet")
        if table == "agency_staffing":
            place = F.row_number().over(Window.orderBy("agency_code"))
            name = F.element_at(F.array(F.lit("  PARKS "), F.lit(""), F.lit("NA")), (place % 3 + 1).cast("int"))
            rows = rows.withColumn("agency_name", name)
        rows.write.parquet(f"{scratch_dir}/in/{table}.parquet")
    for publish_report in (publish.publish_agency_scorecard_all, publish.publish_agency_scorecard_critical):
        card = publish_report(spark, f"{scratch_dir}/in", f"{scratch_dir}/out")
        assert {"  PARKS ", "", "NA"} <= {r.agency_name for r in card.collect()}
    text = "".join(open(p).read() for p in glob.glob(f"{scratch_dir}/out/agency_scorecard_all/part-*.csv"))
    assert ",  PARKS ," in text


def test_reports_are_ordered_as_text_with_nulls_last(spark, data_root):
    codes = [r.agency_code for r in scoring.agency_scorecard_all(spark, f"{data_root}/sf0.01").collect()]
    assert codes[-1] is None and codes[:-1] == sorted(codes[:-1])
    keys = [r.unit_key for r in scoring.unit_scorecard_all(spark, f"{data_root}/sf0.01").collect()]
    assert keys[-1] is None and keys[:-1] == sorted(keys[:-1])


def test_series_come_in_date_order(spark, data_root):
    from yardstick.plans.profiling import series_in_order

    rows = [(r.indicator_id, r.value_date) for r in series_in_order(spark, f"{data_root}/sf0.001").collect()]
    assert rows == sorted(rows)


@pytest.mark.parametrize(
    "publisher, builder, folder",
    [
        ("publish_scale_factors", "learn_scale_factors", "scale_factors"),
        ("publish_indicator_outcomes", "score_indicators", "indicator_outcomes"),
        ("publish_unit_scorecard_all", "unit_scorecard_all", "unit_scorecard_all"),
        ("publish_unit_scorecard_critical", "unit_scorecard_critical", "unit_scorecard_critical"),
        ("publish_agency_scorecard_all", "agency_scorecard_all", "agency_scorecard_all"),
        ("publish_agency_scorecard_critical", "agency_scorecard_critical", "agency_scorecard_critical"),
    ],
)
def test_published_tables_hold_the_built_rows(spark, data_root, scratch_dir, publisher, builder, folder):
    from yardstick.plans import publish

    src = f"{data_root}/sf0.001"
    out = f"{scratch_dir}/pub"
    got = getattr(publish, publisher)(spark, src, out)
    expected = getattr(scoring, builder)(spark, src)
    assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in expected.schema]
    report = folder.endswith(("_all", "_critical"))
    if report:
        assert [tuple(r) for r in got.collect()] == [tuple(r) for r in expected.collect()]
    else:
        assert _rows(got) == _rows(expected)
    assert glob.glob(f"{out}/{folder}/part-*")
    if report:
        text = "".join(open(p).read() for p in sorted(glob.glob(f"{out}/{folder}/part-*.csv")))
        nulls = sum(1 for r in expected.collect() for v in r if v is None)
        assert ("NA" in text) == (nulls > 0)
        second = getattr(publish, publisher)(spark, src, out)
        assert [tuple(r) for r in second.collect()] == [tuple(r) for r in got.collect()]


def test_published_proposals_sit_beside_the_existing_lists(spark, data_root, scratch_dir):
    from yardstick.plans import audit, publish

    src = f"{data_root}/sf0.01"
    out = f"{scratch_dir}/proposals"
    got = publish.publish_proposals(spark, src, out)
    assert _rows(got) == _rows(audit.propose_overrides(spark, src))
    assert all(os.path.isdir(f"{out}/{name}") for name in ("proposals", "flag_overrides", "scale_overrides"))


def test_scoring_fails_on_a_conflict_in_any_month(spark, scratch_dir):
    rows = [obs(1, "10/01/2022", 5.0), obs(1, "03/01/2021", 5.0), obs(1, "03/01/2021", 6.0)]
    data = write_tables(spark, f"{scratch_dir}/in", observations=rows)
    with pytest.raises(ValueError, match="conflicting observation rows for key 1/03/01/2021"):
        publish.publish_indicator_outcomes(spark, data, f"{scratch_dir}/out")


def test_indicator_report_keeps_text_apart_from_missing_values(spark, data_root, scratch_dir):
    # Made-up goals that CSV readers tend to change.
    goals = F.array(F.lit("NA"), F.lit(""), F.lit(' a "b",\n c '))
    for table in ("observations", "flag_overrides", "scale_overrides", "crosswalk"):
        rows = spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet")
        if table == "observations":
            rows = rows.withColumn("goal", F.element_at(goals, (F.col("indicator_id") % 3 + 1).cast("int")))
        rows.write.parquet(f"{scratch_dir}/in/{table}.parquet")
    report = publish.publish_indicator_report(spark, f"{scratch_dir}/in", f"{scratch_dir}/out").toPandas()
    scored = scoring.score_indicators(spark, f"{scratch_dir}/in").toPandas()
    keys = ["indicator_id", "agency_code", "unit_code"]
    shared = list(scored.columns)
    assert report.sort_values(keys)[shared].reset_index(drop=True).equals(scored.sort_values(keys).reset_index(drop=True))
    assert report["fy_2023"].equals(report["projected"]) and report["fy_2017"].notna().any()
    text = "".join(open(p, newline="").read() for p in sorted(glob.glob(f"{scratch_dir}/out/indicator_report/part-*.txt")))
    back = [r for r in csv.reader(io.StringIO(text)) if r[0] != "indicator_id"]
    assert len(back) == len(report) and sorted({r[4] for r in back}) == sorted({"NA", "", ' a "b",\n c '})
    assert ',"NA",' in text and ",NA," in text
