"""Readers of messy text files and writers of reports, by round trip."""

from __future__ import annotations

import json

import pytest

from tests.builders import frame, obs
from yardstick.sources import scan_lookup_csv, scan_observations_csv, scan_observations_json, write_scale_factors


def _write(path, text, encoding="utf-8"):
    with open(path, "w", encoding=encoding) as fh:
        fh.write(text)
    return path


def test_scale_list_with_byte_order_mark_and_repeats(spark, scratch_dir):
    # Made-up override list, headed like the hand-kept file, with a byte-order mark.
    path = _write(f"{scratch_dir}/scales.csv", "﻿ID,set Oct value fraction of full year value to\n12,0.333\n13,0.25\n13,0.25\n")
    rows = sorted(tuple(r) for r in scan_lookup_csv(spark, path, "scale_overrides").collect())
    assert rows == [(12, 0.333), (13, 0.25), (13, 0.25)]


def test_flag_list_spellings(spark, scratch_dir):
    path = _write(f"{scratch_dir}/flags.csv", "ID,reset Additive to\n1,True\n2,FALSE\n3,TRUE\n")
    assert sorted(tuple(r) for r in scan_lookup_csv(spark, path, "flag_overrides").collect()) == [
        (1, True),
        (2, False),
        (3, True),
    ]


def test_empty_override_file_has_no_rows(spark, scratch_dir):
    path = _write(f"{scratch_dir}/empty.csv", "")
    df = scan_lookup_csv(spark, path, "flag_overrides")
    assert df.count() == 0 and df.columns == ["indicator_id", "additive"]


def test_staffing_with_quoted_thousands_blank_rate_and_odd_headers(spark, scratch_dir):
    # Made-up staffing report with the spaces, slash and misspelt header of the published one.
    text = (
        "Agency,Agency Name,Unit of Appropriation,U/A Name,Adopted,November Plan,October Actuals,Vacancy Rate,Vacancie,Mayoral,Large\n"
        '12,PARKS,51,PARKS UNIT,"1,966","1,966","1,571",0.2,395,1,1\n'
        "125,RECORDS,1,RECORDS UNIT,0,0,0,,0,0,0\n"
        "17,DIGITS,3,OVER,10,10,25,-1.5,-15,0,0\n"
    )
    path = _write(f"{scratch_dir}/units.csv", text)
    rows = {r.agency_code: r for r in scan_lookup_csv(spark, path, "unit_staffing").collect()}
    assert rows["12"].planned == 1966 and rows["12"].actual == 1571 and rows["12"].mayoral == 1
    assert rows["125"].vacancy_rate is None
    assert rows["17"].vacancy_rate == -1.5 and rows["17"].vacancies == -15


def test_agency_staffing_keeps_headcount_text(spark, scratch_dir):
    text = 'Agency,Agency Name,Adopted,November Plan,October Actuals,Vacancy Rate,Mayoral,Large\n12,PARKS,"2,526","2,524","1,766",0.3,0,1\n'
    path = _write(f"{scratch_dir}/agencies.csv", text)
    (row,) = scan_lookup_csv(spark, path, "agency_staffing").collect()
    assert (row.planned, row.actual, row.large) == ("2,524", "1,766", 1)


def test_crosswalk_keeps_unmapped_marker(spark, scratch_dir):
    text = "Agency Full Name,Raw Service,Agency Number,Unit of Appropriation,U/A Name\nAgency A,S,#N/A,#N/A,\nAgency A,T,7,1,Unit\n"
    path = _write(f"{scratch_dir}/xwalk.csv", text)
    rows = sorted(tuple(r) for r in scan_lookup_csv(spark, path, "crosswalk").collect())
    assert rows[0][2:4] == ("#N/A", "#N/A") and rows[1][2:5] == ("7", "1", "Unit")


def test_export_csv_reads_into_the_raw_schema(spark, scratch_dir):
    header = "ID,Indicator,Agency Full Name,Service,Goal,Desired Direction,Critical,Measurement Type,Additive,Created On,Value Date,Fiscal Year,Accepted Value YTD,Target MMR"
    line = '7,"Share of repairs, on time",Agency A,,Goal,Up,Yes,Number,No,11/02/2022 10:15:00 AM,10/01/2022,2023,"1,250",NaN'
    path = _write(f"{scratch_dir}/export.csv", header + "\n" + line + "\n")
    (row,) = scan_observations_csv(spark, path).collect()
    assert row.indicator_id == 7 and row.indicator_name == "Share of repairs, on time"
    assert row.service == "" and row.target is None
    assert row.value_ytd == 1250.0 and row.value_date == "10/01/2022" and row.critical == "Yes"
    assert row.created_on.year == 2022


def test_export_json_pages(spark, scratch_dir):
    page = [
        {
            "id": "7",
            "indicator": "Hours of upkeep",
            "agency_full_name": "Agency A",
            "service": "S",
            "desired_direction": "Down",
            "critical": "No",
            "measurement_type": "TimeSpan",
            "additive": "Yes",
            "value_date": "2022-10-01T00:00:00.000",
            "fiscal_year": "2023",
            "accepted_value_ytd": "12.5",
        }
    ]
    _write(f"{scratch_dir}/page1.json", json.dumps(page))
    (row,) = scan_observations_json(spark, f"{scratch_dir}/page1.json").collect()
    assert (row.indicator_id, row.value_date, row.value_ytd, row.target) == (7, "10/01/2022", 12.5, None)


def test_scale_table_round_trip(spark, scratch_dir):
    df = spark.createDataFrame([(1, 0.5), (2, None)], "indicator_id bigint, scale double")
    write_scale_factors(df, f"{scratch_dir}/scales", fmt="csv")
    back = scan_lookup_csv(spark, f"{scratch_dir}/scales", "scale_overrides", {"scale": "scale"})
    assert sorted((r.indicator_id, r.scale) for r in back.collect()) == [(1, 0.5), (2, None)]


def test_raw_builder_matches_declared_schema(spark):
    assert frame(spark, "observations", [obs(1, "10/01/2022", 1.0)]).count() == 1


def test_published_staffing_flags_and_missing_columns(spark, scratch_dir):
    header = "Agency,Agency Name,Adopted,November Plan,October Actuals,Vacancy Rate,Mayoral Agency,Large Agency"
    path = _write(f"{scratch_dir}/agencies.csv", header + "\n12, PARKS ,1,1,1,0,1,0\n")
    (row,) = scan_lookup_csv(spark, path, "agency_staffing").collect()
    assert (row.agency_name, row.mayoral, row.large) == (" PARKS ", 1, 0)
    short = _write(f"{scratch_dir}/short.csv", "Agency,Agency Name\n12,PARKS\n")
    with pytest.raises(ValueError, match="adopted"):
        scan_lookup_csv(spark, short, "agency_staffing")


def test_service_left_out_of_json_is_empty(spark, scratch_dir):
    path = _write(f"{scratch_dir}/page.json", json.dumps([{"id": "7", "value_date": "10/01/2022"}]))
    assert scan_observations_json(spark, path).first().service == ""
