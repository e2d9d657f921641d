"""Report jobs that start from comma-separated text files."""

from __future__ import annotations

import pytest
from conftest import as_bag, rows_of

from tessera.plans import reports, text_reports
from tessera.sources.text import read_lines


def lines(folder, name, *rows):
    (folder / name).write_text("".join(f"{r}\n" for r in rows))
    return str(folder / name)


def test_datacenter_job_uses_its_parameters_and_both_folders(spark, tmp_path):
    power = lines(tmp_path, "power", "1,2021/05/01,1000", "2,2021/05/01,1e3", "1,2021/05/02,999.9", "2,2020/05/02,5000")
    centers = lines(tmp_path, "centers", "1,Any,Rome,Italy,Europe", "2,,,,Asia", "3,x,y,z,Asia")
    outs = str(tmp_path / "a"), str(tmp_path / "b")
    got = text_reports.datacenter_report_job(spark, power, centers, *outs, share=0.7)
    assert as_bag(rows_of(got)) == [(1, "2021/05/01"), (2, "Europe")]
    assert rows_of(read_lines(spark, outs[1])) == [("Europe",)]
    with pytest.raises(FileExistsError):
        text_reports.datacenter_report_job(spark, power, centers, *outs)


def test_forum_job_keeps_empty_texts_and_orphans(spark, tmp_path):
    questions = lines(tmp_path, "q", "1,2020,How?", "1,2020,", "2,2020, spaced ")
    answers = lines(tmp_path, "a", "9,3,2020,So.", "9,1,2020,b", "9,1,2020,B", "9,1,2020,b")
    got = text_reports.forum_report_job(spark, questions, answers, str(tmp_path / "out"))
    assert as_bag(rows_of(got)) == [(1, ("", "How?"), ("B", "b", "b")), (2, (" spaced ",), ()), (3, (), ("So.",))]
    assert read_lines(spark, str(tmp_path / "out")).count() == 3


@pytest.mark.parametrize("bad", ["60,x", "60", "60,1.0,2", "1.5,1.0", ""])
def test_malformed_line_stops_the_job(spark, tmp_path, bad):
    readings = lines(tmp_path, "t", "0,1.0", bad, "60,2.0", "120,3.0")
    with pytest.raises(Exception, match="(?i)malformed"):
        text_reports.temperature_report_job(spark, readings, str(tmp_path / "out")).collect()


def test_command_line_takes_paths_and_parameters():
    given = reports.parser().parse_args(["temperatures", "in", "out", "--step", "30"])
    assert vars(given) == {"job": "temperatures", "readings": "in", "out": "out", "size": 3, "step": 30}
    given = reports.parser().parse_args(["sales", "p", "u", "a", "b", "--fmt", "text"])
    assert (given.products_path, given.out2, given.fmt) == ("p", "b", "text")


def test_astronomy_job_parses_each_file_once(spark, tmp_path, monkeypatch):
    objects = lines(tmp_path, "neo", "1,10,x,False", "1,10,x,False", "2,10,x,True", "3,1,x,False", "4,10,x,False", ",10,x,False")
    seen = "1,5,2023-01-01,,,", "1,5,2023-02-01,,,", "1,,2023-03-01,,,", "1,6,2022-12-31,,,", ",5,2023-01-01,,,"
    plans, write, kept = [], text_reports.write_two, spark.sparkContext._jsc.getPersistentRDDs().size()

    def noting_plans(spark, first, second, *outs):
        plans.extend(df._jdf.queryExecution().withCachedData().toString() for df in (first, second))
        return write(spark, first, second, *outs)

    monkeypatch.setattr(text_reports, "write_two", noting_plans)
    got = text_reports.astronomy_report_job(spark, objects, lines(tmp_path, "seen", *seen), str(tmp_path / "a"), str(tmp_path / "b"))
    assert as_bag(rows_of(got)) == as_bag([(1, "1,3"), (2, "1,5"), (2, "1,5"), (2, "4,None"), (2, ",None")])
    assert all("InMemoryRelation" in plan and "Relation [value" not in plan for plan in plans)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == kept
    # A line that no result needs must still be sound.
    bad = lines(tmp_path, "bad", *seen, "1,5,2020-01-01,,")
    with pytest.raises(Exception, match="(?i)malformed"):
        text_reports.astronomy_report_job(spark, objects, bad, str(tmp_path / "c"), str(tmp_path / "d"))
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == kept
