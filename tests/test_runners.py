"""The file-to-file jobs: lines of their output in part order, from small made-up files."""

from __future__ import annotations

import datetime
import glob

import pytest

from linetally.plans import access, climate, counts, extremes, weather, words


def station_line(day, high, low="40.0", mean="45.0"):
    """A made-up daily summary with its readings in fields 17 and 18."""
    return f"010010 99999  {day} {mean} 24 " + "0 " * 12 + f"{high} {low} 0.00I 999.9 000000"


STATION_LINES = [
    station_line("20010105", "85.9"), station_line("20010106", "61.0", "-12.4*"), station_line("20020101", "9999.9", "41.0"),
    station_line("20020102", "95.0*", "9999.9"), station_line("20000101", "85.0", "10.0"),
]
LOGINS = ["a,2024-01-02,x", "b,2024-01-01", "c,2024-01-02,,", "c,2024-01-03", "c,2024-01-03"]
COUNTS = ["b\t3", "a\t1", "c\t-2", "a\t+4", "Z\t3"]
RECORDS = ["2003 99.0 1.0", "2001\t99.0\t-0.5", "2002 -3.0 -4.0", "2001 100.5 7.0"]
TEXT = ["to be or", "", "not to be", "To"]

CASES = {
    "yearly extremes": (weather.run_yearly_extremes, STATION_LINES, ["2000\t85.0\t10.0", "2001\t85.0\t-12.0", "2002\t95.0\t41.0"]),
    "years by extremes": (weather.run_years_by_extremes, STATION_LINES, ["2001\t85.0\t-12.0", "2000\t85.0\t10.0", "2002\t95.0\t41.0"]),
    "yearly records": (weather.run_export_yearly_records, STATION_LINES, ["2000\t85.0\t10.0", "2001\t85.0\t-12.0", "2002\t95.0\t41.0"]),
    "sorted records": (extremes.run_sort_extremes, RECORDS, ["2002\t-3.0\t-4.0", "2001\t99.0\t-0.5", "2003\t99.0\t1.0", "2001\t100.5\t7.0"]),
    "days by traffic": (access.run_days_by_traffic, LOGINS, ["2024-01-01\t1", "2024-01-02\t2", "2024-01-03\t2"]),
    "words by frequency": (words.run_words_by_frequency, TEXT, ["To\t1", "not\t1", "or\t1", "be\t2", "to\t2"]),
    "merged counts": (counts.run_merge_count_tables, COUNTS, ["Z\t3", "a\t5", "b\t3", "c\t-2"]),
    "merged counts by frequency": (counts.run_merged_counts_by_frequency, COUNTS, ["c\t-2", "Z\t3", "b\t3", "a\t5"]),
}


def lines_in_part_order(folder):
    found = []
    for part in sorted(glob.glob(f"{folder}/part-*")):
        with open(part, encoding="utf-8") as file:
            found += file.read().splitlines()
    return found


@pytest.mark.parametrize("name", CASES)
def test_runner_writes_its_lines_in_order(spark, tmp_path, name):
    run, lines, want = CASES[name]
    # Two files, read as one input.
    for i, part in enumerate((lines[::2], lines[1::2])):
        (tmp_path / f"in{i}.txt").write_text("".join(f"{line}\n" for line in part), encoding="utf-8")
    run(spark, [f"{tmp_path}/in0.txt", f"{tmp_path}/in1.txt"], f"{tmp_path}/out")
    assert lines_in_part_order(f"{tmp_path}/out") == want
    with pytest.raises(Exception, match="(?i)already exists"):
        run(spark, f"{tmp_path}/in0.txt", f"{tmp_path}/out")
    assert lines_in_part_order(f"{tmp_path}/out") == want


def test_words_of_a_document_table(spark, tmp_path):
    spark.createDataFrame([(1, "b a\nb"), (2, None), (3, "a\tb")], "doc_id long, text string").write.parquet(f"{tmp_path}/docs")
    words.run_word_count_documents(spark, f"{tmp_path}/docs", f"{tmp_path}/out")
    assert lines_in_part_order(f"{tmp_path}/out") == ["a\t2", "b\t3"]
    with pytest.raises(Exception, match="(?i)already exists"):
        words.run_word_count_documents(spark, f"{tmp_path}/docs", f"{tmp_path}/out")


def test_daily_records_of_line_tables(spark, tmp_path):
    landed = datetime.datetime(2024, 1, 1)
    rows = [("f", i, line, landed) for i, line in enumerate([*STATION_LINES, station_line("20010105", "70.5", "50.0", "60.0")])]
    spark.createDataFrame(rows, "path string, line_offset long, value string, landed_at timestamp").write.parquet(f"{tmp_path}/lines")
    climate.run_daily_observations(spark, f"{tmp_path}/lines", f"{tmp_path}/out")
    found = {str(r.obs_date): (r.mean_temp, r.max_temp, r.min_temp) for r in spark.read.parquet(f"{tmp_path}/out").collect()}
    assert found == {
        "2001-01-05": (60.0, 70.5, 50.0), "2001-01-06": (45.0, 61.0, -12.4), "2002-01-01": (45.0, None, 41.0),
        "2002-01-02": (45.0, 95.0, None), "2000-01-01": (45.0, 85.0, 10.0),
    }
    with pytest.raises(Exception, match="(?i)already exists"):
        climate.run_daily_observations(spark, f"{tmp_path}/lines", f"{tmp_path}/out")
