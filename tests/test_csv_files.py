"""CSV files are split among tasks unless a text holds a line break; folders may hold several layouts."""

import os

import pytest

from skyledger.plans.mixed import run_mixed, scan_flight_files
from skyledger.profiles import MissingColumnsError
from skyledger.sources.io import files_by_header, scan_csv

LINES = [f'{i},"said ""{i}"", then left",{i / 2}' for i in range(20_000)]


@pytest.fixture()
def small_pieces(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def write(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w") as file:
        file.write("\n".join(lines) + "\n")
    return path


def test_large_file_is_read_by_many_tasks(spark, scratch_dir, small_pieces):
    path = write(scratch_dir, "plain.csv", ["id,note,half", *LINES])
    for schema in (None, "id long, note string, half double"):
        rows = scan_csv(spark, path, schema)
        assert rows.rdd.getNumPartitions() > 5
        assert rows.count() == 20_000
        assert tuple(rows.where("id = 7").first()) == (7, 'said "7", then left', 3.5)


def test_file_with_line_breaks_in_text_stays_whole(spark, scratch_dir, small_pieces):
    path = write(scratch_dir, "broken.csv", ["id,note,half", *LINES, '20000,"first\nsecond, ""third""\n",1'])
    rows = scan_csv(spark, path)
    assert rows.count() == 20_001
    assert rows.where("id = 20000").first()["note"] == 'first\nsecond, "third"\n'


def test_layouts_in_one_folder(spark, scratch_dir, small_pieces):
    one = write(scratch_dir, "a.csv", ["id,note,half", *LINES])
    two = write(scratch_dir, "b.csv", ["", "half,id", "1,2"])
    three = write(scratch_dir, "c.csv", ["id,note,half"])
    found = {header: [os.path.basename(f) for f in files] for header, files in files_by_header(spark, scratch_dir).items()}
    assert found == {"id,note,half": ["a.csv", "c.csv"], "half,id": ["b.csv"]}
    with pytest.raises(MissingColumnsError, match="a.csv.*departure_airport, arrival_airport"):
        scan_flight_files(spark, scratch_dir)
    with pytest.raises(MissingColumnsError):
        run_mixed(spark, scratch_dir, one, two, os.path.join(scratch_dir, "target"))
    assert not os.path.exists(os.path.join(scratch_dir, "target")) and os.path.exists(three)
