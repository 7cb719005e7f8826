"""CSV exchange files read back to the values written."""

from tenure.session import shared_dir
from tenure.sources.store import read_csv, write_csv


def test_csv_round_trip(spark):
    names = [None, "", "  outer  ", 'say "hi"', '"', "back\\", "a,b", "two\nlines", "plain", " ", "\\", '\\"']
    frame = spark.createDataFrame([(k, name, k / 3) for k, name in enumerate(names)], "id long, name string, x double")
    path = shared_dir(spark, "csv-test")
    write_csv(frame, path)
    assert sorted(read_csv(spark, path, frame.schema).collect()) == sorted(frame.collect())
