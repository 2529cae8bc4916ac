"""The typed archive: copies left out, months as partitions, and writing again changes nothing."""

from collections import defaultdict
from pathlib import Path

from screenscore.sources.archive_dataset import write_dataset
from screenscore.sources.tables import read_table

from . import model


def _files(folder):
    return {str(p): p.stat().st_mtime_ns for p in Path(folder).rglob("*.parquet")}


def test_copies_depend_on_the_order_of_lines(spark, tmp_path):
    # Made-up files: two equal ones, one with its lines swapped, one with carriage returns.
    a, b = "2004-01-31,1,2,3", "2004-02-01,1,,x"
    made = {"b.csv": [model.HEADER, a, b], "a.csv": [model.HEADER, a, b], "a (1).csv": [model.HEADER, a, b],
            "swapped.csv": [model.HEADER, b, a], "cr.csv": [model.HEADER + "\r", a + "\r", b + "\r", "bad"]}
    rows = [(name, i, line) for name, lines in made.items() for i, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string").repartition(5)
    found = write_dataset(lines, str(tmp_path))
    assert {tuple(r) for r in found.copies.collect()} == {("b.csv", "a.csv"), ("a (1).csv", "a.csv")}
    assert {r.file_name for r in found.ratings.collect()} == {"a.csv", "swapped.csv", "cr.csv"}
    assert [tuple(r) for r in found.rejects.collect()] == [("cr.csv", 3, "bad")]
    before = _files(tmp_path)
    assert write_dataset(lines.repartition(2), str(tmp_path)).ratings.count() == 6 and _files(tmp_path) == before
    january = found.ratings.where("event_month = '2004-01'")
    assert january.count() == 3
    plan = january._jdf.queryExecution().executedPlan().toString()
    assert "event_month" in plan.split("PartitionFilters: [")[1].split("]")[0]
    more = lines.unionByName(spark.createDataFrame([("new.csv", 0, a)], lines.schema))
    assert write_dataset(more, str(tmp_path)).ratings.count() == 7 and found.ratings.count() == 6


def test_dataset_of_the_archive(spark, small_dir, odd_dir, tmp_path):
    for k, folder in enumerate((small_dir, odd_dir)):
        files = defaultdict(list)
        for r in model.table(folder, "rating_lines"):
            files[r["file_name"]].append((r["line_no"], r["line"]))
        originals = {}
        for name in sorted(files, key=lambda n: (len(n), n)):
            originals.setdefault(tuple(sorted(files[name])), name)
        expected = set()
        for name in originals.values():
            for number, line in files[name]:
                date, film, user, rate = model.parse_line(model.strip_cr(line.split("\n", 1)[0]))
                if date is not None and film is not None:
                    expected.add((name, number, date.timestamp(), film, user, rate, f"{date:%Y-%m}"))
        got = write_dataset(read_table(spark, folder, "rating_lines"), f"{tmp_path}/{k}").ratings.collect()
        assert len(got) == len(expected)
        assert {(r[0], r[1], r[2].astimezone(model.UTC).timestamp(), *r[3:]) for r in got} == expected
