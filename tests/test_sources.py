"""CSV manifests read with declared schemas keep their line order."""

import pytest

from canopy.operators.manifests import resolve_test_manifest
from canopy.plans.manifests import ingest_test_manifest
from canopy.sources import manifests as S
from canopy.sources.sinks import write_lines, write_once


def test_headerless_manifest_keeps_line_order(spark, tmp_path):
    # Made-up manifest lines split over four files.
    folder = tmp_path / "test_csv"
    folder.mkdir()
    lines = [(f"test_images/batch_{i % 3:02d}", f"{2000000 + i}.png") for i in range(250)]
    lines[7] = ("test_images", "/data/extra/x.png")
    for part in range(4):
        chunk = lines[part * 70:(part + 1) * 70]
        (folder / f"part-{part}.csv").write_text("".join(f"{d},{f}\n" for d, f in chunk))
    got = S.read_test_manifest_csv(spark, str(folder)).orderBy("row_no").collect()
    assert [(r.dir, r.file) for r in got] == lines
    assert [r.row_no for r in got] == list(range(1, 251))


def test_labelled_manifest_keeps_text(spark, tmp_path):
    path = tmp_path / "train.csv"
    path.write_text("image_id,label,source\na.png, 2,s1\nb.png,3.0,\nc.png,unknown,s2\n")
    got = S.read_train_manifest_csv(spark, str(path)).orderBy("row_no").collect()
    assert [(r.row_no, r.image_id, r.label, r.source) for r in got] == [
        (1, "a.png", " 2", "s1"), (2, "b.png", "3.0", None), (3, "c.png", "unknown", "s2")]


def test_many_lines_over_several_splits(spark, tmp_path):
    # Made-up manifest lines: 210,000 in four files, each read in several splits.
    folder = tmp_path / "long_csv"
    folder.mkdir()
    for part in range(4):
        first = part * 52_500
        (folder / f"part-{part}.csv").write_text("".join(f"d,{i}.png\n" for i in range(first, first + 52_500)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        written = ingest_test_manifest(spark, "", str(tmp_path / "out"), csv=str(folder))
        rows = written.select("row_no", "position", "file").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(rows) == 210_000
    assert all(r.file == f"{r.row_no - 1}.png" and r.position == r.row_no - 1 for r in rows)


def test_null_directory_gives_no_path(spark):
    test = spark.createDataFrame([(1, None, "/data/x.png"), (2, "d", None), (3, "d", "/data/x.png")], "row_no long, dir string, file string")
    assert [r.path for r in resolve_test_manifest(test).orderBy("row_no").collect()] == [None, None, "/data/x.png"]


def test_lines_keep_their_order(spark, tmp_path):
    lines = spark.range(5000).selectExpr("id", "cast(id as string) as line").repartition(7)
    write_lines(lines, "line", "id", str(tmp_path / "lines"))
    [file] = (tmp_path / "lines").glob("part-*")
    assert file.read_text().split() == [str(i) for i in range(5000)]


def test_unfinished_write_is_no_obstacle(spark, tmp_path):
    (tmp_path / "t" / "0").mkdir(parents=True)
    assert write_once(spark.range(3), str(tmp_path / "t")).count() == 3
    assert write_once(spark.range(9), str(tmp_path / "t")).count() == 3


def test_cells_come_back_as_written(spark, tmp_path):
    # Made-up cells with everything that CSV files need to quote.
    cells = ["a,b", '"q"', "back\\slash", "\\", ' "lead', "trail ", "line\nbreak", "cr\rlf\r\n", "é", "#c", None]
    rows = [(i, cells[i % 11], cells[i // 11 % 11], cells[i % 7]) for i in range(400)]
    table = spark.createDataFrame(rows, "n int, source string, label string, image_id string")
    path = str(tmp_path / "quoted")
    table.repartitionByRange(6, "n").sortWithinPartitions("n").drop("n").write.csv(
        path, header=True, quoteAll=True, escape='"', lineSep="\n",
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    got = S.read_train_manifest_csv(spark, path, line_sep="\n").orderBy("row_no").collect()
    assert [(r.row_no - 1, r.source, r.label, r.image_id) for r in got] == rows


def test_training_files_need_their_columns(spark, tmp_path):
    path = tmp_path / "other.csv"
    path.write_text("image_id,class\na.png,2\n")
    with pytest.raises(ValueError, match="label"):
        S.read_train_manifest_csv(spark, str(path))
