"""Streaming jobs end with the batch jobs' rows, whatever the arrival order,
and resume from their checkpoints without losing or doubling rows."""

import os

import numpy as np
import pyarrow.parquet as pq

from canopy.plans import ensemble as Pe
from canopy.plans import history as Ph
from canopy.plans import validation as Pv
from canopy.sources.tables import load
from canopy.streaming import jobs as S
from compare import _close, _key, _norm


def _chunks(src: str, name: str, folder: str, n_chunks: int, seed: int):
    """Shuffle the table's rows, repeat a few, and cut them into part files."""
    table = pq.read_table(os.path.join(src, f"{name}.parquet"))
    rng = np.random.default_rng(seed)
    order = rng.permutation(table.num_rows)
    order = np.concatenate([order, order[: max(1, table.num_rows // 20)]])
    parts = np.array_split(order, n_chunks)
    paths = []
    for i, idx in enumerate(parts):
        path = os.path.join(folder, f"{name}-{i:03d}.parquet")
        pq.write_table(table.take(idx), path)
        paths.append(path)
    return paths


def _staged(src, name, tmp_path, seed):
    """Part files written to a hidden staging folder, to be revealed in two steps."""
    staging = tmp_path / f"staging-{name}"
    staging.mkdir()
    live = tmp_path / f"live-{name}"
    live.mkdir()
    return _chunks(src, name, str(staging), 4, seed), str(live)


def _reveal(paths, live):
    for p in paths:
        os.link(p, os.path.join(live, os.path.basename(p)))


def _assert_same(got_df, expected_df, key):
    got = sorted((tuple(_norm(v) for v in r) for r in got_df.select(*expected_df.columns).collect()),
                 key=lambda r: tuple(_key(v) for v in r))
    exp = sorted((tuple(_norm(v) for v in r) for r in expected_df.collect()),
                 key=lambda r: tuple(_key(v) for v in r))
    assert len(got) == len(exp)
    for g, e in zip(got, exp):
        assert all(_close(x, y, 1e-9) for x, y in zip(g, e)), (g, e)


def test_history_stream(spark, medium, tmp_path):
    paths, live = _staged(medium, "train_logs", tmp_path, 1)
    work = str(tmp_path / "work")
    _reveal(paths[:2], live)
    S.stream_history(spark, live, work, max_files_per_trigger=1)
    _reveal(paths[2:], live)
    got = S.stream_history(spark, live, work, max_files_per_trigger=1)
    _assert_same(got, Ph.history_table(spark, medium), ["run_id", "fold", "epoch"])


def test_ensemble_stream(spark, medium, tmp_path):
    paths, live = _staged(medium, "member_scores", tmp_path, 2)
    work = str(tmp_path / "work")
    lines = load(spark, medium, "test_manifest")
    _reveal(paths[:3], live)
    S.stream_ensemble(spark, live, lines, work, max_files_per_trigger=2)
    _reveal(paths[3:], live)
    got = S.stream_ensemble(spark, live, lines, work, max_files_per_trigger=2)
    _assert_same(got, Pe.ensemble_average(spark, medium), ["row_no"])


def test_validation_metrics_stream(spark, medium, tmp_path):
    paths, live = _staged(medium, "val_logits", tmp_path, 3)
    work = str(tmp_path / "work")
    manifest = load(spark, medium, "train_manifest")
    _reveal(paths[:1], live)
    S.stream_validation_metrics(spark, live, manifest, work, max_files_per_trigger=1)
    _reveal(paths[1:], live)
    got = S.stream_validation_metrics(spark, live, manifest, work, max_files_per_trigger=2)
    _assert_same(got, Pv.validation_metrics_table(spark, medium), ["run_id", "fold", "epoch"])


def _as_folder(spark, src, name, tmp_path) -> str:
    """A data folder with table ``name`` stored as a folder of part files."""
    spark.read.parquet(os.path.join(src, f"{name}.parquet")).repartition(3) \
        .write.parquet(str(tmp_path / f"tables/{name}.parquet"))
    return str(tmp_path / "tables")


def test_ensemble_stream_reads_a_folder_of_parts(spark, small, tmp_path):
    folder = _as_folder(spark, small, "member_scores", tmp_path)
    got = S.stream_ensemble(spark, folder, load(spark, small, "test_manifest"), str(tmp_path / "work"))
    _assert_same(got, Pe.ensemble_average(spark, small), ["row_no"])


def test_validation_metrics_stream_reads_a_folder_of_parts(spark, small, tmp_path):
    folder = _as_folder(spark, small, "val_logits", tmp_path)
    got = S.stream_validation_metrics(spark, folder, load(spark, small, "train_manifest"), str(tmp_path / "work"))
    _assert_same(got, Pv.validation_metrics_table(spark, small), ["run_id", "fold", "epoch"])


def test_history_stream_reads_a_folder_of_parts(spark, small, tmp_path):
    folder = _as_folder(spark, small, "train_logs", tmp_path)
    got = S.stream_history(spark, folder, str(tmp_path / "work"))
    _assert_same(got, Ph.history_table(spark, small), ["run_id", "fold", "epoch"])


def test_history_stream_without_epoch_lines(spark, tmp_path):
    spark.createDataFrame([("runs/a_fold0/log_fold0.txt", 1, "")], "path string, line_no int, text string") \
        .write.parquet(str(tmp_path / "train_logs.parquet"))
    got = S.stream_history(spark, str(tmp_path), str(tmp_path / "work"))
    assert got.count() == 0 and got.columns == list(S.H.HISTORY_COLUMNS)


def test_validation_metrics_stream_without_rows(spark, small, tmp_path):
    load(spark, small, "val_logits").where("false").write.parquet(str(tmp_path / "val_logits.parquet"))
    manifest = load(spark, small, "train_manifest")
    got = S.stream_validation_metrics(spark, str(tmp_path), manifest, str(tmp_path / "work"))
    assert got.count() == 0 and got.dtypes == Pv.validation_metrics_table(spark, small).select(*got.columns).dtypes
