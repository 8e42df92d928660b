"""Log parsing, improving epochs and retained checkpoints."""

from canopy.operators import history as H


def _line(f, e, E, f1, loss="CE", tr="1.00000", cr=""):
    return (f"Fold {f}, Epoch {e}/{E}, lr: 0.0003000,tr loss: {tr}, val loss: 1.10000,"
            f"val_acc: 0.5000, val_f1: {f1:.4f},time: 12, loss: {loss}{cr}")


def test_parse_restart_nan_and_junk(spark):
    # Made-up log lines: a restart re-logs epochs 0 and 1, plus a blank,
    # a warning, a cut-short line and a carriage return.
    path = "runs/2026-06-01_00:00:00_cnn_fold0/log_fold0.txt"
    rows = [(path, 1, _line(0, 0, 3, 0.1)), (path, 2, ""), (path, 3, _line(0, 1, 3, 0.2, tr="nan")),
            (path, 4, "WARNING: grad scale reduced"), (path, 5, _line(0, 0, 3, 0.3)),
            (path, 6, _line(0, 1, 3, 0.4, loss="Label", cr="\r")), (path, 7, "Fold 0, Epoch 2/3, lr")]
    logs = spark.createDataFrame(rows, "path string, line_no int, text string")
    hist = {r.epoch: r for r in H.history(logs).collect()}
    assert sorted(hist) == [0, 1]
    assert hist[0].line_no == 5 and hist[0].val_f1 == 0.3
    assert hist[1].line_no == 6 and hist[1].loss_name == "Label" and hist[1].epochs == 3
    assert hist[0].run_id == "2026-06-01_00:00:00_cnn_fold0"
    skipped = H.skipped_lines(logs).first()
    assert skipped.n_skipped == 3 and skipped.n_lines == 7


def test_improving_and_retained(spark):
    f1 = [0.0, 0.5, 0.6, 0.6, 0.55, 0.7, 0.8, 0.75]
    rows = [("r", 2, e, v) for e, v in enumerate(f1)]
    hist = spark.createDataFrame(rows, "run_id string, fold int, epoch int, val_f1 double")
    improving = H.improving_epochs(hist)
    assert sorted(r.epoch for r in improving.collect()) == [1, 2, 5, 6]
    kept = {r.epoch: r for r in H.retained_checkpoints(improving).collect()}
    assert sorted(kept) == [2, 5, 6]
    assert kept[6].is_best and kept[6].keep_rank == 1 and not kept[5].is_best
    assert kept[6].name == "best_score_fold2_006.pth"


def test_only_whole_lines_match(spark):
    line = "Fold 0, Epoch 1/9, lr: 0.1,tr loss: 0.5, val loss: 0.4,val_acc: 0.8, val_f1: 0.7,time: 3"
    texts = [line, line + "\r", line + "\r\r", line + "\n", "junk"]
    logs = spark.createDataFrame([("runs/a_fold0/log.txt", i, t) for i, t in enumerate(texts)], "path string, line_no int, text string")
    assert [r.matched for r in H.parse_lines(logs).orderBy("line_no").collect()] == [True, True, False, False, False]
