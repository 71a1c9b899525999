"""The command line runs the study job end to end and the dashboard over saved results."""

import os

import pytest

from moodledger.__main__ import main


def test_study_command_writes_every_table(spark, small_dir, tmp_path, capsys):
    out = str(tmp_path / "study")
    main(["--master", "local[2]", "study", small_dir, out])
    written = set(os.listdir(out))
    assert {"enriched_fills", "pnl_by_regime", "account_segments", "segment_pnl_by_regime"} <= written
    assert "pnl_by_regime" in capsys.readouterr().out


def test_dashboard_names_missing_results(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        main(["--master", "local[2]", "dashboard", str(tmp_path / "nothing")])
