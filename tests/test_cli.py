"""The command line runs a named job and writes its result."""

from framesift.__main__ import main


def test_cli_lists_jobs_on_bad_input(capsys):
    assert main(["no-such-job", "x"]) == 2
    assert "plate_frames_warm" in capsys.readouterr().out
