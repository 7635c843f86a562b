import inspect

import pytest

from writflow.__main__ import JOBS, main


def test_every_command_line_job_takes_a_session_and_a_tables_folder():
    assert len(JOBS) >= 45
    for name, job in JOBS.items():
        params = list(inspect.signature(job).parameters)
        assert params[:2] == ["spark", "tables_dir"], name
        assert job.__name__ == name


def test_unknown_job_is_rejected():
    with pytest.raises(SystemExit):
        main(["job", "no_such_job", "--tables", "x", "--out", "y"])
