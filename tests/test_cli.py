import subprocess
import sys


def test_lists_every_job():
    from tidemark.jobs import JOBS

    out = subprocess.run(
        [sys.executable, "-m", "tidemark", "list"], capture_output=True, text=True, check=True
    ).stdout.split()
    assert out == sorted(JOBS)
