import os
import subprocess
import sys


def test_lists_jobs():
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run(
        [sys.executable, "-m", "skein", "--list"], cwd=root, capture_output=True, text=True, timeout=120, check=True
    ).stdout.split()
    assert {"order_amounts", "message_day_load", "token_overlap_pairs", "stream_load_by_day"} <= set(out)
    assert "allow_duplicate_keys" not in out
