"""The command-line batch run over a small folder of text files."""

from __future__ import annotations

import os
import subprocess
import sys


def test_batch_command(tmp_path):
    plays = tmp_path / "plays"
    plays.mkdir()
    # Made-up play lines for the test.
    (plays / "p.txt").write_text("<A>\t<1%>\n\tNow, fair Hippolyta, our nuptial hour\n</A>\n")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=root)
    done = subprocess.run(
        [sys.executable, "-m", "quillcount", "--master", "local[2]", "batch",
         "--files-path", str(plays), "--store-dir", str(tmp_path / "store"), "--top-size", "2"],
        capture_output=True, text=True, timeout=300, env=env,
        cwd=root,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    out = done.stdout.splitlines()
    assert "files processed: 1" in out and "processed lines: 1" in out and "words: 6" in out
    assert "longest_words\t1\t9\thippolyta" in out
    assert sum(1 for line in out if line.startswith("common_words\t")) == 2
