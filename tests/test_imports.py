"""Every module imports without a running Spark session."""

from __future__ import annotations

import pkgutil
import subprocess
import sys

import quillcount


def test_modules_import_without_a_session():
    names = [m.name for m in pkgutil.walk_packages(quillcount.__path__, "quillcount.") if not m.name.endswith("__main__")]
    code = "import importlib\n" + "".join(f"importlib.import_module({n!r})\n" for n in names)
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=120)
    assert done.returncode == 0, done.stderr
