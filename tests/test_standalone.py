"""The library and its tests import on their own, with no helper or entry module present."""

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

BLOCKER = """
import importlib.abc, pkgutil, sys
class Block(importlib.abc.MetaPathFinder):
    def find_spec(self, name, path=None, target=None):
        if name.split('.')[0] in ('_checks', '__spark_entry__'):
            raise ImportError('blocked: ' + name)
        return None
sys.meta_path.insert(0, Block())
import edumart, tests
for pkg in (edumart, tests):
    for m in pkgutil.walk_packages(pkg.__path__, pkg.__name__ + '.'):
        __import__(m.name)
print('ok')
"""


def test_library_and_tests_import_without_helpers():
    out = subprocess.run([sys.executable, "-c", BLOCKER], cwd=ROOT, capture_output=True, text=True, timeout=300,
                         env={**os.environ, "PYTHONPATH": os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])})
    assert out.returncode == 0, out.stderr[-2000:]
    assert out.stdout.strip().endswith("ok")
