"""The operators and their entry points can be imported before a Spark session exists."""

import subprocess
import sys


def test_modules_import_without_a_session():
    subprocess.run([sys.executable, "-c", "import adlens.llm.queries"], check=True)
