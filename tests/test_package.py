import os
import subprocess
import sys
from pathlib import Path

from conftest import sf_dir

TOP = str(Path(__file__).parents[1])


def test_executors_get_the_package(tmp_dir):
    """A job with Python functions runs from a folder that does not hold the package."""
    job = f"""
import sys
sys.path.append({TOP!r})
from spendcast.session import build_session
from spendcast.plans.message_reports import decode_messages
spark = build_session("local[2]")
build_session()  # a second call ships nothing more
assert len([x for x in spark.sparkContext.listFiles if "spendcast" in x]) == 1
assert decode_messages(spark, {sf_dir("sf0.001")!r}).where("email is not null").count() > 0
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", job], cwd=tmp_dir, env=env, capture_output=True,
                          text=True, timeout=200)
    assert done.returncode == 0, done.stderr[-2000:]
