"""A local session works without any setting of the user's."""

import os
import subprocess
import sys

from tests import crawl_fixture

EXAMPLE = """
import sys
from seatwise.plans import capture_jobs
from seatwise.session import local_session
print("rows", capture_jobs.strict_city_ranking(local_session(2), sys.argv[1]).count())
"""


def test_ranking_in_a_fresh_local_session(spark, tmp_path):
    root = crawl_fixture.build(spark, str(tmp_path))
    here = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"PYTHONPATH": os.pathsep.join([here, os.environ.get("PYTHONPATH", "")])}
    done = subprocess.run([sys.executable, "-c", EXAMPLE, root], capture_output=True, text=True, env=env, timeout=300)
    assert "rows 6" in done.stdout, done.stderr[-2000:]
