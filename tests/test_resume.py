"""A job started in a new session goes on where the last session stopped."""

from __future__ import annotations

import json
import os
import subprocess
import sys

from conftest import data_root

RUN = """
import json, sys
from pyspark.sql import SparkSession
from nordlys.plans import traffic
from nordlys.session import output_dir
root, shared = sys.argv[1:]
spark = (SparkSession.builder.master("local[2]").config("spark.checkpoint.dir", shared)
         .config("spark.sql.shuffle.partitions", "4").config("spark.ui.enabled", "false").getOrCreate())
out = output_dir(spark, "traffic_hours", root)
rows = traffic.traffic_volume(spark, root).count()
print(json.dumps([out, rows, spark.read.parquet(out + "/landings").count()]))
"""


def test_second_session_takes_in_nothing_twice(tmp_path):
    root = data_root("sf0.001")
    runs = [subprocess.run([sys.executable, "-c", RUN, root, str(tmp_path)], capture_output=True, text=True,
                           check=True, env=os.environ | {"PYTHONPATH": os.getcwd()}) for _ in range(2)]
    first, second = (json.loads(r.stdout.strip().splitlines()[-1]) for r in runs)
    assert first == second and first[1] > 0
