import os
import subprocess
import sys

from signalyard.session import CHECKPOINT_CONF, fresh_dir, fresh_name, shared_root

LOCAL_JOB = """
from pyspark.sql import SparkSession
from signalyard.session import fresh_dir, shared_root
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
assert spark.conf.get("spark.checkpoint.dir", None) is None
path = fresh_dir(spark, "run")
spark.range(3).write.parquet(path)
assert path.startswith(shared_root(spark) + "/run-") and spark.read.parquet(path).count() == 3
"""


def test_fresh_folders_stand_under_the_shared_root(spark):
    root = shared_root(spark)
    setting = spark.conf.get(CHECKPOINT_CONF, None)
    assert root == (setting.rstrip("/") if setting else shared_root(spark))
    a, b = fresh_dir(spark, "run"), fresh_dir(spark, "run")
    assert a != b and a.startswith(root + "/run-")
    assert fresh_name("t") != fresh_name("t")


def test_local_session_without_the_setting_gets_a_folder(tmp_path):
    folder = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    # No settings file, and a process of its own, as a process has one context.
    environment = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": folder}
    subprocess.run([sys.executable, "-c", LOCAL_JOB], env=environment, check=True, timeout=120)
