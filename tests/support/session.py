"""The SparkSession shared by all tests. It stops at process exit, so no fixture stops it early."""

import atexit

from pyspark.sql import SparkSession

from boxwright.runtime import get_session


def shared_session(tmp_path_factory):
    if active_session := SparkSession.getActiveSession():
        return active_session
    # Thousands of tiny jobs run faster with the optimising JIT compiler disabled.
    java_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    session = get_session(
        # Allow two attempts per task so that tests can fail the first one.
        "local[6,2]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # As on a cluster, workers cannot import the package from their working directory.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
            "spark.eventLog.rolling.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": java_options,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    atexit.register(session.stop)
    return session
