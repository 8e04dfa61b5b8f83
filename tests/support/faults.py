"""Fault injection helpers that simulate cluster failures in a local Spark session."""


def simulate_executor_loss(spark):
    """Drop all shuffle outputs and cached blocks, and return the number of blocks dropped."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    block_manager_master = spark_env.blockManager().master()
    n_blocks = sum(
        status.rddBlocks().size() for status in block_manager_master.getStorageStatus()
    )
    for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs().keySet()):
        block_manager_master.removeRdd(rdd_id, True)
    return n_blocks
