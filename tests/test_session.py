from historymart.session import job_dir, shared_dir


def test_job_folders_are_new_per_execution_and_shared(spark):
    base = shared_dir(spark)
    assert base == spark.conf.get("spark.historymart.work.dir")
    a, b = job_dir(spark, "some_job"), job_dir(spark, "some_job")
    assert a != b
    assert a.startswith(f"{base.rstrip('/')}/historymart/some_job/")
    assert spark.sparkContext.getCheckpointDir()
