from tessera.session import shared_root, work_dir


def test_shared_root_comes_from_the_session(spark):
    assert shared_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_work_dirs_are_fresh(spark):
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b
    assert a.startswith(shared_root(spark) + "/job-")
