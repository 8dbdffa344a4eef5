"""Session helpers: job settings and per-run work folders."""

from starmart.session import JOB_SETTINGS, checkpoint_root, use_job_settings, work_dir


def test_job_settings_are_applied(spark):
    use_job_settings(spark)
    for key, value in JOB_SETTINGS.items():
        assert spark.conf.get(key) == value


def test_work_dirs_are_fresh_and_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = work_dir(spark, "x"), work_dir(spark, "x")
    assert a != b and a.startswith(root.rstrip("/")) and b.startswith(root.rstrip("/"))
