"""Job settings and the checkpoint folder lookup."""

from __future__ import annotations

from enrichkit.session import JOB_SETTINGS, apply_job_settings, checkpoint_root


def test_apply_job_settings_and_restore(spark):
    saved = {k: spark.conf.get(k, None) for k in JOB_SETTINGS}
    try:
        apply_job_settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m"})
        assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
        assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "128m"
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_checkpoint_root_is_the_context_folder(spark):
    root = checkpoint_root(spark)
    assert root and root == spark.sparkContext.getCheckpointDir()
