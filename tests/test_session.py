"""Where jobs put their outputs: under the session's shared folder, fresh for every run."""

from __future__ import annotations

import os

from skewkit.session import new_output_dir, shared_dir


def test_outputs_go_under_the_configured_folder(spark, scratch):
    base = shared_dir(spark)
    assert base.replace("file:", "").startswith(os.path.join(scratch, "checkpoints"))
    first, second = new_output_dir(spark, "job"), new_output_dir(spark, "job")
    assert first != second and first.startswith(base) and second.startswith(base)
    assert not os.path.exists(first.replace("file:", ""))
    assert spark.sparkContext.getCheckpointDir() is not None
