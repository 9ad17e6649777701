"""Where jobs keep their outputs and streaming checkpoints.

On a cluster the shared folder named by ``spark.checkpoint.dir`` is used,
so outputs and checkpoints survive the loss of any executor.  Only when the
setting is absent in a local session, as in tests, is a fresh local folder
created and set; a cluster without the setting is an error.  Every output goes to a new folder of its own; nothing
existing is overwritten or removed.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def work_base(spark: SparkSession) -> str:
    """The shared work folder of the session (``spark.checkpoint.dir``)."""
    sc = spark.sparkContext
    base = sc.getConf().get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not base:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="tessera-work-")
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A path that does not exist yet, under the work folder, for ``name``."""
    return f"{work_base(spark)}/{name}/run-{uuid.uuid4().hex}"
