"""Job settings: the secret key, the run id, the job clock and where files go.

* ``key`` decides every stable pseudonym and stable shuffle. Set it with the
  session option ``spark.pallium.key``; a fixed development key is used, with a
  warning, when none is set.
* ``run_id`` decides the draws that change on every run (Random, RandomFromSet,
  fresh GUIDs). Set ``spark.pallium.runId`` to repeat a run; otherwise each job
  draws a new one.
* ``clock`` is the job's start time, the value of ``getdate()`` defaults. Pinned
  once per job so every row, and every re-executed task, sees the same instant.
* Files the jobs write (map store, masked copies, quarantines, streaming state)
  go under the session's ``spark.checkpoint.dir``, the shared folder the cluster
  names for durable intermediate state, unless a path is passed explicitly.
"""

from __future__ import annotations

import datetime as _dt
import logging
import tempfile
import uuid
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from pallium.functions.keyed import SALT_PREFIX

log = logging.getLogger("pallium")

DEVELOPMENT_KEY = "pallium-development-key"


@dataclass(frozen=True)
class MaskSettings:
    key: str
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    clock: _dt.datetime = field(default_factory=lambda: _dt.datetime.now().replace(microsecond=0))

    def with_key(self, key: str) -> "MaskSettings":
        return MaskSettings(key=key, run_id=self.run_id, clock=self.clock)


def settings_from_session(spark: SparkSession, key: str | None = None,
                          run_id: str | None = None) -> MaskSettings:
    """Settings from arguments, falling back to session options."""
    if key is None:
        key = spark.conf.get("spark.pallium.key", None)
    if key is None:
        log.warning("spark.pallium.key is not set; using the development key")
        key = DEVELOPMENT_KEY
    if run_id is None:
        run_id = spark.conf.get("spark.pallium.runId", None) or uuid.uuid4().hex
    clock_text = spark.conf.get("spark.pallium.clock", None)
    clock = (_dt.datetime.fromisoformat(clock_text) if clock_text
             else _dt.datetime.now().replace(microsecond=0))
    return MaskSettings(key=key, run_id=run_id, clock=clock)


def redaction_regex() -> str:
    """A pattern for ``spark.sql.redaction.string.regex`` that hides salts in plans."""
    return SALT_PREFIX + "[0-9a-f]+:"


def protect_salts(spark: SparkSession) -> None:
    """Hide salts in plans, logs and the SQL tab unless the session already redacts something."""
    if not spark.conf.get("spark.sql.redaction.string.regex", None):
        spark.conf.set("spark.sql.redaction.string.regex", redaction_regex())


def work_root(spark: SparkSession) -> str:
    """The shared folder for files jobs write: the session's checkpoint folder.

    In local mode with no checkpoint folder set, a fresh temporary folder is made
    and registered as the checkpoint folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="pallium-")
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    raise RuntimeError("set spark.checkpoint.dir to a shared folder for the masking jobs' files")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the work root."""
    stamp = _dt.datetime.now().strftime("%Y%m%d-%H%M%S")
    return f"{work_root(spark)}/pallium/{job}-{stamp}-{uuid.uuid4().hex[:8]}"
