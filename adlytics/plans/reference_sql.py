"""Reference SQL for the jobs, for checking them against an independent engine.

Each ``sql/<job>.sql`` file is one self-contained DuckDB ``SELECT`` over
views named after the tables (``ad_events``, ``app_dict_lines``, ...).  It
states what the job returns in plain SQL, without regard to scale, so the
Spark job can be compared with it on small data.  A file may name another
job as ``@job@``, which stands for that job's rows.
"""

from __future__ import annotations

import re
from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files("adlytics.plans").joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    text = resources.files("adlytics.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"@(\w+)@", lambda job: f"({reference_sql(job[1])})", text)
