"""Run one job and write its result: ``python -m playerlake JOB DATA_DIR OUT_DIR``.

On a cluster, submit this file with ``spark-submit`` and ship the package
with ``--py-files``.
"""

from __future__ import annotations

import argparse

from playerlake.plans import (acquisition_jobs, activity_jobs, crm_jobs, feature_jobs, import_jobs, maintained_jobs,
                              mart_jobs, model_jobs, report_jobs, revenue_jobs, scoring_jobs)
from playerlake.session import build_session

MODULES = [acquisition_jobs, activity_jobs, revenue_jobs, crm_jobs, feature_jobs, scoring_jobs, import_jobs, mart_jobs,
           maintained_jobs, model_jobs, report_jobs]


def find_job(name: str):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main() -> None:
    p = argparse.ArgumentParser(description="Run one playerlake job over a folder of source tables.")
    p.add_argument("job")
    p.add_argument("data_dir")
    p.add_argument("out_dir")
    p.add_argument("--mode", default="errorifexists", help="write mode of the result (overwrite, append, ...)")
    a = p.parse_args()
    spark = build_session()
    find_job(a.job)(spark, a.data_dir).write.mode(a.mode).parquet(a.out_dir)


if __name__ == "__main__":
    main()
