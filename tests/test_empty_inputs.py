"""Every job runs on empty tables (same schemas) without failing."""

from __future__ import annotations

from kestrel.__main__ import jobs
from kestrel.tables import SCHEMAS


def test_every_job_handles_empty_tables(spark, tmp_path):
    base = tmp_path / "empty"
    for name, ddl in SCHEMAS.items():
        spark.createDataFrame([], ddl).write.parquet(str(base / f"{name}.parquet"))
    failures = []
    for name, job in sorted(jobs().items()):
        try:
            job(spark, str(base)).collect()
        except Exception as exc:
            failures.append(f"{name}: {type(exc).__name__}")
    assert failures == []
