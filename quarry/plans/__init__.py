"""The jobs.  Each public job takes ``(spark, data_dir)``, reads the tables
it needs from ``data_dir`` and returns a DataFrame; the DataFrame-level
building blocks beside them take and return DataFrames."""

from __future__ import annotations

from importlib import resources


def load_sql(package: str, name: str) -> str:
    """Reference SQL shipped beside a job, ``<name>.sql`` in ``package``."""
    return resources.files(package).joinpath(f"{name}.sql").read_text()
