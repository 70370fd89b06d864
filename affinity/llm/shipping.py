"""Making the library importable on the executors, so that its caches live as long as a Python worker."""

from __future__ import annotations

import os
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import affinity

_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Send the package's source files to the executors, once for each application."""
    context = spark.sparkContext
    if context.applicationId in _SHIPPED:
        return
    root = Path(affinity.__file__).parent
    archive = os.path.join(tempfile.mkdtemp(prefix="affinity-library-"), "affinity.zip")
    with zipfile.ZipFile(archive, "w") as target:
        for path in sorted(root.rglob("*.py")):
            target.write(path, path.relative_to(root.parent))
    context.addPyFile(archive)
    _SHIPPED.add(context.applicationId)
