"""Make this package importable on the executors, for the few steps that run Python there."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from uuid import uuid4

from pyspark.sql import SparkSession

from clickloom.storage.files import Folder
from clickloom.storage.scratch import scratch_folder

_shipped_application_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package via scratch storage once per application, unless it was submitted with ``--py-files``."""
    package_dir = Path(__file__).parents[1]
    app_id = spark.sparkContext.applicationId
    if app_id in _shipped_application_ids or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    folder = Folder(spark, scratch_folder(spark, "code"))
    archive_name = f"{package_dir.name}-{uuid4().hex}.zip"
    folder.create(archive_name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{archive_name}")
    _shipped_application_ids.add(app_id)
