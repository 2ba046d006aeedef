"""Distribute this package so that local and remote Python workers can import it."""

import io
import zipfile
from contextlib import closing
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import SparkSession

from fare_engine.session import new_work_folder
from fare_engine.sources.files import hadoop_path

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_contexts = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship the sources to the executors once per application. No-op when running from a ``--py-files`` zip."""
    if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    file_system, zip_path = hadoop_path(
        spark, f"{new_work_folder(spark, 'library')}/{_PACKAGE_DIR.name}_sources.zip"
    )
    with closing(file_system.create(zip_path, False)) as stream:
        stream.write(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(file_system.makeQualified(zip_path).toString())
    _shipped_contexts.add(spark.sparkContext)
