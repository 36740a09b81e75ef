"""Setup helpers for Python workers on Spark executors."""

import gc
import io
import threading
import uuid
import weakref
import zipfile
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession

from starcast.sources.files import write_bytes
from starcast.sources.scratch import get_scratch_dir

_shipped_contexts = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip this package and distribute it to the executors through the shared directory, once per application.

    Does nothing if the package was loaded from an archive, since ``--py-files`` has already distributed it.
    """
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _ship_lock:
        if sc in _shipped_contexts or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        # Executors that start later also fetch the archive, so keep it outside the scratch folder that may be deleted.
        archive_path = f"{get_scratch_dir(spark)}/starcast-code-{uuid.uuid4().hex}.zip"
        write_bytes(spark, archive_path, zip_buffer.getvalue())
        sc.addPyFile(archive_path)
        _shipped_contexts.add(sc)


@cache
def settle_worker() -> None:
    """Exclude this worker's imported modules from garbage collection. Call it in stages with thousands of tasks.

    A worker runs GC after every task, and rescanning its libraries takes longer than a small task itself.
    """
    gc.freeze()
