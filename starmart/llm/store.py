"""Files that tasks write to and read from the session's shared work folder."""

from __future__ import annotations

import json
import os
import re
import tempfile
from functools import lru_cache
from pathlib import Path

import numpy as np
from pyarrow import fs
from pyspark.sql import SparkSession


def import_on_workers(spark: SparkSession) -> None:
    """Let Python workers on this machine import the package from where it was loaded here.

    On a cluster the package must be installed or sent along, as for any Spark job.
    """
    root = str(Path(__file__).resolve().parents[2])
    known = spark.sparkContext.environment.get("PYTHONPATH", "")
    if root not in known.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [known, root]))


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path behind a folder's address, as Spark writes it (``file:/...``,
    ``hdfs://...``, ``s3a://...`` or a plain path)."""
    local = re.match(r"(?:file:/*)?(/.*|[^/:]+(/.*)?)$", re.sub(r"^file:/*", "/", uri))
    if local:
        return fs.LocalFileSystem(), local[1]
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def write_arrays(folder: str, name: str, arrays: dict[str, np.ndarray]) -> str:
    """Store arrays one after another in a file and return its layout, with which they are mapped."""
    files, path = open_folder(folder)
    files.create_dir(path, recursive=True)
    layout, at = {}, 0
    with files.open_output_stream(f"{path}/{name}", compression=None) as stream:
        for key, array in arrays.items():
            data = np.ascontiguousarray(array).tobytes()
            layout[key] = (str(array.dtype), at, len(array))
            stream.write(data + bytes(-len(data) % 8))
            at += len(data) + -len(data) % 8
    return json.dumps({"name": name, "arrays": layout})


@lru_cache(maxsize=None)
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="starmart-arrays-")


def map_arrays(folder: str, layout: str) -> dict[str, np.ndarray]:
    """Memory-map the arrays of a stored file, fetching it first if its folder is remote."""
    files, path = open_folder(folder)
    stored = json.loads(layout)
    local = f"{path}/{stored['name']}"
    if not isinstance(files, fs.LocalFileSystem):
        remote, local = local, os.path.join(_local_folder(), stored["name"])
        if not os.path.exists(local):
            fs.copy_files(remote, f"{local}.{os.getpid()}", source_filesystem=files, destination_filesystem=fs.LocalFileSystem())
            os.replace(f"{local}.{os.getpid()}", local)
    return {key: np.memmap(local, dtype=kind, mode="r", offset=at, shape=(n,)) if n else np.empty(0, dtype=kind)
            for key, (kind, at, n) in stored["arrays"].items()}
