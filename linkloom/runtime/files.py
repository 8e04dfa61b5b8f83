"""File system utilities for HDFS, object store and local paths."""

from __future__ import annotations

from pyspark.sql import SparkSession

COMPLETE_MARKER = "_COMPLETE"


def _path_class(spark: SparkSession):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")


def _resolve(spark: SparkSession, path: str):
    hadoop_path = _path_class(spark)(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def child(folder: str, name: str) -> str:
    """Return the path of ``name`` inside ``folder``."""
    return f"{str(folder).rstrip('/')}/{name}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hadoop_path = _resolve(spark, path)
    fs.create(hadoop_path).close()


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Create the completion marker to indicate that ``folder`` is fully written."""
    touch(spark, child(folder, COMPLETE_MARKER))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the marker written by ``mark_complete``."""
    return exists(spark, child(folder, COMPLETE_MARKER))


def list_complete_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of the folders in ``parent`` that are marked complete."""
    fs, _ = _resolve(spark, parent)
    path_class = _path_class(spark)
    return [
        name
        for name in list_names(spark, parent)
        if fs.exists(path_class(child(child(parent, name), COMPLETE_MARKER)))
    ]


def delete_owned_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a path. Use only for paths that the calling job named and wrote."""
    fs, hadoop_path = _resolve(spark, path)
    fs.delete(hadoop_path, True)


def _raw_file_system(fs):
    """Unwrap the local file system, whose checksum layer does not support concatenation."""
    return fs.getRawFileSystem() if fs.getUri().getScheme() == "file" else fs


def runs_locally(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with the driver and tasks in one process."""
    return spark.sparkContext.master.split("[")[0] == "local"


def can_concatenate(spark: SparkSession, path: str) -> bool:
    """Return whether the file system can concatenate files natively.

    HDFS does so without moving data. A mounted folder would copy the data through the driver,
    which is only acceptable in local mode.
    """
    fs, hadoop_path = _resolve(spark, path)
    if fs.getUri().getScheme() == "file":
        return runs_locally(spark)
    return fs.hasPathCapability(hadoop_path, "fs.capability.paths.concat")


def concatenate(
    spark: SparkSession, folder: str, names: list[str], target: str
) -> None:
    """Natively concatenate the named files in ``folder``, in the given order, into ``target``.

    ``target`` becomes visible only once complete. Some file systems delete the source files.
    """
    fs, temp_path = _resolve(spark, child(folder, "_joining"))
    fs = _raw_file_system(fs)
    path_class = _path_class(spark)
    parts = [path_class(child(folder, name)) for name in names]
    parts = [part for part in parts if fs.getFileStatus(part).getLen() > 0]
    fs.create(temp_path).close()
    if parts:
        sources = spark.sparkContext._gateway.new_array(path_class, len(parts))
        for index, part in enumerate(parts):
            sources[index] = part
        fs.concat(temp_path, sources)
    if not fs.rename(temp_path, path_class(target)):
        raise OSError(f"could not create {target}")
