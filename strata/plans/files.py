"""Small text files on the cluster's storage, through Hadoop's file systems."""

from __future__ import annotations

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """(file system, Hadoop path) of a path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of a table's partition column, from the names of its folders."""
    fs, root = file_system(spark, path)
    names = [f.getPath().getName() for f in fs.listStatus(root)] if fs.exists(root) else []
    return [name.removeprefix(f"{column}=") for name in names if name.startswith(f"{column}=")]


def read_newest(spark: SparkSession, folder: str) -> str | None:
    """Text of the file whose name comes last in `folder`, or None if there is none."""
    fs, root = file_system(spark, folder)
    if not fs.exists(root):
        return None
    files = [f.getPath() for f in fs.listStatus(root) if not f.getPath().getName().startswith((".", "_"))]
    if not files:
        return None
    stream = fs.open(max(files, key=lambda path: path.getName()))
    try:
        return stream.readUTF()
    finally:
        stream.close()


def write_new(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Add a file to `folder`; readers see it whole or not at all."""
    fs, hidden = file_system(spark, f"{folder}/.{name}")
    stream = fs.create(hidden, False)
    try:
        stream.writeUTF(text)
    finally:
        stream.close()
    if not fs.rename(hidden, file_system(spark, f"{folder}/{name}")[1]):
        raise OSError(f"could not write {folder}/{name}")
