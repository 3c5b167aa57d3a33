"""Hadoop FileSystem helpers for operations the DataFrame API lacks. None of them deletes data."""

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    # Looking up the fully qualified class name takes one Py4J call instead of five.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def list_paths_at_depth(spark: SparkSession, folder: str, depth: int) -> list[str]:
    """List path suffixes ``depth`` levels below ``folder``, skipping names that Spark treats as hidden."""
    suffixes = [""] if exists(spark, folder) else []
    for _ in range(depth):
        entries = [
            (parent, name)
            for parent in suffixes
            for name in list_names(spark, folder + parent)
        ]
        suffixes = [
            f"{parent}/{name}"
            for parent, name in entries
            if not name.startswith(("_", "."))
        ]
    return suffixes


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within the same file system. Fails if ``target`` already exists."""
    fs, target_path = _locate(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.exists(parent := target_path.getParent()):
        fs.mkdirs(parent)
    if not fs.rename(_locate(spark, source)[1], target_path):
        raise OSError(f"Could not rename {source} to {target}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file. Fails if the file already exists."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
