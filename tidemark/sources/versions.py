"""Tables with versions: readers see one complete version, whatever runs are under way or have failed.

Below a table's root, ``data`` holds a new folder for everything that is written, and ``versions``
one small file for each published version. That file names the folders that make up each part of
the version, so several parts, such as a live table and its archive, are switched at once. It is put
in place by a rename, which fails if another run has published the same number before.

Nothing is deleted: readers of an older version go on undisturbed. Old folders can be removed once
no version in use names them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class StaleVersionError(RuntimeError):
    """Another run has published a version since this one began."""


@dataclass(frozen=True)
class Version:
    """number: 0 before anything is published. parts: per name, its schema and folders."""

    root: str
    number: int = 0
    parts: Mapping[str, dict] | None = None

    def read(self, spark: SparkSession, part: str, schema: StructType | str | None = None) -> DataFrame:
        """The rows of a part; an empty table of ``schema`` if the version has no such part."""
        found = (self.parts or {}).get(part)
        if found is None:
            if schema is None:
                raise LookupError(f"no version of {self.root} has a part {part!r}")
            return spark.createDataFrame([], schema)
        own = StructType.fromJson(found["schema"])
        tables = [spark.read.schema(own).parquet(f"{self.root}/data/{folder}") for folder in found["folders"]]
        return reduce(DataFrame.unionByName, tables)


def _file_context(spark: SparkSession, root: str):
    fs = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return fs, fs.FileContext.getFileContext(fs.Path(root).toUri(), conf)


def current(spark: SparkSession, root: str) -> Version:
    """The version that readers see now."""
    fs, files = _file_context(spark, root)
    folder = fs.Path(f"{root}/versions")
    if not files.util().exists(folder):
        return Version(root)
    names = [x.getPath().getName() for x in files.util().listStatus(folder)]
    numbers = [int(name) for name in names if name.isdigit()]
    if not numbers:
        return Version(root)
    stream = files.open(fs.Path(folder, f"{max(numbers):012d}"))
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return Version(root, max(numbers), json.loads(text))


def read(spark: SparkSession, root: str, part: str = "rows", schema: StructType | str | None = None) -> DataFrame:
    """A part of the current version."""
    return current(spark, root).read(spark, part, schema)


def publish(base: Version, parts: Mapping[str, DataFrame], added: Sequence[str] = (),
            partition_by: Mapping[str, list[str]] | None = None) -> Version:
    """Write the parts and switch readers to them at once; returns the new version.

    ``base`` is the version that the run began with. Parts in ``added`` are put behind what base
    holds of them, and parts of base that aren't given stay as they are. If a write fails, base
    stays current; if another run has published meanwhile, StaleVersionError is raised.
    """
    spark = next(iter(parts.values())).sparkSession
    described = dict(base.parts or {})
    for name, rows in parts.items():
        folder = uuid.uuid4().hex
        rows.write.partitionBy((partition_by or {}).get(name, [])).parquet(f"{base.root}/data/{folder}")
        before = described.get(name, {"folders": []})["folders"] if name in added else []
        described[name] = {"schema": json.loads(rows.schema.json()), "folders": [*before, folder]}

    fs, files = _file_context(spark, base.root)
    number = base.number + 1
    draft = fs.Path(f"{base.root}/drafts/{uuid.uuid4().hex}")
    final = fs.Path(f"{base.root}/versions/{number:012d}")
    for path in (draft, final):
        files.mkdir(path.getParent(), fs.permission.FsPermission.getDirDefault(), True)
    gateway = spark.sparkContext._gateway
    flags = spark.sparkContext._jvm.java.util.EnumSet.of(fs.CreateFlag.CREATE)
    stream = files.create(draft, flags, gateway.new_array(fs.Options.CreateOpts, 0))
    try:
        stream.write(json.dumps(described).encode("utf-8"))
    finally:
        stream.close()
    try:
        files.rename(draft, final, gateway.new_array(fs.Options.Rename, 0))
    except Exception as error:
        if files.util().exists(final):
            raise StaleVersionError(f"version {number} of {base.root} was published by another run") from error
        raise
    return Version(base.root, number, described)
