"""Writers for the published outputs: JSON Lines folders, one-file JSON Lines, Parquet and
per-profile exports.  Every writer replaces what an earlier run left at its target, so a
rerun or a restart after a failed run leaves exactly one copy.
"""

from __future__ import annotations

import os
import shutil
import sys
import uuid
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sessionlens.staging import stage
from sessionlens.storage import file_system, path_exists

# Python workers need not have this package installed: ship this module's code by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Folder name prefix of the per-profile exports: <root>/profile-id=<value>/.
PROFILE_PARTITION = "profile-id"
_NO_PROFILE = "__HIVE_DEFAULT_PARTITION__"
_ESCAPED = {i: f"%{i:02X}" for i in (*range(1, 32), *map(ord, "\"#%'*/:=?\\{[]^"), 127)}
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def write_jsonl(frame: DataFrame, path: str, *, explicit_nulls: bool) -> None:
    """One JSON object per row, replacing the folder; NULL fields written as null or left out."""
    (
        frame.write.mode("overwrite")
        .option("ignoreNullFields", str(not explicit_nulls).lower())
        .json(path)
    )


def write_single_jsonl(frame: DataFrame, path: str) -> None:
    """Exactly one JSON Lines data file under ``path``, every field present, NULL as null.

    One file means one writer: the rows stream through a single task without being held in
    memory, so feed it an already computed (materialised) result, not a wide plan.
    """
    (
        frame.coalesce(1)
        .write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .json(path)
    )


def write_parquet(frame: DataFrame, path: str) -> None:
    """Parquet under ``path``, replacing every earlier part."""
    frame.write.mode("overwrite").parquet(path)


def read_jsonl(frame_schema: StructType, spark, path: str) -> DataFrame:
    """Read a JSON Lines folder back with a declared schema."""
    return spark.read.schema(frame_schema).json(path)


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[str | None, pa.Buffer]]:
    """Each run of rows with the same first column, and the bytes of their second columns in one piece."""
    runs, lines = pc.run_end_encode(batch.column(0)), batch.column(1).cast(pa.large_binary())
    _, offsets, data = lines.buffers()
    offsets, start = np.frombuffer(offsets, np.int64)[lines.offset :], 0
    for value, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True):
        yield value, data[int(offsets[start]) : int(offsets[end])]
        start = end


def _write_folders(rows: DataFrame, target: str) -> DataFrame:
    """``folder`` and ``file`` of all files made: write ``line``, line end included, of rows, which are sorted by profile within each task, to one file for each profile and task under the mounted folder ``target``.

    A repeated task replaces its files by equal ones.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, folders = f"part-{TaskContext.get().partitionId():05d}.json", []
        for profile, group in groupby((run for batch in batches if len(batch) for run in _runs(batch)), key=lambda run: run[0]):
            folders.append(f"{PROFILE_PARTITION}={_NO_PROFILE if profile is None else profile.translate(_ESCAPED)}")
            folder = f"{target}/{folders[-1]}"
            os.makedirs(folder, exist_ok=True)
            with open(draft := f"{folder}/.{name}-{uuid.uuid4().hex}", "wb") as file:
                file.writelines(lines for _, lines in group)
            os.replace(draft, f"{folder}/{name}")
        yield pa.RecordBatch.from_arrays([pa.array(folders, pa.string()), pa.array([name] * len(folders), pa.string())], names=["folder", "file"])

    return stage(rows.select(PROFILE_PARTITION, F.col("line").cast("binary")).mapInArrow(write, "folder string, file string"), "exported-files")


def _replace_files(made: DataFrame, draft: str, target: str) -> None:
    """Move the files ``made`` under ``draft`` to the same folders under ``target``, where each takes the place of an older one.

    Older files beyond these, and those that have a checksum file, are left empty.  What replaces what is settled before the first move, so a repeated
    task goes on where the first one ended.
    """
    run = uuid.uuid4().hex[:12]

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plain, checked = [], []
            for folder in batch.column(0).to_pylist():
                names = set(os.listdir(path)) if os.path.isdir(path := f"{target}/{folder}") else set()
                data = sorted(name for name in names if name[0] not in "._")
                plain.append([name for name in data if f".{name}.crc" not in names])
                checked.append([name for name in data if f".{name}.crc" in names])
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(x, pa.list_(pa.string())) for x in (plain, checked))], names=["folder", "files", "plain", "checked"])

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                folder, plain = f"{target}/{row['folder']}", row["plain"]
                os.makedirs(folder, exist_ok=True)
                for i, file in enumerate(row["files"]):
                    new, source = f"{folder}/{file.removesuffix('.json')}-{run}.json", f"{draft}/{row['folder']}/{file}"
                    place = f"{folder}/{plain[i]}" if i < len(plain) else new
                    if os.path.exists(source):
                        os.replace(source, place)
                    if place != new and os.path.exists(place):
                        os.rename(place, new)
                for name in plain[len(row["files"]) :] + row["checked"]:
                    os.truncate(f"{folder}/{name}", 0)
            yield pa.RecordBatch.from_pydict({"folders": [len(batch)]})

    folders = made.groupBy("folder").agg(F.array_sort(F.collect_list("file")).alias("files"))
    pairs = stage(folders.mapInArrow(pair, "folder string, files array<string>, plain array<string>, checked array<string>"), "replaced-files")
    tasks = made.sparkSession.sparkContext.defaultParallelism
    pairs.repartition(tasks, "folder").mapInArrow(move, "folders long").agg(F.sum("folders")).collect()


def export_by_profile(frame: DataFrame, root: str, *, full_refresh: bool = False) -> None:
    """JSON Lines under ``root/profile-id=<value>/``, records keeping their ``profile_id``.

    Folder names are escaped as Spark does, so any id forms one folder; NULL and empty ids share
    Spark's default partition folder.  A rerun replaces only the folders of profiles present
    in ``frame`` (dynamic partition overwrite); ``full_refresh`` replaces the whole root.

    Rows are range-partitioned on (profile hash, row hash) before writing: small profiles share a
    task and get one file each, while a profile holding a large share of the rows spans
    several consecutive ranges, so its rows are written by several tasks instead of one.
    Making a file takes longer than writing its rows.  In the order of the ids themselves, thousands of
    tiny profiles with similar ids would fall into one range, and in too few ranges, which is what Spark
    makes of small tables unless their number is given, a few tasks would make all files.

    On local and mounted folders Hadoop starts several processes for each new file and folder, so there the tasks write
    the files themselves.  A new root appears whole, once all its files are written, and older files are replaced only then.
    """
    spark = frame.sparkSession
    exists = path_exists(spark, root)
    part = F.when(F.col("profile_id") != "", F.col("profile_id"))
    spread = F.xxhash64(*frame.columns)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    clustered = (
        frame.withColumn(PROFILE_PARTITION, part)
        .repartitionByRange(ranges, F.xxhash64(PROFILE_PARTITION), spread)
    )

    def write(rows: DataFrame, mode: str) -> None:
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", mode)
            .option("ignoreNullFields", "false")
            .partitionBy(PROFILE_PARTITION)
            .json(root)
        )

    system, path = file_system(spark, root)
    if system.getUri().getScheme() != "file":
        # Dynamic overwrite stages every folder and moves it into place; a new root has nothing
        # to keep, so it is written directly.
        write(clustered, "dynamic" if exists and not full_refresh else "static")
        return
    record = F.to_json(F.struct(*[F.col(f"`{c}`") for c in frame.columns]), {"ignoreNullFields": "false"})
    lines = clustered.select(PROFILE_PARTITION, F.concat(record, F.lit("\n")).alias("line")).sortWithinPartitions(PROFILE_PARTITION)
    target = path.toUri().getPath()
    if exists and full_refresh:
        write(clustered.limit(0), "static")
        _write_folders(lines, target)
        return
    draft = f"{os.path.dirname(target)}/.{os.path.basename(target)}-{uuid.uuid4().hex}"
    os.makedirs(draft)
    made = _write_folders(lines, draft)
    if exists:
        _replace_files(made, draft, target)
        shutil.rmtree(draft)  # only the folders that this run made are left in it
    else:
        os.rename(draft, target)


def refresh_profile_export(frame: DataFrame, changed: DataFrame, root: str) -> None:
    """Bring the folders of the profiles in ``changed`` in line with ``frame``, the whole feed; all others stay as they are.

    A profile that has no rows any more keeps its folder, with one blank line in it, which readers skip: Spark replaces only
    partitions that get data.
    """
    folder = F.when(F.col("profile_id") != "", F.col("profile_id"))
    changed = changed.select(folder.alias("changed")).distinct()
    rows = frame.join(changed, folder.eqNullSafe(F.col("changed")), "left_semi")
    export_by_profile(rows, root)
    left = rows.select(folder.alias("left")).distinct()
    emptied = changed.join(left, F.col("changed").eqNullSafe(F.col("left")), "left_anti")
    blank = emptied.select(F.lit("").alias("value"), F.col("changed").alias(PROFILE_PARTITION))
    blank.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PROFILE_PARTITION).text(root)


def read_profile_export(spark, root: str, schema: StructType | str) -> DataFrame:
    """Rows of a per-profile export with the records' own columns.

    The folders are found from the root, so no partition column is inferred from folder names
    (they cannot tell NULL from empty anyway); each record carries its ``profile_id``.  Spark would list
    each folder in a task of its own, which takes far longer than the listing: a few tasks for each core share them.
    """
    before = spark.conf.get(_LISTING_TASKS)
    spark.conf.set(_LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))
    try:
        return spark.read.schema(schema).option("recursiveFileLookup", True).json(root)
    finally:
        spark.conf.set(_LISTING_TASKS, before)


def export_inventory(spark, root: str) -> DataFrame:
    """Each folder of a per-profile export with its profile, the sorted paths of its data files below ``root``, and its rows.

    The profile is read from the records, which spell it exactly; NULL stands for the folder that NULL and empty ids share.
    """
    if not path_exists(spark, root):
        return spark.createDataFrame([], "folder string, profile_id string, files array<string>, row_count long")
    # File paths come with percent signs for special characters, but with plain plus signs.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    records = read_profile_export(spark, root, "profile_id string")
    rows = records.select("profile_id", F.regexp_extract(path, "([^/]+/[^/]+)$", 1).alias("file"))
    files = rows.groupBy("file").agg(F.max(F.when(F.col("profile_id") != "", F.col("profile_id"))).alias("profile_id"), F.count(F.lit(1)).alias("n"))
    return files.groupBy(F.substring_index("file", "/", 1).alias("folder")).agg(
        F.max("profile_id").alias("profile_id"), F.array_sort(F.collect_list("file")).alias("files"), F.sum("n").alias("row_count")
    )
