"""API responses landed as files, one whole file per response.

What is known about a response besides its text is in its path: ``endpoint``, ``symbol``, the time of the
request in microseconds, and a number that tells responses apart. Endpoint and symbol are written so that
any text survives: characters that a path can't hold are escaped, and long texts go over several folders.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: File systems limit the length of a name, and a character may take three letters here.
NAME_CHARS = 200


def path_text(text: Column) -> Column:
    """Any text in letters that every file system and URL takes as they are."""
    escaped = F.replace(F.replace(F.url_encode(text), F.lit("+"), F.lit("%20")), F.lit("*"), F.lit("%2A"))
    # Later folders begin with a minus sign, since names that begin with a dot count as hidden.
    return F.regexp_replace(F.replace(escaped, F.lit("%"), F.lit("~")), f"(.{{{NAME_CHARS}}})", "$1/-")


def text_of_path(part: Column) -> Column:
    """The text that :func:`path_text` wrote."""
    return F.url_decode(F.replace(F.replace(part, F.lit("/-"), F.lit("")), F.lit("~"), F.lit("%")))


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``folder``, and the folder's path there."""
    local = folder.removeprefix("file:")
    return (fs.LocalFileSystem(), "/" + local.lstrip("/")) if local.startswith("/") else fs.FileSystem.from_uri(folder)


def land_responses(responses: DataFrame, folder: str) -> int:
    """Write each response's ``payload``, and nothing else, to a file of its own below ``folder``; returns their number.

    Files are named by the rows' place in the input. Give rows that come in the same order each time, as
    stored ones do: a task that runs again then writes the same files again. All four columns must be filled.
    """
    name = F.concat(
        F.lit("endpoint="), path_text(F.col("endpoint")), F.lit("/symbol="), path_text(F.col("symbol")),
        F.lit("/"), F.unix_micros("requested_at").cast("string"), F.lit("-"), F.monotonically_increasing_id().cast("string"), F.lit(".json"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = file_system(folder)
        for batch in batches:
            for path, payload in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                files.create_dir(f"{root}/{path.rpartition('/')[0]}", recursive=True)
                with files.open_output_stream(f"{root}/{path}") as out:
                    out.write(payload)
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows], pa.int64())], ["files"])

    written = responses.select(name.alias("name"), F.col("payload").cast("binary").alias("payload")).mapInArrow(write, "files long")
    return written.agg(F.sum("files")).first()[0] or 0


def landed_responses(spark: SparkSession, folder: str) -> DataFrame:
    """All responses below ``folder`` as a table: ``symbol``, ``endpoint``, ``requested_at`` and ``payload``.

    Every file is one response, however many lines it has. Folder names are read as text, never as numbers or dates.
    """
    store, root = file_system(folder)
    # Spark leaves out files without content, so these are listed apart.
    empty = [(f.path, b"") for f in store.get_file_info(fs.FileSelector(root, recursive=True)) if f.is_file and not f.size and f.extension == "json"]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.json").load(folder).select("path", "content")
    files = files.union(spark.createDataFrame(empty, "path string, content binary"))
    parts = r"/endpoint=([^=]*)/symbol=([^=]*)/(-?[0-9]+)-[0-9]+\.json$"
    part = lambda i: F.regexp_extract("path", parts, i)
    return files.select(
        text_of_path(part(2)).alias("symbol"), text_of_path(part(1)).alias("endpoint"), F.timestamp_micros(part(3).cast("long")).alias("requested_at"), F.col("content").cast("string").alias("payload")
    )
