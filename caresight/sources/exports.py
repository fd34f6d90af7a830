"""Delimited exports whose layout changes from file to file.

People who export reports by hand reorder columns, respell headers, put titles above them and switch between separators and decimal
signs.  The layout of each file is found in its first bytes; files of one layout are then read together, and columns bind by name.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caresight.functions.text import try_cast
from caresight.operators.cleaning import header_name

SEPARATORS = ";,\t|"
HEAD_BYTES = 1 << 16
NUMBERS = ("double", "float", "decimal")


@dataclass(frozen=True)
class Layout:
    """How a file is written: its separator, and its header as it stands there."""

    separator: str
    header: tuple[str, ...]


def first_text(spark: SparkSession, path: str, encoding: str = "UTF-8", size: int = HEAD_BYTES) -> str:
    """The beginning of a file, decompressed if its name says that it is compressed."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    file = jvm.org.apache.hadoop.fs.Path(path)
    stream = file.getFileSystem(conf).open(file)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(file)
        plain = codec.createInputStream(stream) if codec else stream
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(jvm.org.apache.commons.io.input.BoundedInputStream(plain, size))
    finally:
        stream.close()
    return bytes(data).decode(encoding, errors="ignore").removeprefix("\ufeff")


def find_layout(head: str, wanted: set[str]) -> tuple[Layout, list[str]] | None:
    """The layout of a file that begins with ``head``, and the lines above its header.

    The header is the line with the most of the ``wanted`` names, whatever their case, accents and spaces.  None if no line has any.
    """
    best, lines = (0, None), head.splitlines()
    for at, line in enumerate(lines):
        for separator in SEPARATORS:
            if separator not in line and len(wanted) > 1:
                continue
            names = next(csv.reader([line], delimiter=separator))
            found = len({header_name(n) for n in names} & wanted)
            if found > best[0]:
                best = found, (Layout(separator, tuple(names)), lines[:at])
        if best[0] == len(wanted):
            break
    return best[1]


def number(c: Column, kind: str) -> Column:
    """A number with a dot or a comma before its decimals; of several signs, the last one is that and the others part thousands."""
    text = F.trim(c)
    comma = F.length(F.substring_index(text, ",", -1)) < F.length(F.substring_index(text, ".", -1))
    return try_cast(F.when(comma, F.replace(F.replace(text, F.lit("."), F.lit("")), F.lit(","), F.lit(".")))
                    .otherwise(F.replace(text, F.lit(","), F.lit(""))), kind)


def _typed(c: Column, kind: str) -> Column:
    if kind == "string":
        return c
    return number(c, kind) if kind.startswith(NUMBERS) else try_cast(F.trim(c), kind)


def read_delimited(spark: SparkSession, folder: str, columns: Mapping[str, str], pattern: str = "*.csv",
                   encoding: str = "UTF-8") -> tuple[DataFrame, DataFrame]:
    """All files under ``folder`` whose name matches ``pattern``, as rows and as malformed lines.

    ``columns`` maps each wanted name, in snake case without accents, to its type.  Rows have these columns with ``source_file`` and
    ``source_path``; a column that a file lacks is null, and so is a value that is not of its type.  Text stays as it was
    written, line breaks within quotes included.  Malformed lines (``text``, with the same two columns) have more or fewer fields
    than the header of their file; a file without any of the columns is listed with its first line.

    One task reads a file from end to end, as a quoted line break can't be told from a line's end further down.  The driver reads
    the first bytes of every file.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", True).load(folder)
             .filter("length > 0").select("path").orderBy("path"))
    layouts: dict[Layout, list[str]] = defaultdict(list)
    titles: dict[Layout, list[tuple[str, str, list[str]]]] = defaultdict(list)
    unknown: list[tuple[str, str, str]] = []
    for (path,) in files.toLocalIterator():
        head = first_text(spark, path, encoding)
        found = find_layout(head, set(columns))
        if found is None:
            unknown.append((head.partition("\n")[0], path.rpartition("/")[2], path))
            continue
        layout, above = found
        layouts[layout].append(path)
        titles[layout] += [(path, line, next(csv.reader([line], delimiter=layout.separator), [])) for line in above]

    place = "source_file string, source_path string"
    rows = [spark.createDataFrame([], ", ".join(f"`{c}` {kind}" for c, kind in columns.items()) + ", " + place)]
    malformed = [spark.createDataFrame(unknown, "text string, " + place)]
    for layout, paths in layouts.items():
        sound, broken = _scan(spark, layout, paths, titles[layout], encoding)
        # of columns with one name the first counts
        fields = {header_name(n): f"_{k}" for k, n in reversed(list(enumerate(layout.header)))}
        rows.append(sound.select(*[(_typed(F.col(fields[c]), kind) if c in fields else F.lit(None).cast(kind)).alias(c) for c, kind in columns.items()],
                                 "source_file", "source_path"))
        malformed.append(broken)
    return reduce(DataFrame.unionByName, rows), reduce(DataFrame.unionByName, malformed)


def _scan(spark: SparkSession, layout: Layout, paths: list[str], titles: list[tuple[str, str, list[str]]],
          encoding: str) -> tuple[DataFrame, DataFrame]:
    """Files of one layout: sound lines below the header with a column per field, and lines with another number of fields."""
    fields = [f"_{k}" for k in range(len(layout.header))]
    # names in Spark's metadata are encoded as in a URL
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    # a null value that no file holds keeps an empty text in quotes apart from a field without text
    scan = (spark.read.schema(", ".join(f"{f} string" for f in fields) + ", _text string")
            .options(sep=layout.separator, quote='"', escape='"', nullValue="\0", multiLine=True, encoding=encoding, columnNameOfCorruptRecord="_text")
            .csv([re.sub(r"([\\*?{}\[\]])", r"\\\1", p) for p in paths])
            .select("*", F.substring_index(path, "/", -1).alias("source_file"), path.alias("source_path")))
    header = reduce(and_, [F.col(f).eqNullSafe(F.lit(n or None)) for f, n in zip(fields, layout.header)])
    sound = scan.filter(F.col("_text").isNull() & F.coalesce(*fields).isNotNull() & ~header)
    # Spark refuses to read the text of broken lines alone
    broken = scan.filter("_text is not null").select(F.coalesce("_text", fields[0]).alias("text"), "source_file", "source_path")
    # a title is no data, and no malformed line either
    whole = [(p, values) for p, _, values in titles if len(values) == len(fields) and any(values)]
    if whole:
        known = spark.createDataFrame(whole, "source_path string, title array<string>")
        sound = sound.join(known, (sound["source_path"] == known["source_path"]) & (F.array(*[F.coalesce(f, F.lit("")) for f in fields]) == known["title"]), "left_anti")
    if titles:
        known = spark.createDataFrame([(p, line) for p, line, _ in titles], "source_path string, title string")
        broken = broken.join(known, (broken["source_path"] == known["source_path"]) & (broken["text"] == known["title"]), "left_anti")
    return sound, broken
