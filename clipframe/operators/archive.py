"""Corpus archives (ZIP): an index of their members, what makes an archive unusable, and unpacking.

The index comes from each archive's central directory, so listing members unpacks nothing. It says where a
member's packed bytes begin. Chosen members are cut out of their archive by position and then spread over
the cluster before they are unpacked, so one large archive does not keep one task busy.
"""

from __future__ import annotations

import csv
import io
import struct
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipframe.functions.columns import is_wav, normalise_category
from clipframe.session import ship_package

CATALOG = "meta/clips.csv"
INDEX = "archive string, modification_time timestamp, member string, size long, packed_size long, start long, method int, crc long, error string"
CLIP = "filename string, fold int, category string"


def central_directory(data: pa.Buffer) -> list[dict]:
    """Name, sizes, position, method and checksum of every file in a ZIP; of a repeated name, the last."""
    with zipfile.ZipFile(pa.BufferReader(data)) as archive:
        found = {i.filename: i for i in archive.infolist() if not i.is_dir()}
    members = []
    for name, i in found.items():
        # The local header repeats the name, and may hold other extra fields than the directory.
        name_size, extra_size = struct.unpack("<HH", data.slice(i.header_offset + 26, 4).to_pybytes())
        start = i.header_offset + 30 + name_size + extra_size
        if start + i.compress_size > data.size:
            raise zipfile.BadZipFile(f"{name} is cut short")
        members.append({"member": name, "size": i.file_size, "packed_size": i.compress_size, "start": start, "method": i.compress_type, "crc": i.CRC})
    return members


def unpack(packed: bytes, method: int, crc: int) -> bytes:
    """The bytes of a stored or deflated member."""
    if method not in (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED):
        raise zipfile.BadZipFile(f"packing method {method} is not supported")
    content = zlib.decompress(packed, -zlib.MAX_WBITS) if method == zipfile.ZIP_DEFLATED else packed
    if zlib.crc32(content) != crc:
        raise zipfile.BadZipFile("the checksum does not match")
    return content


def index_archives(archives: DataFrame) -> DataFrame:
    """One row per member of every archive, and one with ``error`` for an archive that cannot be read or is empty."""
    ship_package(archives.sparkSession)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for path, time, content in zip(*(batch.column(c) for c in ("path", "modification_time", "content"))):
                try:
                    members = central_directory(content.as_buffer() or pa.py_buffer(b"")) or [{"error": "the archive is empty"}]
                except (zipfile.BadZipFile, struct.error, OSError, ValueError, NotImplementedError) as exc:
                    members = [{"error": str(exc)}]
                rows += [{"archive": path.as_py(), "modification_time": time} | m for m in members]
            columns = {name: [r.get(name) for r in rows] for name in (f.split()[0] for f in INDEX.split(", "))}
            columns["modification_time"] = pa.array([t.as_py() for t in columns["modification_time"]], batch.schema.field("modification_time").type)
            columns["method"] = pa.array(columns["method"], pa.int32())
            for name in ("size", "packed_size", "start", "crc"):
                columns[name] = pa.array(columns[name], pa.int64())
            for name in ("archive", "member", "error"):
                columns[name] = pa.array(columns[name], pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    return archives.select("path", "modification_time", "content").mapInArrow(index, INDEX)


def archive_problems(index: DataFrame) -> DataFrame:
    """``archive, top, reason``: the top folder of each archive, and why it cannot be imported (null if it can)."""
    top = F.substring_index("member", "/", 1)
    found = index.groupBy("archive").agg(
        F.max("error").alias("error"),
        F.min(top).alias("top"),
        (F.min(top) != F.max(top)).alias("several"),
        F.bool_or(F.col("member") == F.concat(top, F.lit(f"/{CATALOG}"))).alias("listed"),
        F.bool_or(F.col("member").startswith(F.concat(top, F.lit("/audio/"))) & is_wav("member")).alias("heard"),
    )
    reason = (
        F.when(F.col("error").isNotNull(), F.concat(F.lit("unreadable: "), "error"))
        .when(F.col("several"), "more than one top folder")
        .when(~F.col("listed"), f"no {CATALOG}")
        .when(~F.col("heard"), "no WAV file under audio/")
    )
    return found.select("archive", "top", reason.alias("reason"))


def extract_members(archives: DataFrame, members: DataFrame) -> DataFrame:
    """``archive, member, length, content, error`` of the given rows of the index.

    A member whose bytes are damaged has ``error`` and no content."""
    ship_package(archives.sparkSession)
    place = F.struct("member", "start", "packed_size", "method", "crc")
    wanted = members.groupBy("archive").agg(F.collect_list(place).alias("wanted"))
    cut = archives.select(F.col("path").alias("archive"), "content").join(wanted, "archive").select("archive", "content", F.explode("wanted").alias("m"))
    packed = cut.select("archive", "m.member", "m.method", "m.crc", F.expr("substring(content, int(m.start + 1), int(m.packed_size))").alias("packed"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, errors = [], []
            for packed_bytes, method, crc in zip(*(batch.column(c) for c in ("packed", "method", "crc"))):
                try:
                    contents.append(unpack(packed_bytes.as_py(), method.as_py(), crc.as_py()))
                    errors.append(None)
                except (zipfile.BadZipFile, zlib.error) as exc:
                    contents.append(None)
                    errors.append(str(exc))
            sizes = pa.array([None if c is None else len(c) for c in contents], pa.int64())
            columns = [batch.column("archive"), batch.column("member"), sizes, pa.array(contents, pa.binary()), pa.array(errors, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["archive", "member", "length", "content", "error"])

    schema = "archive string, member string, length long, content binary, error string"
    return packed.repartition("archive", "member").mapInArrow(run, schema)


def parse_catalogs(catalogs: DataFrame) -> DataFrame:
    """``archive, filename, fold, category`` of every line of the catalogs, whatever their order of columns."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for archive, content in zip(batch.column("archive").to_pylist(), batch.column("content").to_pylist()):
                lines = csv.DictReader(io.StringIO((content or b"").decode("utf-8-sig", "replace"), newline=""), skipinitialspace=True)
                for line in lines:
                    fold = (line.get("fold") or "").strip()
                    rows.append((archive, line.get("filename"), int(fold) if fold.isdecimal() else None, line.get("category")))
            kinds = (pa.string(), pa.string(), pa.int32(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=["archive", "filename", "fold", "category"])

    return catalogs.select("archive", "content").mapInArrow(parse, f"archive string, {CLIP}")


def archived_clips(archives: DataFrame, index: DataFrame, category_map: DataFrame, map_name: str = "primary") -> DataFrame:
    """The clip that each file name stands for: ``filename, label, category, fold`` and its row of the index.

    Only clips of usable archives count whose category the map knows and whose audio is packed. Audio lies in
    the folder of the clip's fold if the archive has files there, else directly below ``audio/``. Of several
    archives that supply a clip, the latest counts, then the one with the greatest path.
    """
    usable = archive_problems(index).where("reason is null").select("archive", "top")
    members = index.join(usable, "archive")
    catalogs = extract_members(archives, members.where(F.col("member") == F.concat("top", F.lit(f"/{CATALOG}"))))
    mapped = category_map.where(F.col("map_name") == map_name).select("category", "label")
    listed = parse_catalogs(catalogs).withColumn("category", normalise_category("category")).join(mapped, "category").join(usable, "archive")
    folder = F.concat("top", F.lit("/audio/fold"), F.col("fold").cast("string"), F.lit("/"))
    listed = listed.withColumn("folder", folder)
    folders = members.select("archive", F.regexp_extract("member", "^[^/]*/audio/[^/]*/", 0).alias("folder")).distinct()
    listed = listed.join(folders.withColumn("present", F.lit(True)), ["archive", "folder"], "left")
    place = F.when(F.col("present"), F.col("folder")).otherwise(F.concat("top", F.lit("/audio/")))
    clips = listed.withColumn("member", F.concat(place, "filename")).select("archive", "member", "filename", "label", "category", "fold")
    found = clips.join(index, ["archive", "member"])
    columns = ["archive", "member", "label", "category", "fold", "start", "packed_size", "method", "crc"]
    latest = found.groupBy("filename").agg(F.max(F.struct("modification_time", *columns)).alias("clip"))
    return latest.select("filename", *(f"clip.{c}" for c in columns))
