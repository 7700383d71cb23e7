"""Archives against a plain loop over ZIP files."""

import csv
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from clipframe.operators import archive
from clipframe.plans import intake


def plain_import(archives, mapped):
    """What the archives supply by file name, and the archives that cannot be used."""
    clips, unusable = {}, set()
    for a in sorted(archives, key=lambda a: (a.modification_time, a.path)):
        try:
            z = zipfile.ZipFile(io.BytesIO(a.content))
            names = [n for n in z.namelist() if not n.endswith("/")]
            (top,) = {n.split("/")[0] for n in names}
            lines = list(csv.DictReader(io.StringIO(z.read(f"{top}/meta/clips.csv").decode("utf-8-sig"), newline="")))
            assert any(n.startswith(f"{top}/audio/") and n.lower().endswith(".wav") for n in names)
        except (zipfile.BadZipFile, KeyError, AssertionError, ValueError):
            unusable.add(a.path)
            continue
        for line in lines:
            category = (line["category"] or "").strip().lower().replace(" ", "_")
            own = f"{top}/audio/fold{line['fold']}/"
            member = (own if any(n.startswith(own) for n in names) else f"{top}/audio/") + line["filename"]
            if category in mapped and member in names:
                clips[line["filename"]] = (mapped[category], category, int(line["fold"]) if line["fold"] else None, a.path, z.read(member))
    return clips, unusable


@pytest.fixture(scope="module")
def made_up_archives(spark, tmp_path_factory):
    """A lake folder whose archives are made up for the test, odd ones included."""

    def pack(files, method=zipfile.ZIP_DEFLATED):
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w", method) as z:
            for name, content in files.items():
                z.writestr(name, content)
        return out.getvalue()

    head = "filename,fold,category\n"
    good = {"a/meta/clips.csv": head + 'x.wav,1, Door Slam \ny.wav,2,door_slam\ny.wav,2,door_slam\nz.wav,9,hum\ngone.wav,1,hum\nn.wav,1,other\n',
            "a/audio/fold1/x.wav": b"one" * 900, "a/audio/y.wav": b"", "a/audio/z.wav": b"\x00\xff" * 50, "a/audio/n.wav": b"n"}
    later = {"b/meta/clips.csv": '﻿category,filename,fold\r\n"hum",z.wav,\r\n,y.wav,2\r\n', "b/audio/z.wav": b"new", "b/audio/y.wav": b"y"}
    whole = pack(good)
    packed = {
        "good.zip": (1, whole), "later.zip": (2, pack(later, zipfile.ZIP_STORED)), "same-time.zip": (2, pack({k: v.replace(b"new", b"old") if isinstance(v, bytes) else v for k, v in later.items()})),
        "cut.zip": (3, whole[: len(whole) // 2]), "none.zip": (3, b""), "null.zip": (3, None), "empty.zip": (3, pack({})),
        "silent.zip": (3, pack({"c/meta/clips.csv": head})), "unlisted.zip": (3, pack({"c/audio/x.WAV": b"x"})),
        "two-tops.zip": (3, pack({"c/meta/clips.csv": head, "c/audio/x.wav": b"", "d/readme": b""})),
    }
    folder = tmp_path_factory.mktemp("lake")
    rows = [(path, time, len(content or b""), content) for path, (time, content) in packed.items()]
    table = spark.createDataFrame(rows, "path string, time long, length long, content binary")
    table.select("path", F.timestamp_seconds("time").alias("modification_time"), "length", "content").write.parquet(f"{folder}/corpus_archives.parquet")
    maps = [("primary", "door_slam", "mechanical_fault"), ("primary", "hum", "electrical_fault"), ("secondary", "other", "fluid_leak")]
    spark.createDataFrame(maps, "map_name string, category string, label string").write.parquet(f"{folder}/category_map.parquet")
    return str(folder)


def check_import(spark, folder, out):
    archives = [a for a in spark.read.parquet(f"{folder}/corpus_archives.parquet").collect()]
    mapped = {r.category: r.label for r in spark.read.parquet(f"{folder}/category_map.parquet").where("map_name = 'primary'").collect()}
    want, unusable = plain_import([a for a in archives if a.content is not None], mapped)
    got = intake.import_archives(spark, folder, out).collect()
    assert len(got) == len(want)
    assert {r.filename: (r.label, r.category, r.fold, r.archive, bytes(r.content)) for r in got} == want
    assert all(r.length == len(r.content) for r in got)
    rejected = spark.read.parquet(f"{out}/rejected").collect()
    assert {r.archive for r in rejected} == unusable | {a.path for a in archives if a.content is None}
    assert all(r.reason for r in rejected)
    return want


def test_import_equals_a_plain_loop(spark, folder, tmp_path):
    assert check_import(spark, folder, str(tmp_path))


def test_odd_archives_are_set_aside_and_a_second_run_adds_nothing(spark, made_up_archives, tmp_path):
    out = str(tmp_path)
    want = check_import(spark, made_up_archives, out)
    assert want["z.wav"][3:] == ("same-time.zip", b"old") and want["y.wav"][3:] == ("good.zip", b"")
    before = spark.read.parquet(f"{out}/curated").count()
    check_import(spark, made_up_archives, out)
    assert spark.read.parquet(f"{out}/curated").count() == before == len(want)
    manifest = spark.read.option("header", True).csv(f"{out}/manifest")
    assert {r.filename for r in manifest.collect()} == set(want)


def test_damaged_members_have_an_error(spark):
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as z:
        z.writestr("a/one.wav", b"some bytes")
        z.writestr("a/two.wav", b"other bytes")
    broken = packed.getvalue().replace(b"some bytes", b"some bits!")  # damaged for the test
    archives = spark.createDataFrame([("a.zip", broken)], "path string, content binary").withColumn("modification_time", F.current_timestamp())
    got = {r.member: r for r in archive.extract_members(archives, archive.index_archives(archives)).collect()}
    assert got["a/one.wav"].error and got["a/one.wav"].content is None
    assert bytes(got["a/two.wav"].content) == b"other bytes" and got["a/two.wav"].error is None


def test_scan_lists_every_member(spark, made_up_archives):
    rows = intake.scan_archive(spark, made_up_archives).collect()
    assert {r.archive for r in rows if r.reason} == {"cut.zip", "none.zip", "null.zip", "empty.zip", "silent.zip", "unlisted.zip", "two-tops.zip"}
    assert sorted(r.member for r in rows if r.archive == "later.zip") == ["b/audio/y.wav", "b/audio/z.wav", "b/meta/clips.csv"]
