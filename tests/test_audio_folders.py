"""Files written from rows and read back, with names and bytes made up for the test."""

import pytest

from clipframe.sources.audio_folders import read_audio_folders, write_audio_files


def test_files_come_back_as_written(spark, tmp_path):
    root = tmp_path / "tree [1] %20 é"
    files = {
        "a.wav": b"RIFF", "corpus/fold2/x.WAV": b"", "corpus/audio/with space [b] {c}.Wav": b"\x00\x01" * 4000, "uploads/fluid_leak/50%25 é#?.wav": b"1",
        "uploads/deep/er/still/*.wav": b"2", "_index.wav": b"3", ".x.wav": b"", "notes.txt": b"no", "a.wav.txt": b"no", "wav": b"no",
    }
    rows = spark.createDataFrame(list(files.items()), "path string, content binary").repartition(3)
    assert write_audio_files(rows, str(root)) == len(files)
    assert {str(p.relative_to(root)): p.read_bytes() for p in root.rglob("*") if p.is_file()} == files
    got = read_audio_folders(spark, str(root)).collect()
    assert {r.path: bytes(r.content) for r in got} == {p: c for p, c in files.items() if p.lower().endswith(".wav")}
    assert all(r.length == len(r.content) for r in got)


def test_rows_cannot_leave_the_folder(spark, tmp_path):
    rows = spark.createDataFrame([("a/../../b.wav", b"x")], "path string, content binary")
    with pytest.raises(Exception, match="leads out of the folder"):
        write_audio_files(rows, str(tmp_path / "inner"))
