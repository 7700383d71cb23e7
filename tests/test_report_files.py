"""Stored confusion reports against a plain JSON parse."""

import json

from clipframe.sources import report_files


def test_confusion_cells_equal_a_plain_parse(spark, folder, tmp_path):
    want, kinds = [], {}
    for r in spark.read.parquet(f"{folder}/report_files.parquet").collect():
        try:
            doc = json.loads(r.content or "")
        except ValueError:
            kinds[r.path] = "broken"
            continue
        matrix = doc.get("confusion_matrix") or doc.get("matrix")
        if doc.get("labels") and matrix:
            want += [(r.path, i, j, doc["labels"][i], doc["labels"][j], n) for i, row in enumerate(matrix) for j, n in enumerate(row)]
            kinds[r.path] = "confusion"
        else:
            kinds[r.path] = "training" if doc.get("history") else "evaluation" if doc.get("results") else "other"
    assert sorted(map(tuple, report_files.read_confusion_reports(spark, folder).collect())) == sorted(want)
    scanned = report_files.scan_reports(spark, folder, str(tmp_path)).collect()
    assert {r.path: r.kind for r in scanned} == kinds
    assert sum(r.n_rows for r in scanned if r.kind == "confusion") == len(want)


def test_confusion_matrix_wins_over_matrix(spark, tmp_path):
    docs = [{"labels": ["a", "b"], "matrix": [[9, 9], [9, 9]], "confusion_matrix": [[1, 0], [2, 3]]}, {"labels": ["a"], "matrix": [[4]]}, {"matrix": [[5]]}, {"labels": ["a"]}]
    rows = [(f"{i}.json", json.dumps(d, indent=i)) for i, d in enumerate(docs)] + [("cut.json", '{"labels": ["a"], "matrix": [[1')]
    spark.createDataFrame(rows, "path string, content string").write.parquet(f"{tmp_path}/report_files.parquet")
    got = sorted(map(tuple, report_files.read_confusion_reports(spark, str(tmp_path), f"{tmp_path}/broken").collect()))
    assert got == [("0.json", 0, 0, "a", "a", 1), ("0.json", 0, 1, "a", "b", 0), ("0.json", 1, 0, "b", "a", 2), ("0.json", 1, 1, "b", "b", 3), ("1.json", 0, 0, "a", "a", 4)]
    assert [r.path for r in spark.read.parquet(f"{tmp_path}/broken").collect()] == ["cut.json"]
