"""Reports on text logs, each by itself; the log lines are made up for the test."""

from __future__ import annotations

import csv

from impactlog.plans.text_reports import text_log_reports

LOGS = {
    "a.log": "tag p1 p2 time\ne 1 2 0.5\ne 1 2 2.0\ne 1 2 1.5\ne 2 1 9.0\n\ne x 2 3\n",
    "b.log": "e 1 2 0\ne 5 6 1.0\ne 3 4 2.0\r\ne 3 4\r4 7.0\n",
    "deeper/a.log": "header\ne 7 7 1 0.5 -1 nan\ne 7 7 1",
    "empty.log": "only a header\n",
    "nothing.log": "",
}


def write_logs(folder):
    for name, text in LOGS.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())


def summary(rows) -> dict:
    return {"/".join(r.path.split("/")[-2:]): tuple(r)[1:] for r in rows}


def test_folder_of_logs(spark, tmp_path):
    logs, out = tmp_path / "logs", tmp_path / "csv"
    write_logs(logs)
    assert summary(text_log_reports(spark, str(logs), str(out)).collect()) == {
        "logs/a.log": (4, 9.0, 1.0, 2.0, 3, 1.5, 0.5),
        "logs/b.log": (2, 2.0, 3.0, 4.0, 1, 0.0, None),
        "deeper/a.log": (2, 1.0, 7.0, 7.0, 2, 0.0, 0.0),
    }
    written = {}
    for folder in out.glob("log=*"):
        parts = [list(csv.reader(part.open(newline=""))) for part in sorted(folder.glob("part-*.csv"))]
        assert all(part[0][:3] == ["p1", "p2", "time"] and len(part[0]) == 17 for part in parts)
        written[folder.name] = [row[:3] for part in parts for row in part[1:]]
    assert len(written) == 3
    first = next(rows for name, rows in written.items() if name.startswith("log=a.log") and len(rows) == 6)
    assert [row[2] for row in first] == ["0.5", "2.0", "1.5", "9.0", "", "3.0"]


def test_one_log_in_small_blocks(spark, tmp_path):
    log = tmp_path / "long.log"
    log.write_text("header\n" + "".join(f"e {i % 3} 1 {i}\n" for i in range(5000)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        found = text_log_reports(spark, str(log), str(tmp_path / "csv"), rows_per_task=100).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert summary(found) == {f"{tmp_path.name}/long.log": (5000, 4999.0, 0.0, 1.0, 1667, 4998.0, 3.0)}
    (folder,) = (tmp_path / "csv").glob("log=*")
    times = [line.split(",")[2] for part in sorted(folder.glob("part-*.csv")) for line in part.read_text().splitlines()[1:]]
    assert list(map(float, times)) == list(range(5000))
