"""Log-line operators on small made-up files, odd lines included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flowmart import schemas
from tests.frames import spark_rows

PIPE = "/srv/c1/psx_66.1_2025-05-12 00:10:00.txt"
COMMA = "/srv/c1/psx_62.0_2025-05-12 00:10:00.csv"
HEADER = ["IdSession", "IdPSX", "IdSubscriber", "StartSession", "EndSession", "Duartion", "UpTx", "DownTx"]

# Made-up log files: valid lines and the damage switch logs carry.
LINES = [
    (PIPE, 0, "|".join(HEADER)),
    (PIPE, 1, "1|0|7|12-05-2025 00:01:00||300|15|81"),                 # open session
    (PIPE, 2, "2|0|7|12-05-2025 00:01:00|12-05-2025 00:05:00|240|16|8\r"),  # trailing carriage return
    (PIPE, 3, "3|0|7|12-05-2025 00:01:00|junk|1|1|1"),                 # junk end
    (PIPE, 4, "4|0||12-05-2025 00:01:00||1|1|1"),                      # empty subscriber
    (PIPE, 5, "5|0"),                                                  # cut line
    (PIPE, 6, "6|0|7|31-02-2025 00:01:00||1|1|1"),                     # impossible start
    (PIPE, 7, "7|0| 7 |12-05-2025 00:01:00||-5|1|1"),                  # spaces, negative counter
    (PIPE, 8, "8|0|3000000000|12-05-2025 00:01:00||1|1|1"),            # subscriber overflows int
    (PIPE, 9, "9|0|7|12-05-2025 00:01:00||1|1|1|extra"),               # nine fields
    (COMMA, 0, ",".join(HEADER)),
    (COMMA, 1, "10,3,8,12-05-2025 00:02:00,12-05-2025 00:03:00,60,100,200"),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, schemas.LOG_LINE)


def test_file_scan_binds_by_header_name_and_keeps_text(spark):
    import os

    from flowmart.sources import logfiles
    from flowmart.workspace import fresh_folder
    root = fresh_folder(spark, "test-log-files").removeprefix("file:")
    os.makedirs(f"{root}/c1")
    # Made-up log file: columns reordered, a blank line, quotes kept as text.
    reordered = ["IdPSX", "IdSession"] + HEADER[2:]
    with open(f"{root}/c1/psx_66.1_2025-05-12 00:10:00.txt", "w", newline="") as f:
        f.write("|".join(reordered) + "\r\n")
        f.write("0|1|7|12-05-2025 00:01:00||300|15|81\r\n")
        f.write("\n")
        f.write('0|"2"|7|12-05-2025 00:01:00||300|15|81\n')
    rows = sorted(logfiles.scan_logs(spark, root, "txt").collect(), key=lambda r: str(r.IdSession))
    assert [(r.IdSession, r.IdPSX, r.Duartion, r.well_formed) for r in rows] == \
        [('"2"', "0", "300", True), ("1", "0", "300", True), (None, None, None, False)]
    assert rows[1].sourceFile == "psx_66.1_2025-05-12 00:10:00.txt"


def test_each_file_binds_to_its_own_first_line(spark, tmp_path):
    """Made-up files: a corrected spelling with a further column, and a header that is repeated."""
    from flowmart.sources import logfiles
    spelt = ["Note", *HEADER[:5], "Duration", *HEADER[6:]]
    (tmp_path / "psx_66.1_2025-05-12 00:10:00.txt").write_text("|".join(spelt) + "\nx|1|0|7|12-05-2025 00:01:00||300|15|81\n")
    (tmp_path / "psx_66.2_2025-05-12 00:10:00.txt").write_text("\n".join(["|".join(HEADER)] * 2 + ["2|1|7|12-05-2025 00:01:00||301|16|82"]))
    (tmp_path / "psx_66.3_2025-05-12 00:10:00.txt").write_text("")
    rows = sorted(logfiles.scan_logs(spark, str(tmp_path), "txt").collect(), key=lambda r: (r.sourceFile, r.line_no))
    assert [(r.line_no, r.IdSession, r.Duartion, r.UpTx, r.DownTx, r.well_formed) for r in rows] == [
        (1, "1", "300", "15", "81", True), (1, "IdSession", "Duartion", "UpTx", "DownTx", True), (2, "2", "301", "16", "82", True)]


def test_large_files_are_read_in_blocks_with_the_same_line_numbers(spark, tmp_path):
    """Made-up files: a large one with another column order, blank lines and no line end, a small one and an empty one."""
    from flowmart.sources import logfiles
    lines = [f"{i % 3}|{i}|7|12-05-2025 00:01:00||300|{i}|81" if i % 50 else "" for i in range(1, 4000)]
    (tmp_path / "psx_66.1_2025-05-12 00:10:00.txt").write_text("\n".join(["|".join(["IdPSX", "IdSession", *HEADER[2:]]), *lines]))
    (tmp_path / "psx_66.2_2025-05-12 00:10:00.txt").write_text("|".join(HEADER) + "\r\n1|0|7|12-05-2025 00:01:00||300|15|81\r\n\n\n")
    (tmp_path / "psx_66.3_2025-05-12 00:10:00.txt").write_text("")
    whole = logfiles.scan_logs(spark, str(tmp_path), "txt")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        blocks = logfiles.scan_logs(spark, str(tmp_path), "txt", whole_file_bytes=1000)
        assert blocks.select(F.spark_partition_id()).distinct().count() > 5
        assert spark_rows(blocks) == spark_rows(whole)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert whole.count() == 3999 + 3
    assert whole.where("sourceFile LIKE '%66.1%' AND IdSession IS NOT NULL AND int(IdSession) != line_no").count() == 0


def test_replay_costs_a_slot_only_its_sending_and_keeps_each_reject_once(spark, tmp_path):
    """Made-up files of one switch, each with a valid and an invalid line; the second of three slots breaks off once."""
    from flowmart.plans import replay
    jobs = {}
    for slots in (3, 9):
        root, work = tmp_path / f"logs-{slots}", tmp_path / f"work-{slots}"
        root.mkdir()
        for i in range(slots):
            (root / f"psx_66.1_2025-05-12 0{i}:10:00.txt").write_text("\n".join(["|".join(HEADER), f"{i}|0|7|12-05-2025 00:01:00||300|15|81", "x"]))
        spark.sparkContext.setJobGroup(f"replay of {slots} slots", "")
        replay.replay_by_slot(spark, str(root), lambda messages: None, f"{work}/ledger", f"{work}/quarantine")
        jobs[slots] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"replay of {slots} slots"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[3] == jobs[9]

    sent, work = [], tmp_path / "work-broken"

    def send(messages):
        sent.append([r.df_file[-12:-4] for r in messages.collect()])
        if len(sent) == 2:
            raise ConnectionError

    with pytest.raises(ConnectionError):
        replay.replay_by_slot(spark, str(tmp_path / "logs-3"), send, f"{work}/ledger", f"{work}/quarantine", 1)
    replay.replay_by_slot(spark, str(tmp_path / "logs-3"), send, f"{work}/ledger", f"{work}/quarantine", 2)
    assert sent == [["00:10:00"], ["01:10:00"], ["01:10:00"], ["02:10:00"]]
    assert [tuple(r)[1:] for r in replay.slot_ledger(spark, f"{work}/ledger").orderBy("slot").collect()] == [(1, 1, 1, 1), (2, 1, 1, 1), (2, 1, 1, 1)]
    assert spark.read.parquet(f"{work}/quarantine").count() == 3
