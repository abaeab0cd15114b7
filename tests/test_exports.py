"""Export-file ingestion: reference SQL, a round trip through real files, and odd lines."""

import os

from cardrisk.plans import exports as jobs
from cardrisk.sources import exports
from oracle import assert_same_rows, duckdb_result


def test_matches_reference_sql(spark):
    for folder in ("sf0.01", "odd"):
        tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
        actual = jobs.ingest_export_files(spark, tables_dir).toPandas()
        expected = duckdb_result(exports.INGEST_EXPORT_FILES_SQL, tables_dir)
        assert_same_rows(actual, expected)


def _odd_lines(spark):
    header = "ID,LIMIT_BAL,SEX,EDUCATION,MARRIAGE,AGE,PAY_0,PAY_2,PAY_3,PAY_4,PAY_5,PAY_6," + ",".join(
        [f"BILL_AMT{i}" for i in range(1, 7)] + [f"PAY_AMT{i}" for i in range(1, 7)]
    ) + ",default payment next month"
    good = "7, 50000.0 ,2,2,1,30,0,0,0,0,0,0,100,200,300,400,500,600,10,20,30,40,50,60,0"
    rows = [
        ("a.csv", 1, "Export banner, made up for the test"),
        ("a.csv", 2, header),
        ("a.csv", 3, good),
        ("a.csv", 4, ""),
        ("a.csv", 5, "8,NA,2,2,1,30,0,0,0,0,0,0,100,200,300,400,500,600,10,20,30,40,50,60,0"),
        ("a.csv", 6, "9,1000,2,2,1,,0,0,0,0,0,0,,200,300,400,500,600,10,20,30,40,50,60,1"),
        ("a.csv", 7, good + ",a long free-text remark"),
        ("a.csv", 8, "10,1000,2.0,2,1,30,0,0,0,0,0,0,1,2,3,4,5,6,1,2,3,4,5,6,0"),
        ("a.csv", 9, "# end of file"),
    ]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_odd_lines(spark):
    parsed = exports.parse_export_lines(_odd_lines(spark))
    good = {r["line_no"]: r for r in exports.good_records(parsed).collect()}
    assert set(good) == {3, 6}
    assert good[3]["limit_bal"] == 50000.0 and good[3]["id"] == 7
    assert good[6]["age"] is None and good[6]["bill_amt1"] is None and good[6]["default_payment_next_month"] == 1
    bad = {r["line_no"]: r["reason"] for r in exports.bad_records(parsed).collect()}
    assert set(bad) == {5, 7, 8}
    assert "limit_bal" in bad[5] and "26" in bad[7] and "sex" in bad[8]
    report = exports.file_report(parsed).first()
    assert (report["good_lines"], report["bad_lines"], report["skipped_lines"]) == (2, 3, 4)


def test_folder_round_trip(spark, tmp_path):
    lines = _odd_lines(spark).orderBy("line_no").collect()
    folder = tmp_path / "exports"
    folder.mkdir()
    for name in ("a.csv", "b_resend.csv"):
        (folder / name).write_text("\n".join(r["line"] for r in lines) + "\n")
    from_files = exports.read_export_files(spark, str(folder))
    assert from_files.count() == 2 * len(lines)
    typed = jobs.ingest_export_folder(spark, str(folder), str(tmp_path / "out"))
    assert sorted((r["file_name"], r["line_no"]) for r in typed.collect()) == [
        ("a.csv", 3), ("a.csv", 6), ("b_resend.csv", 3), ("b_resend.csv", 6)
    ]
    quarantine = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert quarantine.count() == 6
