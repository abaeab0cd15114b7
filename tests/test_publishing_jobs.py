"""Publication checks, SQL reports from a folder, onboarding of exports, and tables that outlive an application."""

import glob
import os
import subprocess
import sys

from pyspark.sql import functions as F

from cardrisk.operators.publication import compare_published
from cardrisk.plans import exports as export_jobs
from cardrisk.plans import reports
from cardrisk.plans.accounts import load_clean
from cardrisk.sources import exports, sinks


def test_a_damaged_cell_is_counted_once(spark, sf001, tmp_path):
    clean, path = load_clean(spark, sf001), str(tmp_path / "published")
    sinks.write_csv(clean, path, single_file=False)
    whole = compare_published(clean, sinks.read_csv(spark, path)).toPandas()
    assert list(whole.column_name) == clean.columns and list(whole.position) == list(range(1, 34))
    assert (whole.lost_values == 0).all()
    file = next(f for f in glob.glob(f"{path}/*.csv") if os.path.getsize(f) > 1000)
    lines = open(file).read().split("\n")
    fields = lines[1].split(",")
    fields[1] = "7"  # deliberately wrong credit limit
    lines[1] = ",".join(fields)
    open(file, "w").write("\n".join(lines))
    os.remove(os.path.join(path, f".{os.path.basename(file)}.crc"))
    damaged = compare_published(clean, sinks.read_csv(spark, path)).toPandas()
    assert dict(damaged[damaged.lost_values > 0][["column_name", "lost_values"]].values) == {"limit_bal": 1}


def test_kinds_and_missing_cells(spark, tmp_path):
    rows = spark.createDataFrame([(1, 5.0, "a", None), (2**60 + 1, None, None, None), (1, 5.5, "a", None)], "k long, x double, t string, none string")
    sinks.write_csv(rows, str(tmp_path / "t"))
    found = [tuple(r)[1:] for r in compare_published(rows, sinks.read_csv(spark, str(tmp_path / "t"))).collect()]
    assert sorted(found) == [("k", "number", 3, 2, 0), ("none", "text", 0, 0, 0), ("t", "text", 2, 1, 0), ("x", "number", 2, 2, 0)]


def test_a_new_sql_file_is_a_new_report(spark, tmp_path):
    clean = spark.createDataFrame([("a", 1, 2.5), (None, 2, None)], "label string, n int, x double")
    folder = tmp_path / "sql"
    folder.mkdir()
    (folder / "by_label.sql").write_text("SELECT label, n % 2 = 1 AS odd, n, x FROM credit")
    outputs = [str(tmp_path / "results"), str(tmp_path / "bi")]

    def facts():
        return {tuple(r)[:3]: r.value for r in reports.publish_sql_reports(clean, reports.read_sql_reports(spark, str(folder)), *outputs).collect()}

    first = {("by_label", "a | true", "n"): 1.0, ("by_label", "a | true", "x"): 2.5, ("by_label", "NULL | false", "n"): 2.0, ("by_label", "NULL | false", "x"): None}
    assert facts() == first
    (folder / "total.sql").write_text("WITH t AS (SELECT SUM(n) AS total FROM credit) SELECT total FROM t")
    (folder / "words.sql").write_text("SELECT label FROM credit")
    assert facts() == first | {("total", "", "total"): 3.0}
    texts = [[open(f).read() for f in glob.glob(f"{o}/total/*.csv")] for o in outputs]
    assert texts == [["total\n3\n"]] * 2


def record(account_id, limit=50000):
    return ",".join(map(str, [account_id, limit, 1, 2, 1, 30, *[0] * 6, *[100] * 6, *[100] * 6, 0]))


def test_onboarding_ignores_file_order_and_repeats(spark, sf001, tmp_path):
    # Made-up export lines: account 1 is known, 8 differs between files, and one record has no id.
    files = {"a": ["banner", "header", record(7), record(8), record(1)], "b": ["banner", "header", record(8, 60000), record(7), record(""), record("x")]}
    clean = load_clean(spark, sf001).limit(3).withColumn("id", F.lit(1).cast("long"))

    def onboard(names):
        lines = [(name, k, line) for name, old in zip(names, files) for k, line in enumerate(files[old], 1)]
        parsed = exports.parse_export_lines(spark.createDataFrame(lines, "file_name string, line_no int, line string"))
        assert sorted(r.reason for r in export_jobs.set_aside_lines(parsed).collect()) == ["no id", "not a valid bigint in id"]
        return export_jobs.new_accounts(parsed, clean)

    one, other = onboard(["a", "b"]), onboard(["z", "b"])
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, other.collect()))
    assert sorted(r.id for r in one.collect()) == [7, 8]
    table = str(tmp_path / "book")
    clean.write.parquet(table)
    assert [export_jobs.add_absent(one, table).count() for _ in range(2)] == [5, 5]


STREAM = """
import sys
from cardrisk.plans import streams
from cardrisk.session import work_path
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4").config("spark.checkpoint.dir", sys.argv[2]).getOrCreate()
alerts = streams.stream_delinquency_alerts(spark, sys.argv[1]).count()
delivered = spark.read.parquet(work_path(spark, "streams") + "/*/table/delivered").count()
print("counts", alerts, delivered)
"""


def test_a_new_application_continues_the_stream(sf001, tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"PYTHONPATH": root}
    runs = [
        subprocess.run([sys.executable, "-c", STREAM, sf001, str(tmp_path)], env=env, capture_output=True, text=True, check=True).stdout
        for _ in range(2)
    ]
    counts = [line.split()[1:] for out in runs for line in out.splitlines() if line.startswith("counts")]
    # Every alert was delivered once, by the first application.
    assert counts[0] == counts[1] and counts[0][0] == counts[0][1]
