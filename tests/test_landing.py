"""CSV landing: discovery at any depth, binding by header name, schema
growth, quoting, strict types, and appends."""

import datetime as dt
import os
import tempfile

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from staylake.plans.audits import column_profile
from staylake.sources.csv_landing import COMMON_NULL_TOKENS, ingest, land_in_file_order, scan_csv
from staylake.sources.tables import Warehouse

HOST_TYPES = {
    "host_id": "bigint",
    "host_name": "string",
    "host_since": "date",
    "is_superhost": "string",
    "response_rate": "bigint",
    "created_at": "timestamp",
}


def write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


@pytest.fixture()
def csv_root():
    # Invented host records; one file per depth, one with its columns
    # reordered, one with an extra column, and an unrelated file.
    root = tempfile.mkdtemp(prefix="staylake-csv-")
    write(root, "hosts.csv", "host_id,host_name,host_since,is_superhost,response_rate,created_at\n"
                             '1,"he said ""hi"", ok",2020-01-01,t,95,2024-01-01T00:00:00Z\n')
    write(root, "a/hosts.csv", "response_rate,is_superhost,host_since,host_name,host_id,created_at\n"
                               "80,TRUE,2021-02-02,Bo,2,2024-01-01T00:00:00Z\n")
    write(root, "a/b/hosts.csv", "host_id,host_name,host_since,is_superhost,response_rate,created_at,region\n"
                                 "3,,,f,,2024-01-01T00:00:00Z,north\n")
    write(root, "a/other.csv", "x,y\n1,2\n")
    return root


def test_scan_binds_by_name_at_any_depth(spark, csv_root):
    df = scan_csv(spark, csv_root, "hosts.csv", HOST_TYPES)
    assert df.columns == [*HOST_TYPES, "region", "source_file"]
    got = sorted((tuple(r) for r in df.drop("created_at").collect()), key=lambda r: r[0])
    assert [r[:5] for r in got] == [
        (1, 'he said "hi", ok', dt.date(2020, 1, 1), "t", 95),
        (2, "Bo", dt.date(2021, 2, 2), "TRUE", 80),
        (3, None, None, "f", None),
    ]
    assert [r[5] for r in got] == [None, None, "north"]
    assert sorted(r[6] for r in got) == ["a/b/hosts.csv", "a/hosts.csv", "hosts.csv"]


def test_bad_value_fails(spark):
    root = tempfile.mkdtemp(prefix="staylake-csv-")
    write(root, "hosts.csv", "host_id,host_name,host_since,is_superhost,response_rate,created_at\n"
                             "1,Al,2020-01-01,t,95%,2024-01-01T00:00:00Z\n")
    with pytest.raises((PySparkException, Py4JJavaError), match="(?i)malformed|95%"):
        scan_csv(spark, root, "hosts.csv", HOST_TYPES).collect()


def test_loading_twice_appends_twice(spark, csv_root):
    wh = Warehouse(spark, namespace="twice_")
    first = {r[0]: r[1] for r in ingest(wh, csv_root, datasets=("hosts",)).collect()}
    second = {r[0]: r[1] for r in ingest(wh, csv_root, datasets=("hosts",)).collect()}
    assert first == {"hosts": 3}
    assert second == {"hosts": 6}


def test_new_column_widens_table(spark):
    root = tempfile.mkdtemp(prefix="staylake-csv-")
    head = "booking_id,listing_id,booking_date,nights_booked,booking_amount,cleaning_fee,service_fee,booking_status,created_at"
    write(root, "2024/bookings.csv", head + "\nb1,1,2024-01-01,2,10.00,1.00,1.00,confirmed,2024-01-01T00:00:00Z\n")
    write(root, "2025/bookings.csv", head + ",channel\nb2,1,2025-01-01,2,10.00,1.00,1.00,confirmed,2025-01-01T00:00:00Z,app\n")
    table = land_in_file_order(Warehouse(spark, namespace="widen_"), root, "bookings")
    assert table.columns[-2:] == ["source_file", "channel"]
    assert sorted((r["booking_id"], r["channel"]) for r in table.collect()) == [("b1", None), ("b2", "app")]


def test_undeclared_columns_can_be_inferred(spark):
    root = tempfile.mkdtemp(prefix="staylake-csv-")
    # Invented hosts with an extra numeric column that no type declares.
    write(root, "x/hosts.csv", "host_id,host_name,host_since,is_superhost,response_rate,created_at,listings\n"
                               "1,Al,2020-01-01,t,95,2024-01-01T00:00:00Z,4\n")
    text = scan_csv(spark, root, "hosts.csv", HOST_TYPES)
    typed = scan_csv(spark, root, "hosts.csv", HOST_TYPES, infer_undeclared=True)
    assert text.schema["listings"].dataType.simpleString() == "string"
    assert typed.schema["listings"].dataType.simpleString() == "int"
    assert typed.first()["listings"] == 4


def test_long_headers_odd_folders_and_line_breaks_in_names(spark):
    # Invented files: a header of over 64 KiB with two-byte characters all
    # along it, folders with blanks, accents, plus and percent signs, and a
    # column name with a line break.
    root = os.path.join(tempfile.mkdtemp(prefix="staylake-csv-"), "my root")
    wide = ",".join(["host_id", *(f"é{'ü' * 90}{i}" for i in range(400))])
    assert len(wide.encode()) > 1 << 16
    write(root, "a b+c/50%/hosts.csv", wide + "\n1" + "," * 400 + "\n")
    write(root, "é/hosts.csv", 'host_id,"two\nlines"\n2,x\n')
    got = scan_csv(spark, root, "hosts.csv", {"host_id": "bigint"}).select("host_id", "two\nlines", "source_file").collect()
    assert sorted(map(tuple, got)) == [(1, None, "a b+c/50%/hosts.csv"), (2, "x", "é/hosts.csv")]


def test_null_tokens_are_matched_whole_and_exactly(spark, tmp_path):
    # Made-up hosts; "NA" stands for a missing value in three columns.
    write(str(tmp_path), "hosts.csv", "host_id,host_name,host_since,is_superhost,response_rate,created_at\n"
                                      "1,NA,NA,t,NA,2024-01-01T00:00:00Z\n"
                                      '2,Nadia NA,2020-01-01,na,7,2024-01-01T00:00:00Z\n')
    df = scan_csv(spark, str(tmp_path), "hosts.csv", HOST_TYPES, null_tokens=COMMON_NULL_TOKENS)
    got = sorted(tuple(r)[:5] + (r["source_file"],) for r in df.collect())
    assert got == [(1, None, None, "t", None, "hosts.csv"), (2, "Nadia NA", dt.date(2020, 1, 1), "na", 7, "hosts.csv")]
    assert df.schema["response_rate"].dataType.simpleString() == "bigint"
    with pytest.raises((Py4JJavaError, PySparkException)):
        scan_csv(spark, str(tmp_path), "hosts.csv", HOST_TYPES).collect()


def test_profile_counts_instants_not_their_text(spark):
    # Half past two comes twice on the night when clocks go back.
    times = spark.sql("SELECT explode(array(TIMESTAMP'2024-10-27 00:30:00Z', TIMESTAMP'2024-10-27 01:30:00Z', NULL)) AS at")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Zurich")
    try:
        assert [tuple(r) for r in column_profile({"visits": times}).collect()] == [("visits", "at", 3, 1, 2)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
