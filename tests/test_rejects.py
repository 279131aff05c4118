"""Broken CSV records are stored, not landed and not lost."""

import os

from staylake.sources.csv_rejects import ingest_with_rejects
from staylake.sources.tables import Warehouse

HEAD = "host_id,host_name,host_since,is_superhost,response_rate,created_at\n"
TIME = "2024-01-01T00:00:00Z"


def write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        fh.write(text)


def test_good_and_broken_records(spark, tmp_path):
    # Made-up hosts: good ones with a quoted comma, quote and line break; broken
    # ones with too few or many fields, also in a quoted text, and wrong values.
    root = str(tmp_path)
    broken = [
        ("1,x", "fields"),
        (f'2,"a, ""b""\nc",2020-01-01,t,95,{TIME},more', "fields"),
        (f'3,"two\nlines",2020-01-01,t,95%,{TIME}', "value"),
        (f"4,Bo,2020-13-01,t,95,{TIME}", "value"),
        ("x5,Bo,,,,", "value"),
        ("1,x", "fields"),
    ]
    good = [f'6,"a, ""b""\nc",2020-01-01,t,95,{TIME}', "7,,,,,", ",,,,,"]
    write(root, "a/hosts.csv", HEAD + "\n".join([broken[0][0], good[0], *(r for r, _ in broken[1:]), *good[1:]]) + "\n")
    # Another order of columns, and no line end behind the last record.
    write(root, "b/hosts.csv", "host_name,host_id\nCy,8\nDi,nine")
    warehouse = Warehouse(spark, namespace="rejects_")
    got = ingest_with_rejects(warehouse, root, ["hosts"])
    expected = [("hosts", "a/hosts.csv", *r) for r in broken] + [("hosts", "b/hosts.csv", "Di,nine", "value")]
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    landed = {(r.host_id, r.host_name, r.response_rate, r.source_file) for r in warehouse.table("landing", "hosts").collect()}
    assert landed == {(6, 'a, "b"\nc', 95, "a/hosts.csv"), (7, None, None, "a/hosts.csv"), (None, None, None, "a/hosts.csv"), (8, "Cy", None, "b/hosts.csv")}
    assert warehouse.table("landing", "hosts").count() == 4


def test_long_files_and_repeated_loads(spark, tmp_path):
    # Made-up records over several megabytes, every tenth broken, so that some
    # lie across the reader's buffers.
    lines = [f"{i},{'é' * (i % 400)}" + ("" if i % 10 == 0 else f",2020-01-01,t,95,{TIME}") for i in range(12_000)]
    write(str(tmp_path), "hosts.csv", HEAD + "\n".join(lines) + "\n")
    for multi_line in (True, False):
        warehouse = Warehouse(spark, namespace=f"long_{multi_line}_".lower())
        got = ingest_with_rejects(warehouse, str(tmp_path), ["hosts"], multi_line=multi_line)
        assert sorted(r.record for r in got.collect()) == sorted(lines[::10])
        assert warehouse.table("landing", "hosts").count() == 10_800
    assert ingest_with_rejects(warehouse, str(tmp_path), ["hosts"]).count() == 2_400


def test_no_files(spark, tmp_path):
    write(str(tmp_path), "other.csv", "x\n1\n")
    warehouse = Warehouse(spark, namespace="none_")
    assert ingest_with_rejects(warehouse, str(tmp_path)).count() == 0
    assert warehouse.table("landing", "bookings").count() == 0


def test_files_are_scanned_once(spark, tmp_path):
    class Watched(Warehouse):
        read = set()

        def append(self, df, layer, name):
            self.read.update(df.inputFiles())
            return super().append(df, layer, name)

    # Made-up hosts, in a folder whose name is encoded in file addresses.
    write(str(tmp_path), "a+b 100%/hosts.csv", f"{HEAD}1,Al,2020-01-01,t,95,{TIME}\n2,x\n")
    write(str(tmp_path), "a+b/hosts.csv", f"{HEAD}3,Bo,2020-01-01,t,95,{TIME}\n")
    warehouse = Watched(spark, namespace="once_")
    got = ingest_with_rejects(warehouse, str(tmp_path), ["hosts"])
    assert [r.source_file for r in got.collect()] == ["a+b 100%/hosts.csv"]
    assert {(r.host_id, r.source_file) for r in warehouse.table("landing", "hosts").collect()} == {(1, "a+b 100%/hosts.csv"), (3, "a+b/hosts.csv")}
    assert warehouse.read and not [path for path in warehouse.read if path.endswith(".csv")]
