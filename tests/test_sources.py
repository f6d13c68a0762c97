"""Sources and sinks: round trips through files, an HTTP-style reader, JDBC and stored tables."""

import json
import os

import pytest
from pyspark.sql import functions as F

from cardflow import jobs, schemas
from cardflow.plans import warehouse
from cardflow.plans.cleaning import clean_branches
from cardflow.sources import files, http_json, jdbc
from cardflow.sources import warehouse as store
from conftest import data_dir
from helpers import same_rows


def test_json_lines_fixed_schema_drops_malformed(spark, scratch_dir):
    path = os.path.join(scratch_dir, "branches.json")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(json.dumps({"branch_code": 1, "branch_name": "B", "branch_zip": 7501,
                             "branch_phone": 2125550100, "last_updated": "2021-01-04T11:32:47.000-04:00"}) + "\n")
        fh.write("{not json\n")
        fh.write(json.dumps({"branch_code": None, "branch_name": "No code"}) + "\n")
    raw = files.read_json_lines(spark, path, schemas.RAW_BRANCHES)
    assert raw.count() == 3
    clean = clean_branches(raw).collect()
    assert len(clean) == 1 and clean[0]["zip"] == 7501 and clean[0]["phone"] == "(212)555-0100"
    ddl = files.read_json_lines(spark, path, "branch_code BIGINT, branch_zip STRING")
    assert ddl.where("branch_code = 1").first()["branch_zip"] == "7501"
    assert "branch_name" in files.read_json_lines(spark, path).columns


def test_csv_lookup(spark, scratch_dir):
    path = os.path.join(scratch_dir, "codes.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("Area Code,Region\n201,NJ\n212,NY\n917,NY\n")
    df = files.read_csv_lookup(spark, path, "area_code BIGINT, region STRING")
    assert sorted(tuple(r) for r in df.collect()) == [(201, "NJ"), (212, "NY"), (917, "NY")]


def test_http_json_reader_over_file_urls(spark, scratch_dir):
    # Made-up loan documents: one as records, one as a table of columns.
    a = os.path.join(scratch_dir, "loans_a.json")
    b = os.path.join(scratch_dir, "loans_b.json")
    with open(a, "w", encoding="utf-8") as fh:
        json.dump([{"Application_ID": "L1", "Gender": "Male", "Dependents": "3+", "Credit_History": 1}], fh)
    with open(b, "w", encoding="utf-8") as fh:
        json.dump({"Application_ID": {"0": "L2", "1": "L3"}, "Gender": {"0": "Female", "1": None},
                   "Dependents": {"0": "0", "1": None}, "Credit_History": {"0": 0, "1": None}}, fh)
    df = http_json.read_http_json(spark, [f"file://{a}", f"file://{b}"],
                                  "Application_ID string, Gender string, Dependents string, Credit_History bigint")
    assert df.rdd.getNumPartitions() == 2
    assert sorted(r["Application_ID"] for r in df.collect()) == ["L1", "L2", "L3"]
    with pytest.raises(Exception):
        http_json.read_http_json(spark, [f"file://{scratch_dir}/missing.json"], "x string").collect()


def test_jdbc_sized_round_trip_on_embedded_derby(spark, scratch_dir):
    url = f"jdbc:derby:memory:cardflow{abs(hash(scratch_dir))};create=true"
    df = spark.createDataFrame([(1, "Ann", "Oak Lane"), (2, "Bo", "Elm")], "id int, name string, street string")
    widths = jdbc.write_jdbc_sized(df, url, "PEOPLE")
    assert widths == {"name": 3, "street": 8}
    back = jdbc.read_jdbc(spark, url, "PEOPLE", partition_column="ID", lower=1, upper=3, num_partitions=2)
    assert sorted(tuple(r) for r in back.collect()) == [(1, "Ann", "Oak Lane"), (2, "Bo", "Elm")]
    jdbc.append_jdbc(spark.createDataFrame([(3, "Cy", "Ash")], "id int, name string, street string"), url, "PEOPLE")
    assert jdbc.read_jdbc(spark, url, "PEOPLE").count() == 3
    assert jdbc.column_types_clause({"a": 0, "b": 10}, 0.5) == "a VARCHAR(1), b VARCHAR(15)"


def test_versioned_table_keeps_reader_safe(spark, scratch_dir):
    root = os.path.join(scratch_dir, "versions")
    df = spark.createDataFrame([(1,)], "x int")
    v1, _ = store.store_new_version(spark, df, root)
    current = store.read_latest_version(spark, root)
    v2, _ = store.store_new_version(spark, current.withColumn("x", F.col("x") + 1), root)
    assert (v1, v2) == (1, 2)
    assert store.read_latest_version(spark, root).first()["x"] == 2
    # Rewriting a version adds a newer attempt; readers see only the newest committed one.
    store.store_version(spark, spark.createDataFrame([(5,)], "x int"), root, 2)
    assert [r["x"] for r in store.read_latest_version(spark, root).collect()] == [5]
    # An attempt without its commit marker stays invisible.
    spark.createDataFrame([(9,)], "x int").write.parquet(os.path.join(root, "v=3", "a=99999999999999999999-x"))
    assert store.committed_versions(spark, root) == [1, 2]


def test_batch_log_replay_is_not_doubled(spark, scratch_dir):
    root = os.path.join(scratch_dir, "log")
    schema = spark.createDataFrame([], "x int").schema
    store.write_batch(spark, spark.createDataFrame([(1,), (2,)], "x int"), root, 0)
    store.write_batch(spark, spark.createDataFrame([(1,), (2,)], "x int"), root, 0)
    store.write_batch(spark, spark.createDataFrame([(3,)], "x int"), root, 1)
    rows = sorted((r["batch"], r["x"]) for r in store.read_batch_log(spark, root, schema).collect())
    assert rows == [(0, 1), (0, 2), (1, 3)]


def test_load_warehouse_is_rerunnable(spark):
    source = data_dir("sf0.001")
    first = {r["table_name"]: r["row_count"] for r in jobs.load_warehouse(spark, source).collect()}
    second = {r["table_name"]: r["row_count"] for r in jobs.load_warehouse(spark, source).collect()}
    assert first == second and set(first) == set(warehouse.TABLE_NAMES)
    target = jobs.target_for(spark, source)
    stored = warehouse.read_stored(spark, target, "transactions")
    assert same_rows(stored, jobs.Inputs(spark, source).transactions)
    latest = store.latest_version_path(spark, os.path.join(target, "transactions"))
    local = latest[len("file:"):] if latest.startswith("file:") else latest
    assert os.path.isdir(os.path.join(local, "txn_month=2022-11"))
    assert len(store.committed_versions(spark, os.path.join(target, "transactions"))) >= 2


def test_sql_views_with_bound_parameters(spark):
    from cardflow.plans import requests
    from cardflow.plans.inputs import Inputs
    from cardflow.sources import views
    t = Inputs(spark, data_dir("sf0.01"))
    views.register_views({"transactions": t.transactions, "customers": t.customers})
    card = requests.example_customer(t.customers)["card"]
    by_sql = views.run_sql(spark, views.MONTHLY_BILL_SQL, card=card, year=2022, month=11)
    assert same_rows(by_sql, requests.monthly_bill(t.transactions, card, 2022, 11))
    # A made-up surname with an apostrophe is bound, not pasted into the text.
    assert views.run_sql(spark, "SELECT * FROM customers WHERE last_name = :n", n="O'neil").columns


def test_load_loans_from_documents(spark, scratch_dir):
    # Made-up loan application documents served from local files.
    doc = os.path.join(scratch_dir, "loans.json")
    with open(doc, "w", encoding="utf-8") as fh:
        json.dump([{"Application_ID": "LN1", "Gender": "Male", "Married": "Yes", "Dependents": "3+",
                    "Education": "Graduate", "Self_Employed": "No", "Credit_History": 1,
                    "Property_Area": "Urban", "Income": "low", "Application_Status": "Y"},
                   {"Application_ID": "LN2", "Dependents": "+", "Application_Status": None}], fh)
    out = jobs.load_loans(spark, data_dir("sf0.001"), urls=[f"file://{doc}"])
    assert out.columns == schemas.LOAN_COLUMNS
    assert sorted((r["application_id"], r["dependents"]) for r in out.collect()) == [("LN1", 3), ("LN2", None)]


def test_batch_log_bounds(spark, scratch_dir):
    root = os.path.join(scratch_dir, "bounded-log")
    schema = spark.createDataFrame([], "x int").schema
    for batch in range(5):
        store.write_batch(spark, spark.createDataFrame([(batch,)], "x int"), root, batch)
    assert [b for b, _ in store.batch_paths(spark, root, after=1, upto=3)] == [2, 3]
    rows = sorted(r["x"] for r in store.read_batch_log(spark, root, schema, after=2).collect())
    assert rows == [3, 4]
    assert store.read_batch_log(spark, root, schema, after=4).count() == 0


def test_joins_of_colocated_tables_shuffle_nothing(spark):
    from cardflow import jobs
    overview = jobs.customer_overview(spark, data_dir("odd"), buckets=4)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = overview.select("*")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_documents_keep_unknown_fields(spark, scratch_dir):
    from cardflow import jobs
    path = os.path.join(scratch_dir, "loans.json")
    with open(path, "w") as out:  # made up for the test
        json.dump([{"Application_ID": "LN1", "Loan_Amount": 5}, {"Application_ID": "LN2", "Co Applicant": "x"}], out)
    rows = jobs.loan_documents(spark, [f"file://{path}"]).orderBy("application_id").collect()
    assert [(r.application_id, r.loan_amount, r["co applicant"]) for r in rows] == [("LN1", "5", None), ("LN2", None, "x")]
