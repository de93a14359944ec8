"""Schema checks, catalog replacement and keyed merges."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from finlytics.plans import claims, fraud, loans
from finlytics.sources.catalog import DuplicateKeyInBatch, merge_by_key, publish
from finlytics.sources.tables import SchemaMismatch, check_schema, read_source
from finlytics.workspace import source_tag


def test_schema_check_names_every_failing_column(spark):
    df = spark.createDataFrame([(1, "x")], "transaction_id string, extra string")
    with pytest.raises(SchemaMismatch) as err:
        check_schema(df, "customer_transactions")
    text = str(err.value)
    assert "transaction_id" in text and "customer_id" in text and "is_international" in text
    assert "extra" not in text


def test_publish_twice_keeps_one_copy(spark, scratch_dir):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "`Claim ID` int, `Status Text` string")
    path = os.path.join(scratch_dir, "t")
    publish(df, "publish_twice", path)
    stored = publish(df, "publish_twice", path)
    assert stored.count() == 2 and stored.columns == ["Claim ID", "Status Text"]


def test_summary_tables_replace_earlier_copies(spark, sf0001, scratch_dir):
    a = fraud.batch_report_job(spark, sf0001, path=os.path.join(scratch_dir, "fs")).count()
    b = fraud.batch_report_job(spark, sf0001, path=os.path.join(scratch_dir, "fs")).count()
    assert a == b == spark.table("fraud_summary").count()
    c = claims.screening_report_job(spark, sf0001, path=os.path.join(scratch_dir, "cs")).count()
    assert c == spark.table("insurance_claim_summary").count()


def test_merge_rewrites_only_partitions_with_keys_of_the_batch(spark, scratch_dir):
    target = os.path.join(scratch_dir, "merged")
    merge_by_key(spark, spark.range(500).selectExpr("id AS Claim_ID", "'a' AS v"), target, "Claim_ID")
    before = {os.path.join(d, f) for d, _, names in os.walk(target) for f in names if f.endswith(".parquet")}
    merged = merge_by_key(spark, spark.createDataFrame([(7, "b")], "Claim_ID long, v string"), target, "Claim_ID")
    after = {os.path.join(d, f) for d, _, names in os.walk(target) for f in names if f.endswith(".parquet")}
    assert merged.count() == 500 and merged.where("v = 'b'").count() == 1
    assert len({os.path.dirname(f) for f in before ^ after}) == 1


def test_each_upsert_starts_from_an_empty_table(spark, sf001, sf0001):
    larger, smaller = claims.upsert_job(spark, sf001), claims.upsert_job(spark, sf0001)
    for got, base in ((larger, sf001), (smaller, sf0001)):
        assert got.count() == read_source(spark, base, "insurance_claims").count()


def test_source_tag_is_the_same_from_any_folder(spark, scratch_dir, monkeypatch):
    tags = []
    for folder in ("/", scratch_dir):
        monkeypatch.chdir(folder)
        tags += [source_tag(spark, "file:///data/bank"), source_tag(spark, "/data/bank")]
    assert len(set(tags)) == 1
    assert source_tag(spark, "/data/other") != tags[0]


def test_jobs_read_catalog_tables(spark, sf0001):
    spark.sql("CREATE DATABASE IF NOT EXISTS bank")
    read_source(spark, sf0001, "loan_applications").write.mode("overwrite").saveAsTable("bank.loan_applications")
    from_catalog = loans.status_counts_job(spark, "catalog:bank")
    assert sorted(from_catalog.collect()) == sorted(loans.status_counts_job(spark, sf0001).collect())


def test_merge_replaces_adds_and_rejects_repeated_keys(spark, scratch_dir):
    target = os.path.join(scratch_dir, "merged")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "Claim_ID long, v string")
    merge_by_key(spark, first, target, "Claim_ID")
    second = spark.createDataFrame([(2, "B"), (3, "c")], "Claim_ID long, v string")
    merged = {r.Claim_ID: r.v for r in merge_by_key(spark, second, target, "Claim_ID").collect()}
    assert merged == {1: "a", 2: "B", 3: "c"}
    again = {r.Claim_ID: r.v for r in merge_by_key(spark, second, target, "Claim_ID").collect()}
    assert again == merged
    with pytest.raises(DuplicateKeyInBatch):
        merge_by_key(spark, first.union(first.filter(F.col("Claim_ID") == 1)), target, "Claim_ID")
