"""Streaming building blocks that do not need a running stream."""

import datetime as dt

from ledgerline.streaming.jobs import daily_counts, utc_instant


def test_daily_counts_use_utc_days_in_any_session_zone(spark):
    rows = [("s3a://raw-a/landing/txn/x.csv", dt.datetime(2024, 3, 10, 23, 30), "1", "2"),
            ("s3a://raw-a/landing/txn/x.csv", dt.datetime(2024, 3, 11, 0, 30), None, "2"),
            ("s3a://raw-b/landing/txn/y.csv", dt.datetime(2024, 3, 11, 9, 0), "3", " ")]
    df = spark.createDataFrame(rows, "src_file string, landed_at timestamp_ntz, ssn string, acct_num string")
    for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            got = {(r["tenant"], str(r["day"]), r["lines"], r["accepted"])
                   for r in daily_counts(df).selectExpr(
                       "tenant", "date_from_unix_date(cast(floor(unix_seconds(w.start) / 86400) as int)) AS day",
                       "lines", "accepted").collect()}
            assert got == {("a", "2024-03-10", 1, 1), ("a", "2024-03-11", 1, 0),
                           ("b", "2024-03-11", 1, 0)}, zone
            secs = df.select(utc_instant(df["landed_at"]).alias("t")).selectExpr("unix_seconds(t)").collect()
            assert [r[0] for r in secs] == [1710113400, 1710117000, 1710147600]
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")


def _write(path, text):
    import os
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_landing_ingest_dedups_across_files_and_restarts(spark, scratch):
    from pyspark.sql.types import StringType, StructField, StructType

    from ledgerline.streaming.jobs import start_landing_ingest

    schema = StructType([StructField(c, StringType()) for c in ("ssn", "acct_num", "gender")])
    header = "ssn,acct_num,gender\n"
    for mode in (None, "7 days"):
        root = f"{scratch}/{'exact' if mode is None else 'bounded'}"
        _write(f"{root}/landing/a/1.csv", header + "s,1,F\ns,1,F\n,2,M\n")
        for q in start_landing_ingest(spark, f"{root}/landing", schema, f"{root}/clean",
                                      f"{root}/quarantine", f"{root}/ck", dedup_lateness=mode):
            q.awaitTermination()
        _write(f"{root}/landing/b/2.csv", header + "s,1,F\nt,3,M\n")
        for q in start_landing_ingest(spark, f"{root}/landing", schema, f"{root}/clean",
                                      f"{root}/quarantine", f"{root}/ck", dedup_lateness=mode):
            q.awaitTermination()
        clean = sorted(tuple(r) for r in spark.read.parquet(f"{root}/clean").collect())
        assert clean == [("s", "1", 1), ("t", "3", 0)], mode
        quarantined = [tuple(r) for r in spark.read.parquet(f"{root}/quarantine").collect()]
        assert quarantined == [(None, "2", "M", "ssn")], mode


def test_seen_lines_and_ids_are_kept_on_disk(spark, scratch):
    from pyspark.sql.types import StringType, StructField, StructType

    from ledgerline.streaming.jobs import STATE_STORE, start_dedup_by_id, start_landing_ingest

    schema = StructType([StructField(c, StringType()) for c in ("ssn", "acct_num", "gender")])
    _write(f"{scratch}/landing/1.csv", "ssn,acct_num,gender\ns,1,F\n")
    spark.sql("SELECT 'a' AS id, timestamp'2024-01-01' AS at").write.parquet(f"{scratch}/in")
    ids = spark.readStream.schema("id string, at timestamp").parquet(f"{scratch}/in")
    ingest, quarantine = start_landing_ingest(spark, f"{scratch}/landing", schema, f"{scratch}/clean",
                                              f"{scratch}/quarantine", f"{scratch}/ck")
    quarantine.awaitTermination()
    for q in (ingest, start_dedup_by_id(ids, "id", "at", "1 day", f"{scratch}/out", f"{scratch}/ck-ids")):
        q.awaitTermination()
        metrics = q.recentProgress[0].stateOperators[0].customMetrics
        assert any(name.startswith("rocksdb") for name in metrics)
    assert spark.conf.get(STATE_STORE, None) is None


def test_spec_uploads_keep_newest_valid_and_record_rejects(spark, scratch):
    import datetime as dt

    from ledgerline.streaming.jobs import start_spec_uploads
    from ledgerline.streaming.upsert import read_target

    # Made-up tenant specs for the test.
    good = ("dataSource:\n  sourceLocation: s3a://raw-t/landing/txn/\n  sourceDataType: csv\n"
            "  destinationLocation: s3a://out-t/published/txn/\n  targetDataType: parquet\n"
            "transformSpecs:\n  - {udfName: sanitize_date, returnType: string, features: [dob]}\n")
    bad = good.replace("sourceDataType: csv", "sourceDataType: json")
    schema = "spec_id long, tenant string, version int, uploaded_at timestamp_ntz, yaml_text string"
    modules = spark.createDataFrame([], "file_path string, package string, module string, "
                                        "callables array<string>, other_names array<string>, n_bytes long")
    uploads = [[(1, "t", 1, dt.datetime(2024, 1, 1), good), (2, "t", 2, dt.datetime(2024, 1, 2), bad)],
               [(3, "t", 3, dt.datetime(2024, 1, 3), good), (4, "u", 1, dt.datetime(2024, 1, 4), bad)],
               [(5, "t", 2, dt.datetime(2024, 1, 5), good)]]
    for i, rows in enumerate(uploads):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/in/arrival={i}")
        stream = (spark.readStream.schema(schema).option("recursiveFileLookup", "true")
                  .parquet(f"{scratch}/in"))
        start_spec_uploads(stream, modules, f"{scratch}/target", f"{scratch}/rejects",
                           f"{scratch}/ck").awaitTermination()
    target = [tuple(r) for r in read_target(spark, f"{scratch}/target")
              .select("tenant", "spec_id", "version").collect()]
    assert target == [("t", 3, 3)]
    rejects = {(r["spec_id"], r["first_error"]) for r in spark.read.parquet(f"{scratch}/rejects").collect()}
    assert rejects == {(2, "source_format"), (4, "source_format")}


def test_dedup_by_id_drops_copies_within_the_bound_only(spark, scratch):
    import datetime as dt

    from ledgerline.streaming.jobs import start_dedup_by_id

    schema = "trans_id string, v string, landed_at timestamp_ntz"
    t0 = dt.datetime(2024, 3, 1, 12, 0)
    arrivals = [[("X", "a", t0), ("X", "b", t0), ("Y", "a", t0)],
                [("Y", "c", t0 + dt.timedelta(hours=6)), ("Z", "a", t0 + dt.timedelta(days=3))],
                [("X", "late", t0 + dt.timedelta(days=5))]]
    for i, rows in enumerate(arrivals):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/in/arrival={i}")
        stream = (spark.readStream.schema(schema).option("recursiveFileLookup", "true")
                  .parquet(f"{scratch}/in"))
        start_dedup_by_id(stream, "trans_id", "landed_at", "1 day", f"{scratch}/out",
                          f"{scratch}/ck").awaitTermination()
    ids = sorted(r["trans_id"] for r in spark.read.parquet(f"{scratch}/out").collect())
    assert ids == ["X", "X", "Y", "Z"]


def test_daily_counts_close_days_and_keep_totals(spark, scratch):
    import datetime as dt

    from ledgerline.streaming.jobs import start_daily_counts
    from ledgerline.streaming.upsert import read_target

    schema = "src_file string, landed_at timestamp_ntz, ssn string, acct_num string"
    f = "s3a://raw-a/landing/txn/x.csv"
    arrivals = [[(f, dt.datetime(2024, 3, 1, 10), "s", "1"), (f, dt.datetime(2024, 3, 1, 11), None, "1")],
                [(f, dt.datetime(2024, 3, 2, 9), "s", "2")],
                [(f, dt.datetime(2024, 3, 5, 9), "s", "3")]]
    for i, rows in enumerate(arrivals):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/in/arrival={i}")
        stream = (spark.readStream.schema(schema).option("recursiveFileLookup", "true")
                  .parquet(f"{scratch}/in"))
        for q in start_daily_counts(stream, f"{scratch}/closed", f"{scratch}/totals", f"{scratch}/ck"):
            q.awaitTermination()
    totals = {(str(r["day"]), r["lines"], r["accepted"]) for r in read_target(spark, f"{scratch}/totals").collect()}
    assert totals == {("2024-03-01", 2, 1), ("2024-03-02", 1, 1), ("2024-03-05", 1, 1)}
    closed = {(str(r["day"]), r["lines"], r["accepted"]) for r in spark.read.parquet(f"{scratch}/closed").collect()}
    assert closed == {("2024-03-01", 2, 1), ("2024-03-02", 1, 1)}
