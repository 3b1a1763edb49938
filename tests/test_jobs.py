"""Jobs without a reference SQL statement: stores, reruns, round trips, models."""

import os
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from deskpulse.config import parse_as_of
from deskpulse.operators import features as FE
from deskpulse.operators import model as M
from deskpulse.plans import jobs
from deskpulse.sources import catalog as CAT


def test_feature_store_as_of_reads_and_reruns(spark, sf001, tmp_path):
    t = jobs.tables(spark, sf001)
    store = str(tmp_path / "store")
    as_of = parse_as_of("2026-01-15 12:00:00")
    early = as_of - timedelta(days=30)
    FE.write_snapshot(FE.company_features(t, early), store)
    FE.write_snapshot(FE.company_features(t, as_of), store)
    FE.write_snapshot(FE.company_features(t, as_of), store)   # rerun of the same snapshot
    stored = spark.read.parquet(store)
    assert stored.groupBy("feature_date").count().count() == 2
    assert stored.count() == 2 * t.companies.count()
    got = FE.read_features(spark, store, as_of - timedelta(days=1))
    assert got.select("feature_timestamp").distinct().count() == 1
    assert got.count() == t.companies.count()
    assert got.first().feature_timestamp.date() == early.date()


def test_company_features_are_complete(spark, sf001):
    t = jobs.tables(spark, sf001)
    f = FE.company_features(t, "2026-01-15 12:00:00")
    assert f.count() == t.companies.count() == f.select("company_id").distinct().count()
    row = f.filter(F.col("total_tickets") == 0).first()
    if row is not None:
        assert row.tickets_last_30_days == 0 and row.avg_csat_score is None and row.ticket_volume_trend_pct == 0.0
    bad = f.filter((F.col("tickets_last_30_days") > F.col("tickets_last_60_days"))
                   | (F.col("tickets_last_60_days") > F.col("tickets_last_90_days"))).count()
    assert bad == 0


def test_load_support_tables_keeps_rows_and_tags(spark, sf001, tmp_path):
    t = jobs.tables(spark, sf001)
    root = str(tmp_path / "tables")
    first = {r.table_name: r.record_count for r in CAT.load_support_tables(t, root).collect()}
    again = {r.table_name: r.record_count for r in CAT.load_support_tables(t, root).collect()}
    assert first == again and first["tickets"] == t.tickets.count()
    more = {r.table_name: r.record_count for r in CAT.load_support_tables(t, root, "append").collect()}
    assert more["tickets"] == 2 * first["tickets"]
    schema = spark.read.parquet(os.path.join(root, "customers")).schema
    assert schema["email"].metadata["pii"] is True and schema["role"].metadata["pii"] is False
    assert schema["email"].metadata["comment"]


def test_cluster_tables_leaves_rows_unchanged(spark, sf001, tmp_path):
    t = jobs.tables(spark, sf001)
    root = str(tmp_path / "clustered")
    rep = CAT.cluster_tables(t, root).select("table_name", "rows_before", "rows_after").distinct().collect()
    assert all(r.rows_before == r.rows_after for r in rep) and len(rep) == 5
    back = spark.read.parquet(os.path.join(root, "tickets"))
    assert back.exceptAll(t.tickets).count() == 0 and t.tickets.exceptAll(back).count() == 0


def test_model_laws_and_reload(spark, sf001, tmp_path):
    t = jobs.tables(spark, sf001)
    split = M.stratified_split(FE.training_set_simple(t))
    model = M.train_churn_model(split.filter(F.col("split") == "train").drop("split"), trees=20, depth=5)
    path = str(tmp_path / "model")
    model.write().overwrite().save(path)
    from pyspark.ml import PipelineModel
    test = split.filter(F.col("split") == "test")
    p1 = {r.company_id: r.probability for r in M.predict(model, test).collect()}
    p2 = {r.company_id: r.probability for r in M.predict(PipelineModel.load(path), test).collect()}
    assert p1 == p2 and all(0.0 <= v <= 1.0 for v in p1.values())
    scored = M.score_companies(model, FE.simple_features(t), "2026-01-15 12:00:00").collect()
    assert len(scored) == t.companies.count()
    for r in scored:
        p = r.churn_probability
        assert r.predicted_label == int(p > 0.5) and abs(r.confidence - max(p, 1 - p)) < 1e-12
        assert r.risk_segment == ("Critical" if p > 0.7 else "High" if p > 0.5 else "Medium" if p > 0.3 else "Low")
    imp = M.feature_importance(model, spark).collect()
    assert len(imp) == 7 and abs(sum(r.importance for r in imp) - 1) < 1e-6
    assert [r.rank for r in imp] == list(range(1, 8))


def test_ticket_conversation_order_and_counts(spark, sf001):
    t = jobs.tables(spark, sf001)
    conv = jobs.get_ticket_full_conversation(spark, sf001)
    msgs = t.interactions.dropDuplicates(["interaction_id"]).join(t.tickets.select("ticket_id").distinct(), "ticket_id")
    assert conv.agg(F.sum("interaction_count")).first()[0] == msgs.count()
    for r in conv.filter(F.col("interaction_count") > 1).limit(20).collect():
        ts = [m.timestamp for m in r.interactions]
        assert ts == sorted(ts)
    assert conv.count() == t.tickets.select("ticket_id").distinct().count()


@pytest.mark.parametrize("table", ["companies", "customers", "agents", "tickets", "ticket_interactions"])
def test_csv_round_trip_every_table(spark, data_dir, tmp_path, table):
    from deskpulse.sources import csv_io as CSV
    from deskpulse.sources.schemas import SCHEMAS
    src = spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{table}.parquet"))
    CSV.export_table_csv(src, table, str(tmp_path / table))
    back = CSV.type_rows(CSV.read_csv(spark, table, str(tmp_path / table)), table).drop("_reason", "source_file")
    cols = SCHEMAS[table].fieldNames()

    def norm(df):
        out = []
        for f in SCHEMAS[table].fields:
            c = F.col(f.name)
            if f.dataType.simpleString() == "timestamp":
                c = F.date_trunc("second", c)
            elif f.dataType.simpleString() == "string":
                c = F.when(c != "", c)
            elif f.dataType.simpleString().startswith("array"):
                c = F.coalesce(c, F.array().cast("array<string>"))
            out.append(c.alias(f.name))
        return df.select(*out)

    a, b = norm(src.select(*cols)), norm(back)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_portuguese_headers_are_renamed(spark, tmp_path):
    from deskpulse.sources import csv_io as CSV
    # A made-up company row with Portuguese headers.
    path = tmp_path / "pt.csv"
    path.write_text("company_id,company_name,cnpj,segment,company_size,contract_start_date,"
                    "monthly_transaction_volume,status,churn_risk_score,created_at\n"
                    "C9,\"Loja, Ltda\",12.345.678/0001-90,RETAIL,SMALL,2024-01-02,1000.50,ACTIVE,0.42,"
                    "2024-01-02 03:04:05\n", encoding="utf-8")
    r = CSV.type_rows(CSV.read_csv(spark, "companies", str(path), "pt"), "companies").first()
    assert r.tax_id == "12.345.678/0001-90" and r.company_name == "Loja, Ltda" and r._reason is None
    assert str(r.churn_risk_score) == "0.42" and r.contract_start_date.isoformat() == "2024-01-02"


def test_csv_stream_ingest_loads_each_file_once(spark, data_dir, tmp_path):
    from deskpulse.sources import csv_io as CSV
    from deskpulse.streaming import jobs as ST
    src = spark.read.parquet(os.path.join(data_dir, "sf0.001", "agents.parquet"))
    landing = tmp_path / "landing"
    CSV.export_table_csv(src, "agents", str(landing / "batch1"))
    sink, chk = str(tmp_path / "agents"), str(tmp_path / "chk")
    ST.ingest_csv_stream(spark, "agents", str(landing / "*"), sink, chk)
    ST.ingest_csv_stream(spark, "agents", str(landing / "*"), sink, chk)   # restart: nothing new
    assert spark.read.parquet(sink).count() == src.count()
    CSV.export_table_csv(src, "agents", str(landing / "batch2"))
    ST.ingest_csv_stream(spark, "agents", str(landing / "*"), sink, chk)
    assert spark.read.parquet(sink).count() == 2 * src.count()


def test_full_preset_search_excludes_score_columns(spark, data_dir):
    t = jobs.tables(spark, os.path.join(data_dir, "sf0.001"))
    full = FE.training_set_full(FE.company_features(t, "2026-01-15 12:00:00"))
    inputs = M.full_inputs(full)
    assert "churn_risk_score" not in inputs and "tickets_churn_risk_tag" not in inputs and "label" not in inputs
    best, trials = M.select_churn_model(full, max_trials=1, preset="full")
    assert trials.count() == 1
    assert best.transform(full).select("prediction").count() == full.count()


def test_registered_tables_carry_comments_and_pii(spark, sf001, tmp_path):
    t = jobs.tables(spark, sf001)
    root = str(tmp_path / "catalog_tables")
    CAT.load_support_tables(t, root)
    names = CAT.register_tables(spark, root, "support_test", analyze=True)
    assert "support_test.customers" in names
    desc = {r.col_name: r.comment for r in spark.sql("DESCRIBE TABLE support_test.customers").collect()}
    assert desc["email"]
    props = {r.key: r.value for r in spark.sql("SHOW TBLPROPERTIES support_test.customers").collect()}
    assert props["pii.columns"] == "customer_name,email,ssn,birth_date,phone"
    assert spark.table("support_test.tickets").count() == t.tickets.count()
    stats = spark.sql("DESCRIBE TABLE EXTENDED support_test.tickets created_at").collect()
    assert any(r.info_name == "distinct_count" for r in stats)


def test_churn_forest_separates_held_out_classes(spark, sf001):
    test = jobs.train_churn_model(spark, sf001)
    auc = M.roc_curve(test).first().auc
    assert auc >= 0.70
    cols = set(test.columns)
    assert cols == {"company_id", "label", "probability", "prediction"}
