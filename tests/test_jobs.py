"""End-to-end jobs: exports, the report run, models and clusters."""

import csv
import re
from pathlib import Path

from pyspark.sql import functions as F
from deskpulse.plans import export, models
from deskpulse.plans.duplicates import duplicate_issue_clusters, title_signature
from deskpulse.plans.views import ticket_view, ticket_view_by_event
from deskpulse.sources.tables import load_ticket_tables


def test_view_extract_is_ordered_text(spark, data_root, tmp_path):
    tables = load_ticket_tables(spark, f"{data_root}/odd")
    out = str(tmp_path / "extract")
    written = export.write_view_extract(tables, out)
    assert written == ticket_view(tables).count()
    back = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(out)
    assert back.count() == written and len(back.columns) == 34
    stamp = re.compile(r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}$")
    for r in back.select("event_timestamp", "date_only").limit(200).collect():
        for v in r:
            assert v is None or stamp.match(v), v
    tickets = []
    for part in sorted(Path(out).glob("part-*.csv")):
        with part.open(newline="", encoding="utf-8") as fh:
            tickets += [row["issue_tracker"] for row in csv.DictReader(fh)]
    keys = [(t != "", int(t) if t else 0) for t in tickets]
    assert len(keys) == written and keys == sorted(keys)


def test_models_beat_their_baselines(spark, data_root):
    tables = load_ticket_tables(spark, f"{data_root}/sf0.01")
    risk = models.breach_risk_model(ticket_view_by_event(tables, with_keys=True))
    assert risk.metrics["test_auc"] >= 0.6
    p = risk.predictions.agg(F.min("breach_probability"), F.max("breach_probability"),
                             F.count_if(F.col("breach_probability").isNull())).first()
    assert 0.0 <= p[0] <= p[1] <= 1.0 and p[2] == 0
    res = models.resolution_time_model(tables.issue_timeline, tables.issue_tracker,
                                       tables.service_level_agreement, tables.schools)
    assert res.metrics["model_mean_error"] <= 0.9 * res.metrics["median_mean_error"]
    assert res.predictions.filter(F.col("predicted_seconds") < 0).count() == 0


def test_duplicate_titles_cluster_by_signature(spark):
    # invented ticket titles
    rows = [(1, 7, "Login fails!"), (2, 7, "fails   LOGIN"), (3, 7, "Login fails on mobile"), (4, 8, "login fails"),
            (5, 7, None), (6, None, "Login fails")]
    df = spark.createDataFrame(rows, "id long, school long, title string")
    got = {r["issue_tracker"]: (r["cluster_id"], r["cluster_size"]) for r in duplicate_issue_clusters(df).collect()}
    assert got == {1: (1, 2), 2: (1, 2), 3: (3, 1), 4: (4, 1)}
    sig = spark.createDataFrame([("Écran  BLANC, écran blanc",)], "t string").select(title_signature("t")).first()[0]
    assert sig == "blanc écran"
