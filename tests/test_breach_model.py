import datetime

from pyspark.sql import functions as F

from deskpulse.plans.models import breach_risk_model


def test_the_view_is_computed_once(spark):
    rows = [(i, i, "Tier 1", "OPEN", "HIGH", "desk" if i % 2 else "door", "bug", "a", datetime.datetime(2024, 1, 1, i % 24), 3600, int(i % 3 == 0))
            for i in range(60)]
    view = spark.createDataFrame(rows, "event_id long, issue_tracker long, escalation_level string, timeline_status string, priority_level string, "
                                 "product string, issue_type string, issue_category string, event_timestamp timestamp_ntz, sla_seconds long, tier_sla_breached int")
    computed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(product):
        computed.add(1)
        return product

    predictions = breach_risk_model(view.withColumn("product", counted("product"))).predictions
    assert predictions.count() == 12
    assert computed.value == 60
