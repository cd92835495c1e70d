"""Jobs that validate an extract, and the order of the text export."""

import pytest
from pyspark.sql import functions as F
from deskpulse.plans.export import view_extract
from deskpulse.sources.tables import load_ticket_tables


def test_export_keys_sort_as_numbers_and_times(spark, data_root):
    keys = dict(view_extract(load_ticket_tables(spark, f"{data_root}/sf0.001")).select("_order_ticket", "_order_ts").dtypes)
    assert keys == {"_order_ticket": "bigint", "_order_ts": "timestamp_ntz"}
