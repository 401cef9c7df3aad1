"""Damage deliveries merged from a stream of files equal one merge of all of them."""

import tempfile

from pyspark.sql import functions as F

from rivulet.operators.merge import latest_rows
from rivulet.plans.inspections import DAMAGE_COLUMNS
from rivulet.sources.register import read_table
from rivulet.sources.versioned import read_current
from rivulet.streaming.deliveries import merge_delivery_stream

from helpers import data_dir


def test_stream_of_deliveries_matches_one_merge(spark):
    damage = read_table(spark, data_dir("odd"), "damage").select(*DAMAGE_COLUMNS)
    root = tempfile.mkdtemp(prefix="stream-")
    early = damage.where(F.col("last_modification") < F.lit("2015-01-01").cast("timestamp_ntz"))
    late = damage.exceptAll(early)
    early.write.mode("append").parquet(f"{root}/in")
    query = merge_delivery_stream(spark, f"{root}/in", f"{root}/register", f"{root}/checkpoint")
    query.awaitTermination(300)
    late.write.mode("append").parquet(f"{root}/in")
    query = merge_delivery_stream(spark, f"{root}/in", f"{root}/register", f"{root}/checkpoint")
    query.awaitTermination(300)
    got = read_current(spark, f"{root}/register").select(*DAMAGE_COLUMNS)
    expected = latest_rows(damage)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0
