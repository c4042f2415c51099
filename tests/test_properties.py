"""Properties of the session builder over the whole sf0.01 event log."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from questline import jobs
from questline.operators import events as ev
from questline.operators import sessions as ss
from questline.sources import tables


def test_session_invariants(spark, sf001):
    records = jobs.build_session_records(spark, sf001)
    zone_total = F.aggregate(F.map_values("zoneDurations"), F.lit(0).cast("long"), lambda a, v: a + v)
    broken = records.filter(
        (F.col("eliteKills") > F.col("kills"))
        | (zone_total > F.col("sessionDuration"))
        | (F.col("goldEarned") < 0)
        | (F.col("goldSpent") < 0)
        | ~F.forall(F.map_keys("zonesVisited"), lambda k: F.array_contains(F.map_keys("zoneDurations"), k))
    )
    assert broken.count() == 0


def test_gold_flows_reconcile_with_balances(spark, sf001):
    sess, sessions = ev.sessionized_events(tables.read_events(spark, sf001), [ev.MONEY], ())
    flows = ss.session_gold_flows(sess, sessions)
    chain = sess.filter(
        (F.col("event") == ev.LOGIN) | ((F.col("event") == ev.MONEY) & F.col("money_copper").isNotNull())
    )
    last = Window.partitionBy("session_id").orderBy(F.desc("ts"), F.desc("seq"))
    first = Window.partitionBy("session_id").orderBy("ts", "seq")
    ends = chain.select(
        "session_id",
        F.first("money_copper").over(last).alias("last_balance"),
        F.first("money_copper").over(first).alias("login_balance"),
    ).distinct()
    joined = flows.join(ends, "session_id").filter(F.col("login_balance").isNotNull())
    drift = (F.col("gold_earned") - F.col("gold_spent")) - (
        (F.col("last_balance") - F.col("login_balance")) / F.lit(10000.0)
    )
    assert joined.filter(F.abs(drift) > 1e-9).count() == 0
    assert joined.count() > 0


def test_results_do_not_depend_on_partition_count(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = sorted(map(repr, jobs.session_jump_counts(spark, sf001).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(map(repr, jobs.session_jump_counts(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many
