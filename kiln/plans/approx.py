"""Approximate distinct counts for cheap monitoring at scale.

Built on HyperLogLog sketches (``hll_sketch_agg``): each task summarises its rows
in a fixed-size sketch, sketches merge across the shuffle, and no distinct set
is ever materialised.  Sketch sizes are chosen so the estimate stays well inside
a 2% relative error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.plans.cleaning import Silver

# log2 of the sketch's bucket count; 16 gives about 0.4% standard error.
MONTHLY_LG_K = 16


def approx_distinct_payers_by_month(s: Silver) -> DataFrame:
    per_month = s.payments.groupBy(F.trunc("payment_date", "month").alias("payment_month")).agg(
        F.hll_sketch_agg(F.col("student_id"), MONTHLY_LG_K).alias("_sketch")
    )
    return per_month.select("payment_month", F.hll_sketch_estimate("_sketch").cast("double").alias("payers"))


def approx_student_engagement(s: Silver) -> DataFrame:
    """Enrolled students, and those of them with an attempt, each counted by a sketch.

    Attempts are matched before they are counted: subtracting large estimates would leave
    an error that a small overlap could not bear."""
    enrolled = s.enrollment.select("student_id")
    attempted = enrolled.distinct().join(s.assessment.select("student_id").distinct(), "student_id", "left_semi")
    flagged = enrolled.select("student_id", F.lit(None).cast("bigint").alias("active")).unionByName(
        attempted.select(F.lit(None).cast("bigint").alias("student_id"), F.col("student_id").alias("active"))
    )
    sketches = [F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), MONTHLY_LG_K)).cast("double").alias(n) for c, n in (("student_id", "enrolled_estimate"), ("active", "attempted_estimate"))]
    share = F.when(F.col("enrolled_estimate") != 0, F.col("attempted_estimate") * 100.0 / F.col("enrolled_estimate"))
    return flagged.agg(*sketches).withColumn("percentage_estimate", share)
