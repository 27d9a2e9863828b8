"""Bucketed neighbours and running maxima equal plain series windows."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketflow.operators.sequences import with_neighbors, with_running_max

rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 400), st.sampled_from([None, "x", "y"]),
              st.sampled_from([None, -3, 1, 7])),
    min_size=1, max_size=80, unique_by=lambda r: (r[0], r[1]),
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(rows, st.integers(1, 120))
def test_bucketed_windows_equal_series_windows(spark, data, width):
    df = spark.createDataFrame(data, "s string, o long, v string, m int")
    bucket = F.floor(F.col("o") / width)
    got = with_running_max(with_neighbors(df, ["s"], ["o"], bucket, ["v", "o"]), ["s"], ["o"], bucket, "m", "rm")
    w = Window.partitionBy("s").orderBy("o")
    want = df.select(
        "*",
        F.lag("v").over(w).alias("prev_v"), F.lag("o").over(w).alias("prev_o"),
        F.lead("v").over(w).alias("next_v"), F.lead("o").over(w).alias("next_o"),
        F.max("m").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("rm"),
    )
    cols = ["s", "o", "v", "m", "prev_v", "prev_o", "next_v", "next_o", "rm"]
    assert sorted(map(tuple, got.select(cols).collect()), key=repr) == sorted(map(tuple, want.select(cols).collect()), key=repr)


def test_null_series_key_is_its_own_series(spark):
    df = spark.createDataFrame([(None, 1, "a"), (None, 50, "b"), ("k", 2, "c")], "s string, o long, v string")
    got = {(r.s, r.o): (r.prev_v, r.next_v) for r in with_neighbors(df, ["s"], ["o"], F.floor(F.col("o") / 10), ["v"]).collect()}
    assert got == {(None, 1): (None, "b"), (None, 50): ("a", None), ("k", 2): (None, None)}
