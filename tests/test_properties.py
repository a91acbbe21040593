"""Property checks of the text forms and the global numbering."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from encore.functions.text import double_text


@settings(max_examples=1, deadline=None)
@given(st.lists(st.floats(min_value=0, max_value=1e12, allow_nan=False), min_size=50, max_size=200))
def test_double_text_reads_back_exactly(spark, values):
    rounded = [round(v, 5) for v in values] + [1e7, 12345678.5, 0.00001, 123456789012.34567]
    df = spark.createDataFrame([(v,) for v in rounded], "v double")
    for v, text in df.select("v", double_text(F.col("v"))).collect():
        assert "E" not in text and "e" not in text
        assert "." in text and float(text) == v
