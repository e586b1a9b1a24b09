from pyspark.sql import types as T

from feedwharf.functions.text import quoted


def test_quoted_escapes_special_characters_in_column_names(spark):
    name = "odd `name`, with.dot"
    assert spark.range(1).toDF(name).selectExpr(quoted(name)).columns == [name]
