"""Property test: the tokenizers agree with the JVM split rules on random strings."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyspark.functions.tokens import delimited_tokens, nonword_tokens, whitespace_tokens

ALPHABET = "ab Z9_ \t\n\x0b\x0c\r,.'|é "


def jvm_split(value: str, pattern: str) -> list[str]:
    """``String.split(pattern)``: an empty string gives one empty token, a leading separator
    gives a leading empty token, and trailing empty tokens are dropped."""
    if value == "":
        return [""]
    parts = re.split(pattern, value)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=5, deadline=None, derandomize=True)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=25), min_size=20, max_size=80))
def test_tokenizers_follow_jvm_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "line string")
    rows = df.select(
        "line",
        whitespace_tokens(F.col("line")).alias("ws"),
        nonword_tokens(F.col("line")).alias("nw"),
        delimited_tokens(F.col("line")).alias("dl"),
    ).collect()
    for r in rows:
        assert r.ws == jvm_split(r.line, r"[ \t\n\x0b\x0c\r]+"), repr(r.line)
        assert r.nw == jvm_split(r.line, r"[^A-Za-z0-9_]"), repr(r.line)
        assert r.dl == re.findall(r"[^\t|' ]+", r.line), repr(r.line)
