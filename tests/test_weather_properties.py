"""Property test: weather parsing agrees with a plain statement of the field rules."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyspark.plans import weather

# A made-up, well-formed 105-character observation used as a template.
TEMPLATE = ("0045" + "722950" + "23174" + "193006151200" + "4+32000-117000FM-12+0010").ljust(87, "9") + "+0031" + "1"
TEMPLATE = TEMPLATE.ljust(105, "x")


def expected(line: str):
    n = len(line)
    year_text = line[15:19]
    year = int(year_text) if re.fullmatch(r"[0-9]{4}", year_text) else None
    temp_text = line[87:92]
    tenths = int(temp_text) if n >= 92 and re.fullmatch(r"[+-]?[0-9]+", temp_text) else None
    quality = line[92] if n >= 93 else None
    missing = line[88:92] == "9999"
    malformed = n < 93 or line[87] not in "+-" or not re.fullmatch(r"[0-9]{4}", line[88:92]) or year is None
    return year, tenths, quality, missing, malformed


@st.composite
def lines(draw):
    chars = list(TEMPLATE)
    for pos in draw(st.lists(st.sampled_from([15, 16, 87, 88, 90, 91, 92]), max_size=3)):
        chars[pos] = draw(st.sampled_from("0123456789+- aA"))
    if draw(st.booleans()):
        chars[88:92] = "9999"
    return "".join(chars)[: draw(st.sampled_from([60, 90, 91, 92, 93, 105, 134]))]


@settings(max_examples=4, deadline=None, derandomize=True)
@given(st.lists(lines(), min_size=30, max_size=60))
def test_parse_matches_field_rules(spark, values):
    records = spark.createDataFrame([("f", i, v) for i, v in enumerate(values)],
                                    "source_file string, line_no int, line string")
    got = {r.line_no: r for r in weather.parse_weather(records).collect()}
    for i, v in enumerate(values):
        r = got[i]
        assert (r.year, r.temp_tenths, r.quality, r.is_missing, r.is_malformed) == expected(v), repr(v)
