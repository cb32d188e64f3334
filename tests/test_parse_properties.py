"""Year and id parsing agree with a plain-Python rendering of the same rules on generated text."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from ludica.functions import parse_int_id, release_year, review_year

ALPHABET = "abcXYZ019 ,-.é_"
TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=24)), min_size=1, max_size=60)


def _first_group(text, pattern, default):
    if text is None:
        return default
    m = re.search(pattern, text, flags=re.ASCII)
    if m is None or m.group(1) == "":
        return default
    value = int(m.group(1))
    return value if value < 2 ** 31 else default


def _int_id(text):
    if text is None or not re.fullmatch(r"[0-9]+", text):
        return None
    value = int(text)
    return value if value < 2 ** 63 else None


@settings(max_examples=8, deadline=None)
@given(TEXTS)
def test_parsing_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: (r.ry, r.rl, r.id) for r in df.select(
        "i", review_year("t").alias("ry"), release_year("t").alias("rl"), parse_int_id("t").alias("id")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == (_first_group(t, r"\w* \d*, (\d*)", 2016),
                          _first_group(t, r"(\d*)-\d*-\d*", 0), _int_id(t)), t
