from datetime import date
from hashlib import md5

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forecourt.functions.text import blank_to_null, code, label, surrogate_key, trimmed
from tests.building import evaluate

# The code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\N{OGHAM SPACE MARK}"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}"
    + "\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)


@given(
    st.lists(st.text(WHITE_SPACE + "añ😀​\x1f", max_size=6), min_size=50, unique=True)
)
def test_trimmed_removes_only_leading_and_trailing_whitespace(spark, texts):
    expected = {text: text.strip(WHITE_SPACE) for text in texts}
    assert evaluate(spark, trimmed("text"), texts) == expected


def test_blank_text_becomes_null_and_other_text_is_unchanged(spark):
    expected = dict.fromkeys(["", None, WHITE_SPACE, *WHITE_SPACE]) | {
        " x\t": " x\t",
        "ñ": "ñ",
    }
    assert evaluate(spark, blank_to_null("text"), expected) == expected


def test_blank_code_becomes_empty_string_and_blank_label_becomes_null(spark):
    assert evaluate(spark, code("text"), ["\xa0dm ", " "]) == {"\xa0dm ": "DM", " ": ""}
    assert evaluate(spark, label("text"), [" ñu  oil", " "]) == {
        " ñu  oil": "ÑU  OIL",
        " ": None,
    }


def test_surrogate_key_hashes_raw_text(spark):
    key_parts = {
        "7": "7",
        "007": "007",
        " 7": " 7",
        None: "_dbt_utils_surrogate_key_null_",
    }
    actual = evaluate(spark, surrogate_key(F.lit(date(2025, 1, 3)), "text"), key_parts)
    assert actual == {
        text: md5(f"2025-01-03-{part}".encode()).hexdigest()
        for text, part in key_parts.items()
    }
