"""Rendering rows as delimited lines, labelled text and JSON."""

from __future__ import annotations

from summit.functions.render import to_delimited, to_json_lines, to_labelled
from summit.schema import BIRTH_LABEL
from tests.helpers import births

ROW = (None, "F", 3, "a,b", 1)


def test_delimited_line_keeps_nulls_and_commas(spark):
    assert to_delimited(births(spark, [ROW])).first()["line"] == "null,F,3,a,b,1"


def test_plain_record_line(spark):
    row = ("NY", "M", 1960, "Michael", 8938)
    assert to_delimited(births(spark, [row])).first()["line"] == "NY,M,1960,Michael,8938"


def test_labelled_text(spark):
    text = to_labelled(births(spark, [ROW]), BIRTH_LABEL).first()["text"]
    assert text == "Birth{state='null', gender='F', year=3, name='a,b', number=1}"
    nulls = to_labelled(births(spark, [(None, None, None, None, None)]), BIRTH_LABEL).first()["text"]
    assert nulls == "Birth{state='null', gender='null', year=null, name='null', number=null}"


def test_json_keeps_null_fields_and_escapes(spark):
    assert to_json_lines(births(spark, [ROW])).first()["json"] == (
        '{"state":null,"gender":"F","year":3,"name":"a,b","number":1}'
    )
    tricky = ("NÉ", "F", 1, 'q"b\\s\tt', 2**33)
    assert to_json_lines(births(spark, [tricky])).first()["json"] == (
        '{"state":"NÉ","gender":"F","year":1,"name":"q\\"b\\\\s\\tt","number":8589934592}'
    )
