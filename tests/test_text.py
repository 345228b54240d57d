"""Prompt rendering and clean-up rules, as Column expressions."""

import pytest
from pyspark.sql import functions as F

from tessera.functions import text as T

Q = '"""'

FIXED_HI = (
    "Below is an instruction that describes a task, paired with an input that provides further context. "
    "Write a response that appropriately completes the request.\n"
    "### Instruction:\nTranslate the following sentences from English to Vietnamese.\n"
    "### Input:\n" + Q + "Hi" + Q + "\n### Response:"
)


def one(spark, expr, **cols):
    names = list(cols)
    df = spark.createDataFrame([tuple(cols[n] for n in names)], ", ".join(f"{n} string" for n in names))
    return df.select(expr.alias("x")).first()["x"]


def test_fixed_prompt(spark):
    assert one(spark, T.fixed_prompt(F.col("t"), F.lit("English"), F.lit("Vietnamese")), t="Hi") == FIXED_HI


@pytest.mark.parametrize("cell", ["%s", "{x}", "a\\b", Q + "q" + Q, "{trg} and {src} and {text}"])
def test_cells_are_inserted_verbatim(spark, cell):
    got = one(spark, T.render_template(F.lit("<{src}|{trg}|{text}|{text}>"), F.col("t"), F.lit("S{trg}"), F.lit("T{src}")), t=cell)
    assert got == f"<S{{trg}}|T{{src}}|{cell}|{cell}>"


def test_null_cell_gives_null_prompt(spark):
    df = spark.createDataFrame([(None,)], "t string")
    assert df.select(T.render_template(F.lit("x{text}"), F.col("t"), F.lit("a"), F.lit("b"))).first()[0] is None


CLEAN_CASES = [
    ("Hi", "x Hi y Hi z", "y Hi z"),
    ("Hi", "  Xin chào\n", "Xin chào"),
    ("Hi", "Hi " + Q + "a" + Q + " b", "a b"),
    ("Hi", "Hi" + Q + '"', '"'),
    ("Hi", "Hi" + Q + " x " + Q, "x"),
    ("a.b*", "aXb a.b* c", "c"),
    ("\U0001F600é", "p\U0001F600é q\U0001F600", "q\U0001F600"),
    ("Hi", "Hi", ""),
    ("Hi", "Hi \tx　\n", "x"),
    ("Hi", "### Input:\n" + Q + "Hi" + Q + "\n### Response:Chào", "### Response:Chào"),
]


@pytest.mark.parametrize("needle,raw,expected", CLEAN_CASES)
def test_clean(spark, needle, raw, expected):
    assert one(spark, T.clean(F.col("r"), F.col("n")), r=raw, n=needle) == expected


def test_whitespace_set_matches_python_strip():
    every = "".join(chr(i) for i in range(0x110000) if chr(i).strip() == "")
    assert set(T.WHITESPACE) == set(every) and len(T.WHITESPACE) == 29
    assert "​" not in T.WHITESPACE


def test_trim_keeps_zero_width_space(spark):
    assert one(spark, T.clean_output(F.col("r")), r="​ x  ") == "​ x"


def test_chunk_names(spark):
    df = spark.createDataFrame([(7,), (100000,)], "c long")
    assert [r[0] for r in df.select(T.chunk_name("c")).collect()] == ["chunk_00007", "chunk_100000"]


def test_empty_needle_keeps_all(spark):
    assert one(spark, T.strip_echo(F.col("r"), F.col("n")), r="abc", n="") == "abc"
