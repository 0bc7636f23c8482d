"""Test column expressions on handcrafted inputs."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from corpuslake.functions import tokens, values

# Words and their Porter2 stems, covering every step of the algorithm and its exceptions.
STEMS = """
    consign:consign consigned:consign consigning:consign consignment:consign consistency:consist
    consistently:consist consolation:consol consolatory:consolatori consoles:consol consolidated:consolid
    consolingly:consol consonant:conson conspicuously:conspicu conspiracy:conspiraci conspirators:conspir
    constables:constabl constance:constanc constancy:constanc constant:constant knackeries:knackeri
    knaves:knave knavish:knavish kneaded:knead kneeling:kneel knees:knee knell:knell knightly:knight
    knitted:knit knitting:knit knives:knive knocker:knocker caresses:caress ties:tie cries:cri gas:gas
    gaps:gap kiwis:kiwi this:this bus:bus agreed:agre feed:feed bleed:bleed luxuriated:luxuri hopping:hop
    hoping:hope falling:fall sized:size troubled:troubl sing:sing cry:cri by:by say:say happy:happi
    yellow:yellow enjoying:enjoy sayings:say relational:relat conditional:condit rational:ration
    digitizer:digit radically:radic analogously:analog geology:geolog operator:oper feudalism:feudal
    decisiveness:decis hopefulness:hope sensitivity:sensit sensibility:sensibl carelessly:careless
    beautifully:beauti triplicate:triplic formative:format demonstrative:demonstr formalize:formal
    electricity:electr electrical:electr goodness:good revival:reviv allowance:allow airliner:airlin
    adjustable:adjust replacement:replac adoption:adopt opinion:opinion activate:activ effective:effect
    probate:probat rate:rate cease:ceas controlling:control roll:roll fluently:fluentli
    generate:generat generously:generous general:general communism:communism arsenal:arsenal
    skies:sky dying:die only:onli news:news bias:bias innings:inning proceed:proceed succeeding:succeed
    dog's:dog dogs':dog 'tis:tis added:ad used:use being:be university:univers organization:organ
    cafés:café naïvely:naïv don’t:don’t 布星:布星
"""


def evaluate(spark, column, *texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [row[0] for row in df.select(column).collect()]


def test_words_keep_inner_apostrophes_only(spark):
    actual = evaluate(
        spark,
        tokens.words("text"),
        "Don't 'quote' well-made snake_case ½ rock’n’roll",
        None,
    )
    assert actual == [
        ["don't", "quote", "well", "made", "snake", "case", "½", "rock’n’roll"],
        [],
    ]


def test_words_can_preserve_case(spark):
    assert evaluate(spark, tokens.words("text", lowercase=False), "A b") == [["A", "b"]]


def test_split_on_spaces_ignores_other_delimiters(spark):
    assert evaluate(
        spark, tokens.split_on_spaces("text"), " Hi,  you\tthere ", None
    ) == [["Hi,", "you\tthere"], []]


def test_ngrams_of_short_arrays_are_empty(spark):
    df = spark.createDataFrame(
        [([],), (["a"],), (["a", "b", "c"],)], "words array<string>"
    )
    actual = [
        row[0] for row in df.select(tokens.ngrams_up_to("words", 3, "_")).collect()
    ]
    assert actual == [[], ["a"], ["a", "b", "c", "a_b", "b_c", "a_b_c"]]


def test_informative_words(spark):
    actual = evaluate(
        spark,
        tokens.is_informative("text"),
        "wool",
        "布星",
        "x",
        "sooo",
        "b2b",
        "it's",
        "ééé",
    )
    assert actual == [True, True, False, False, False, False, False]


def test_parse_integer(spark):
    actual = evaluate(
        spark,
        values.parse_integer("text"),
        " 34 ",
        "34.9",
        "-1.",
        ".5",
        "1e3",
        "3\n",
        "9" * 19,
        None,
    )
    assert actual == [34, 34, -1, None, None, None, None, None]


def test_fractions_are_rounded_exactly(spark):
    n = col("id")
    rounded = (
        values.share_ceil(n, 0.07),
        values.share_floor(n, 0.29),
        values.divide_round_half_even(n, lit(8)),
    )
    for count, ceiling, floor, half_even in (
        spark.range(401).select(n, *rounded).collect()
    ):
        assert ceiling == math.ceil(Fraction(7 * count, 100))
        assert floor == 29 * count // 100
        assert half_even == round(Fraction(count, 8))


def test_percent_labels_round_half_up(spark):
    df = spark.createDataFrame([(1, 16), (1, 3), (5, 5)], "part long, whole long")
    assert [
        row[0] for row in df.select(values.percent_label(df.part, df.whole)).collect()
    ] == ["6.3%", "33.3%", "100.0%"]


def test_strings_round_trip_through_sql_literals(spark):
    strings = ["it's", "back\\slash", "${variable}", "", "布星"]
    assert (
        spark.range(1)
        .selectExpr(f"array({values.to_sql_literals(strings)})")
        .first()[0]
        == strings
    )
