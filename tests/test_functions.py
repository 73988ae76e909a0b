"""Test column expressions against known values, and tokenizers exhaustively on short edge-case strings."""

from __future__ import annotations

import itertools
import math

import pytest
from pyspark.sql import functions as F

from skerry.functions import arithmetic, beta, clock, markup, tokens
from skerry.runtime import create_small_df
from tests import brute_force
from tests.support import day, parse_utc


@pytest.mark.parametrize(
    "function, arguments, expected",
    [
        (arithmetic.ratio, (-3.0, 0.0), -math.inf),
        (arithmetic.ratio, (0.0, 0.0), None),
        (arithmetic.round_half_even, (0.125, 2), 0.12),
        (arithmetic.round_half_even, (0.125, None), 0.125),
        (arithmetic.plain_decimal, ("1e3",), None),
        (arithmetic.whole_number, ("9" * 30,), None),
        (arithmetic.percent_text, (12_188, 14_000), "87.06%"),
        (arithmetic.percent_text, (1, 32), "3.12%"),
        (arithmetic.percent_text, (3, 32), "9.38%"),
        (beta.posterior_std, (86, 100), pytest.approx(0.034897, abs=1e-6)),
        (beta.log_factorial, (0,), pytest.approx(0, abs=1e-11)),
        (
            beta.log_factorial,
            (10**7,),
            pytest.approx(math.lgamma(10**7 + 1), rel=1e-14),
        ),
        (clock.years_back, (day("2024-02-29"), 5), day("2019-02-28")),
        (clock.period_first_day, ("1mo", day("2024-03-31")), day("2024-03-01")),
        (clock.utc_date, (parse_utc("1969-12-31T23:59:59"),), day("1969-12-31")),
        (clock.iso_date, ("2024-1-05",), None),
        (
            markup.readable_name,
            ("totalCashFromOperations",),
            "Total Cash From Operations",
        ),
        (markup.readable_name, ("EBITDA",), "Ebitda"),
        (markup.site_domain, ("www.tin.example",), ""),
        (tokens.prompt_tokens, ("a-b.\n\nC",), ["a", "-b", ".", "\n\nC"]),
        (tokens.detokenized, ("a - b . \n c",), "a- b.\nc"),
    ],
)
def test_expression_returns_expected_value(spark, function, arguments, expected):
    assert (
        spark.range(1).select(function(*map(F.lit, arguments))).first()[0] == expected
    )


def test_tokenizers_match_brute_force_on_whitespace_and_punctuation(spark):
    texts = [
        ("".join(chars),)
        for length in range(7)
        for chars in itertools.product("a ;.\n", repeat=length)
    ]
    text_col = F.col("text")
    tokenized_df = create_small_df(spark, texts, "text STRING").select(
        text_col, tokens.tokenize_script(text_col), tokens.prompt_tokens(text_col)
    )
    for text, script_tokens, prompt_tokens in tokenized_df.collect():
        assert (script_tokens, prompt_tokens) == (
            brute_force.script_tokens(text),
            brute_force.prompt_tokens(text),
        )
