import datetime
import sys

import pytest

from namesake.functions import tokens
from namesake.functions.grams import dice, gram_set, ngrams
from namesake.functions.hashing import fingerprint, row_hash
from namesake.functions.text import (
    SPACE_CLASS,
    WHITE_SPACE,
    clean_text,
    trim,
)
from namesake.tables import APPLICANT
from tests.samples import applicant
from tests.support import make_df


def test_whitespace_matches_python_isspace(spark):
    characters = "".join(map(chr, (*range(0xD800), *range(0xE000, sys.maxunicode))))
    assert WHITE_SPACE == "".join(filter(str.isspace, characters))
    matches = (
        make_df(spark, "text string", [(characters,)])
        .select(tokens.extract_tokens("text", SPACE_CLASS))
        .first()[0]
    )
    assert "".join(matches) == WHITE_SPACE


def test_address_tokens_depend_on_country(spark):
    rows = [
        applicant(
            1,
            "A",
            "1 Oak St.",
            street2="#2",
            city="Lüne",
            zipcode="012345678",
            postalcode="X",
        ),
        applicant(2, "A", None, city=None, countrycode=None, postalcode="X-1."),
        applicant(3, "A", None, city=None, zipcode=None, postalcode="X"),
    ]
    token_columns = (
        tokens.address_tokens(),
        tokens.plain_address_tokens(),
        tokens.legacy_address_tokens(),
    )
    result_df = make_df(spark, APPLICANT, rows).select(*token_columns)
    plain_tokens = ["1", "oak", "st", "2", "l", "ne", "01234"]
    assert result_df.collect() == [
        (["1", "oak", "st.", "#2", "lüne", "01234"], plain_tokens, plain_tokens),
        (["x-1."], ["x", "1"], ["x", "1", ""]),
        ([], [], [""]),
    ]


def test_ngrams_preserve_order_and_duplicates_unlike_gram_set(spark):
    df = make_df(
        spark, "tokens array<string>", [([],), (["a", "b"],), (["a", "b", "a", "b"],)]
    )
    ngram_columns = (
        ngrams("tokens", 2),
        ngrams("tokens", 3),
        ngrams("tokens", 3, partial=True),
    )
    result_df = df.select(*ngram_columns, gram_set("tokens"), gram_set("tokens", ()))
    assert result_df.collect() == [
        ([], [], [], [], []),
        (["a b"], [], ["a b"], ["a", "b", "a b"], []),
        (
            ["a b", "b a", "a b"],
            ["a b a", "b a b"],
            ["a b a", "b a b"],
            ["a", "b", "a b", "b a"],
            [],
        ),
    ]
    with pytest.raises(ValueError):
        ngrams("tokens", 0)


def test_dice(spark):
    pairs = [([], []), (["x"], []), (["x"], ["x"]), (["x"], ["x", "y", "z"])]
    pairs_df = make_df(spark, "a array<string>, b array<string>", pairs)
    assert pairs_df.select(dice("a", "b"), dice("b", "a")).collect() == [
        (0, 0),
        (0, 0),
        (1, 1),
        (0.5, 0.5),
    ]


@pytest.mark.parametrize("digest", [row_hash, fingerprint])
def test_hashes_distinguish_null_positions_and_empty_strings(spark, digest):
    df = make_df(
        spark,
        "a string, b string",
        [("x", None), (None, "x"), ("x", ""), ("", "x"), (None, None)],
    )
    assert len(set(df.select(digest(["a", "b"])).collect())) == 5
