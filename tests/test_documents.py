"""Tests for parsing scores from JSON documents. All documents are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import json
import math
import random

import pytest

from scorevigil.operators.documents import flatten_scores, parse_scores
from tests.brute_force import document_scores, group_by
from tests.compare import physical_plan, records

KEYS = {"first": "a/1.0", "second": "a/1.0/b"}

HANDWRITTEN_DOCUMENTS = [
    None,
    "",
    "null",
    "[]",
    "{}",
    '"text"',
    '[{"a/1.0":{"score":1}}]',
    '{"a/1.0":{"score":0.5}}',
    '{"a/1.0/b":{"score":"0.25"},"a/1.0":{"score":5e-2}}',
    '{"a/1x0":{"score":0.5},"A/1.0":{"score":0.6},"xa/1.0":{"score":0.7}}',
    ' {\n"a\\/1.0" : { "note" : 1, "score" : "-1.5E+2" } } ',
    '{"\\u0061/1.0":{"score":0.5},"ü \\" key":{"score":2},"":{"score":3}}',
    '{"previous":{"a/1.0":{"score":0.5}},"a/1.0/b":{"score":0.1}}',
    '{"note":"\\"a/1.0\\":{\\"score\\":0.9}","a/1.0/b":{"score":0.1}}',
    '{"a/1.0":"{\\"score\\":0.9}"}',
    '{"a/1.0":3,"a/1.0/b":{"score":0.1},"tags":["x"],"none":null}',
    '{"a/1.0":[{"score":0.5}]}',
    '{"a/1.0":{"Score":0.5},"a/1.0/b":{"SCORE":0.6,"score":0.7,"sCore":0.8}}',
    '{"a/1.0":{"score":"NaN"},"a/1.0/b":{"score":0.1}}',
    '{"a/1.0/b":{"score":0.1},"a/1.0":{"score":NaN}}',
    '{"a/1.0":{"score":1e999},"a/1.0/b":{"score":"-Infinity"}}',
    '{"a/1.0":{"score":true},"a/1.0/b":{"score":{"score":1}}}',
    '{"a/1.0":{"score":"1d"},"a/1.0/b":{"score":"0x1p3"}}',
    '{"a/1.0":{"score":"0.5\\n"},"a/1.0/b":{"score":"0,5"}}',
    '{"a/1.0":{"score":0.12345678901234567890123456789012345678901234}}',
    '{"a/1.0":{"score":01}}',
    '{"a/1.0":{"score":0.5},}',
    '{"a/1.0":{"score":0.5},"cut":"off',
    '{"a/1.0":{"score":0.5}} trailing',
    '{"a/1.0":{"score":0.5}}]',
    '{"a/1.0":{"score":0.5}},{}',
    "{'a/1.0':{'score':0.5}}",
    '{"note":1,"note":2,"a/1.0":{"score":0.5}}',
    '{"deep":{"x":[],"x":[]},"a/1.0":{"score":0.5}}',
    '{"a/1.0":null,"a/1.0":{"score":0.3}}',
    '{"a/1.0":{"score":0.1,"score":0.2},"a/1.0/b":{"score":null,"score":0.2}}',
    '{"a/1.0":"{\\"score\\":0.9}","a":1,"a":2}',
    '{"a/1.0":"{\\u0022score\\u0022:0.9}","a/1.0/b":"{\'score\':0.9}","a":1,"a":2}',
    '{"ends in \\\\":{"score":"1e-3"},"\\" key":{"score":2},"a":1,"a":2}',
    '{"a/1.0":{"score":0.5}},{"end of document":true}',
    '{"a/1.0":{"score":0.5},"a":1,"a":2},{"0":true}]',
    '{"a/1.0":{"score":0.5}},{"mark":0}]',
    json.dumps(
        {
            "trace": [{"check": "velocity", "weight": 0.2}] * 3000,
            "a/1.0": {"score": 0.5},
        }
    ),
    json.dumps({f"model/{number}": {"score": number} for number in range(200)}),
]


def generate_corrupted_documents(count: int) -> list[str]:
    """Generate documents by inserting, removing or replacing one character in valid JSON."""
    rng = random.Random(5)
    valid_texts = [
        '{"a/1.0":{"score":0.25,"ok":true},"n":-2,"a/1.0/b":{"score":"1e-3"}}',
        '{"a/1.0": {"score": 10}, "t": ""}',
    ]
    valid_texts.append(
        '{"n":1,"a/1.0":{"score":0.25,"t":"x"},"n":[2],"a/1.0/b":{"score":"1e-3"}}'
    )
    texts = []
    for text in rng.choices(valid_texts, k=count):
        pos = rng.randrange(len(text) + 1)
        texts.append(
            text[:pos]
            + rng.choice(["", *'{}[]":,\\ \t.-+e09x'])
            + text[pos + rng.randrange(2) :]
        )
    return texts


@pytest.fixture(scope="module")
def texts():
    """Handwritten and corrupted documents, plus handwritten objects padded with whitespace or 100 extra members."""
    prefixes = [
        "{ \n",
        "{" + "".join(f'"member {number}":{number},' for number in range(100)),
    ]
    padded = [
        prefix + text[1:]
        for text in HANDWRITTEN_DOCUMENTS
        if text and text.startswith('{"')
        for prefix in prefixes
    ]
    return HANDWRITTEN_DOCUMENTS + padded + generate_corrupted_documents(4500)


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame(
        list(enumerate(texts)), "number int, model_scores string"
    )


def test_parse_scores_matches_strict_json_parser(documents, texts):
    rows = records(parse_scores(documents, KEYS))
    assert len(rows) == len(texts)
    for row in rows:
        expected = document_scores(texts[row["number"]])
        assert row["readable"] == (expected is not None), texts[row["number"]]
        for name, key in KEYS.items():
            assert row[name] == pytest.approx(
                (expected or {}).get(key), abs=0, nan_ok=True
            ), texts[row["number"]]


def test_flatten_scores_matches_strict_json_parser(documents, texts):
    actual = group_by(records(flatten_scores(documents)), lambda row: row["number"])
    for number, text in enumerate(texts):
        expected = [
            (key, score)
            for key, score in (document_scores(text) or {}).items()
            if not math.isnan(score)
        ]
        assert sorted(
            (row["model_key"], row["score"]) for row in actual.get(number, [])
        ) == sorted(expected), text


def test_duplicate_model_key_keeps_first_score(spark):
    texts = [
        '{"a/1.0":{"score":1},"a/1.0":{"score":2}}',
        '{"a/1.0":{"score":1},"list":[],"a/1.0":{"score":2}}',
    ]
    df = spark.createDataFrame([(text,) for text in texts], "model_scores string")
    assert [row.first for row in parse_scores(df, KEYS).collect()] == [1, 1]
    assert [row.score for row in flatten_scores(df).collect()] == [1, 1]


def test_model_keys_allow_special_characters_except_mixed_quotes(spark):
    keys = {
        f"score{number}": key
        for number, key in enumerate(["it's", 'a"b', "", "a?[0].*]", "\\ é"])
    }
    text = json.dumps(
        {key: {"score": number} for number, key in enumerate(keys.values())}
    )
    df = spark.createDataFrame([(text,)], "model_scores string")
    assert parse_scores(df, keys).first() == (True, 0, 1, 2, 3, 4)
    with pytest.raises(ValueError, match="both kinds of quotes"):
        parse_scores(df, {"score": "'\""})


def test_score_filter_does_not_reparse_json(documents):
    assert (
        physical_plan(
            parse_scores(documents, KEYS).filter("first > 0.1 OR second > 0.1")
        ).count("parseJson")
        == 1
    )
    assert (
        physical_plan(flatten_scores(documents).filter("score > 0.1")).count(
            "parseJson"
        )
        == 1
    )
