"""Parse scores from JSON documents such as ``{"fraud/5.0.0": {"score": 0.07}}``.

A document is readable if it is exactly one valid JSON object. A score is a finite number, quoted or unquoted, in
the ``score`` field of an object under a top-level key. For duplicate keys, the first occurrence is used.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorevigil.config import Settings
from scorevigil.functions.sql import literal
from scorevigil.functions.text import parse_number

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def parse_scores(
    df: DataFrame, model_keys: Mapping[str, str], json_col: str = "model_scores"
) -> DataFrame:
    """Replace the JSON column with ``readable`` and one score per entry of ``model_keys`` (column name to model key).

    A score of "NaN" stays NaN, because it still takes precedence over the score under a lower-priority key.
    """
    raw_exprs = {
        name: f"try_variant_get(_parsed, {_score_path(key)}, 'STRING')"
        for name, key in model_keys.items()
    }
    score_fields = ", ".join(
        f"{parse_number(expr)} AS {name}" for name, expr in raw_exprs.items()
    )
    # The generator blocks predicate pushdown on the scores, which would duplicate the parsing.
    scores_df = _parse_documents(df, json_col).selectExpr(
        "* EXCEPT (_parsed)",
        f"inline(array(struct(_parsed IS NOT NULL AS readable, {score_fields})))",
    )
    return scores_df.withColumns(
        {
            name: F.expr(f"IF(abs({name}) = DOUBLE('Infinity'), NULL, {name})")
            for name in model_keys
        }
    )


def parse_model_scores(
    df: DataFrame, settings: Settings, previous_model: bool = False
) -> DataFrame:
    """Run ``parse_scores`` for the monitored model. ``score_5`` is ``score_5_old``, falling back to ``score_5_new``.

    If ``previous_model`` is set, also add ``score_4``, with NaN converted to null.
    """
    model_keys = {
        "score_5_old": settings.old_score_key,
        "score_5_new": settings.new_score_key,
    }
    derived_cols = {"score_5": F.expr("coalesce(score_5_old, score_5_new)")}
    if previous_model:
        model_keys["score_4"] = settings.previous_model_key
        derived_cols["score_4"] = F.expr("nanvl(score_4, NULL)")
    return parse_scores(df, model_keys).withColumns(derived_cols)


def flatten_scores(df: DataFrame, json_col: str = "model_scores") -> DataFrame:
    """Explode each document into one row for every ``model_key`` it contains with a finite ``score``."""
    scores_expr = (
        "try_variant_get(_parsed, '$[0]', 'MAP<STRING, STRUCT<score: STRING>>')"
    )
    exploded_df = _parse_documents(df, json_col).selectExpr(
        "* EXCEPT (_parsed)", f"explode({scores_expr}) AS (model_key, _member)"
    )
    scores_df = exploded_df.selectExpr(
        "* EXCEPT (_member)",
        f"explode(array({parse_number('_member.score')})) AS score",
    )
    return scores_df.filter("abs(score) < DOUBLE('Infinity')")


def _score_path(key: str) -> str:
    if "'" in key and '"' in key:
        raise ValueError(f"the model key {key} holds both kinds of quotes")
    quote = '"' if "'" in key else "'"
    return literal(f"$[0][{quote}{key}{quote}].score")


def _parse_documents(df: DataFrame, json_col: str) -> DataFrame:
    """Replace the JSON column with ``_parsed``, a variant array with the document at index 0; null if unreadable."""
    sentinel_expr = "try_variant_get(_parts, '$[1].mark', 'BIGINT')"
    parsed_expr = rf"""
        CASE WHEN NOT startswith(trim(LEADING ' \t\r\n' FROM {json_col}), '{{') THEN NULL
             WHEN {sentinel_expr} = xxhash64({json_col}) THEN _parts
             WHEN _parts IS NULL AND endswith(btrim({json_col}, ' \t\r\n'), '}}')
             THEN {_parse_with_duplicate_keys(json_col)}
        END"""
    wrapped_df = df.selectExpr(
        "*", f"try_parse_json({_wrap_with_sentinel(json_col)}) AS _parts"
    )
    return wrapped_df.selectExpr(
        f"* EXCEPT ({json_col}, _parts)", f"{parsed_expr} AS _parsed"
    )


def _parse_with_duplicate_keys(json_col: str) -> str:
    """Build the fallback ``_parsed`` expression for duplicate keys, which are valid in JSON but not in a variant.

    The object's values can only be extracted as strings. Escaped quotes are replaced first, so that a string value
    is not mistaken for an object.
    """
    sanitised = rf"""regexp_replace({json_col}, r'(\\\\)|\\"|\\[u]0022', '$1_')"""
    values_expr = f"map_values(from_json({sanitised}, 'MAP<STRING, STRING>'))"
    score_expr = f"from_json(members.texts[INT(array_position(members.names, name)) - 1], 'MAP<STRING, STRING>', {_STRICT_JSON_OPTIONS})"
    parts_expr = f"from_json({_wrap_with_sentinel(json_col)}, 'ARRAY<MAP<STRING, STRING>>', {_STRICT_JSON_OPTIONS})"
    return f"""
        transform(array({parts_expr}), parts -> IF(
            get(parts, 1)['mark'] = STRING(xxhash64({json_col})),
            to_variant_object(transform(
                array(struct(map_keys(parts[0]) AS names, {values_expr} AS texts)),
                members -> map_from_entries(transform(
                    array_distinct(members.names), name -> struct(name, named_struct('score', {score_expr}['score']))
                ))
            )),
            NULL
        ))[0]"""


def _wrap_with_sentinel(json_col: str) -> str:
    """Build ``[<document>, <sentinel>]`` to detect trailing text, since Spark's parsers stop after the first value.

    The sentinel contains the document's own hash, so the document cannot forge it.
    """
    return f"""concat('[', {json_col}, ',{{"mark":', xxhash64({json_col}), '}}]')"""
