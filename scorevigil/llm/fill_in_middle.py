"""Fill-in-the-middle (FIM) examples (Bavarian et al., 2022): move a text's middle to the end, marked by sentinels."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from scorevigil.functions.sql import literal
from scorevigil.llm.chunks import ChunkCache, ChunkIndex, chunk_texts
from scorevigil.llm.corpus import TEXT_BYTES, iter_text_blocks

_EXAMPLE_SCHEMA = pa.schema(
    {
        "n_tokens": pa.int64(),
        "form": pa.string(),
        "prefix_chars": pa.int64(),
        "middle_chars": pa.int64(),
        "output": pa.binary(),
    }
)


@dataclass(frozen=True)
class FimConfig:
    """Sampling and formatting settings for the FIM transformation.

    Attributes:
        percent: the percentage of documents to transform.
        suffix_first_percent: the percentage of transformed documents in ``spm`` format. The rest use ``psm``.
        sentinels: the markers inserted before the prefix, the suffix and the middle.
    """

    seed: int = 42
    percent: int = 50
    suffix_first_percent: int = 80
    sentinels: tuple[str, str, str] = ("<P>", "<S>", "<M>")

    def __post_init__(self):
        tail_chars = "".join(sentinel[1:] for sentinel in self.sentinels)
        has_nested = (
            sum(
                first in second for first in self.sentinels for second in self.sentinels
            )
            > 3
        )
        if has_nested or any(sentinel[0] in tail_chars for sentinel in self.sentinels):
            raise ValueError(
                "to be found again, sentinels must not hold each other or repeat their first characters"
            )


def fill_in_middle(docs: DataFrame, infilling: FimConfig = FimConfig()) -> DataFrame:
    """Apply the FIM transformation to a sample of the texts, splitting each at two token boundaries.

    Split points and format are derived from the SHA-256 of ``<seed>:<doc_id>``, so duplicate rows and task retries
    produce the same example. A null id is hashed as an empty string. A text stays ``plain`` if it is not sampled,
    contains a sentinel, or is empty or null; a null text produces an empty output. Any of the three parts may be empty.

    Returns every row with ``text`` replaced by ``n_tokens``, ``form``, ``prefix_chars`` and ``middle_chars`` (in code
    points; null if plain) and ``output``. Existing columns with these names are overwritten; all others are preserved.

    No shuffle is required. Each task keeps a bounded cache of chunks, so the tokens of a repeated passage are counted
    only once.
    """
    digest_expr = (
        f"sha2(concat('{int(infilling.seed)}:', coalesce(STRING(doc_id), '')), 256)"
    )
    inputs = docs.selectExpr(
        "struct(*) AS original",
        f"unhex({digest_expr}) AS draws",
        f"{TEXT_BYTES} AS text",
    )
    inputs = inputs.withColumn("original", col("original").dropFields("text"))
    schema = StructType(
        [inputs.schema["original"], *from_arrow_schema(_EXAMPLE_SCHEMA)]
    )
    examples = inputs.mapInArrow(
        partial(_generate_examples, infilling), schema
    ).withColumn("output", expr("STRING(output)"))
    output_struct = col("original")
    for name in _EXAMPLE_SCHEMA.names:
        output_struct = output_struct.withField(name, col(name))
    return examples.select(output_struct.alias("changed")).select("changed.*")


def restore_text(output: str, form: str, infilling: FimConfig = FimConfig()) -> str:
    """Return a SQL expression that reconstructs the exact original text from a FIM ``output`` and its ``form``."""
    prefix, suffix, middle = map(literal, infilling.sentinels)

    def extract_between(start_marker: str, end_marker: str) -> str:
        return f"substring_index(substring_index({output}, {start_marker}, -1), {end_marker}, 1)"

    middle_expr = f"substring_index({output}, {middle}, -1)"
    return f"""
        CASE {form} WHEN 'psm' THEN concat({extract_between(prefix, suffix)}, {middle_expr}, {extract_between(suffix, middle)})
                    WHEN 'spm' THEN concat({extract_between(prefix, middle)}, {middle_expr}, {extract_between(suffix, prefix)})
                    ELSE {output}
        END"""


def _generate_examples(
    infilling: FimConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    cache = ChunkCache()
    for block in (block for batch in batches for block in iter_text_blocks(batch)):
        texts = block["text"].to_pylist()
        chunk_indexes = (
            ChunkIndex(list(map(cache.summary, chunks)))
            for chunks in chunk_texts(texts)
        )
        examples = map(
            partial(_build_example, infilling),
            texts,
            chunk_indexes,
            block["draws"].to_pylist(),
        )
        columns = map(pa.array, zip(*examples), _EXAMPLE_SCHEMA.types)
        yield pa.record_batch(
            [block["original"], *columns], ["original", *_EXAMPLE_SCHEMA.names]
        )


def _build_example(
    infilling: FimConfig, text: bytes, outline: ChunkIndex, draws: bytes
) -> tuple:
    split_a, split_b, fim_draw, spm_draw = (
        int.from_bytes(draws[i : i + 4], "big") for i in range(0, 16, 4)
    )
    sentinels = [sentinel.encode() for sentinel in infilling.sentinels]
    if (
        not text
        or fim_draw % 100 >= infilling.percent
        or any(sentinel in text for sentinel in sentinels)
    ):
        return outline.tokens, "plain", None, None, text
    (start, start_char), (end, end_char) = sorted(
        outline.cut_after(draw % (outline.tokens + 1)) for draw in (split_a, split_b)
    )
    prefix, suffix, middle = map(
        bytes.__add__, sentinels, (text[:start], text[end:], text[start:end])
    )
    if spm_draw % 100 < infilling.suffix_first_percent:
        return (
            outline.tokens,
            "spm",
            start_char,
            end_char - start_char,
            suffix + prefix + middle,
        )
    return (
        outline.tokens,
        "psm",
        start_char,
        end_char - start_char,
        prefix + suffix + middle,
    )
