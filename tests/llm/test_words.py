from __future__ import annotations

from itertools import pairwise

from hypothesis import given
from hypothesis import strategies as st

from scorevigil.llm.corpus import bounded_sample, map_texts
from scorevigil.llm.words import Words
from tests.llm.corpora import count_values, words_of


@given(
    st.lists(
        st.text("aZ09 _-\n\x00\x1f\x7f\x85éÉ漢", max_size=40), min_size=1, max_size=6
    )
)
def test_tokenization_matches_regex_reference(texts):
    words = Words.of([text.encode() for text in texts])
    tokens = [token.decode() for token in words.values.to_pylist()]
    assert [tokens[start:end] for start, end in pairwise(words.bounds)] == list(
        map(words_of, texts)
    )
    phrases = words.phrases(words.bounds[:-1], words.bounds[1:]).to_pylist()
    assert phrases == [" ".join(words_of(text)).encode() for text in texts]
    assert len(set(zip(tokens, words.rough_hashes()))) == len(set(tokens))


def test_map_texts_batches_whole_texts_and_preserves_row_alignment(spark):
    df = spark.range(50, numPartitions=1).selectExpr(
        "id", "IF(id = 7, NULL, repeat('x', id)) AS text"
    )

    def measure_batch(texts):
        return {
            "size": [len(text) for text in texts],
            "others": [sum(map(len, texts[:-1]))] * len(texts),
        }

    actual = count_values(
        map_texts(df, measure_batch, "size int, others int", block_bytes=30),
        "id",
        "size",
        "others",
    )
    assert sorted((row_id, size) for row_id, size, _ in actual) == [
        (row_id, row_id * (row_id != 7)) for row_id in range(50)
    ]
    assert max(bytes_before_last for _, _, bytes_before_last in actual) < 30


def test_bounded_sample_has_exact_size_regardless_of_partitioning(spark):
    samples = [
        count_values(
            bounded_sample(spark.range(5000, numPartitions=num_partitions), "id", 100),
            "id",
        )
        for num_partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 100
    assert bounded_sample(spark.range(30), "id", 100).count() == 30
