import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor

from dictdock.llm.batches import flatten_to_numpy, slice_text_batches
from dictdock.llm.parcels import pack_by_bucket, unpack_ids
from dictdock.llm.running import with_running_totals, prefix_scan
from dictdock.llm.words import tokenize_alphanumeric, shingles, tokenize_whitespace
from tests.llm.support import split_words

TEXTS = st.lists(st.none() | st.text("aAbÉé\x00 \t\n\xa0😀", max_size=40), max_size=6)


def is_one_to_one(values, hashes):
    return len(values) == len(hashes) and len(set(values)) == len(set(hashes)) == len(
        set(zip(values, hashes))
    )


@given(TEXTS)
@settings(deadline=None)
def test_word_and_shingle_hashes_are_one_to_one(texts):
    words = tokenize_whitespace(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [split_words(text) for text in texts]
    assert np.diff(words.bounds).tolist() == [len(tokens) for tokens in expected]
    assert is_one_to_one(
        [word for tokens in expected for word in tokens], words.hashes.tolist()
    )
    trigrams = [
        tuple(tokens[i : i + 3])
        for tokens in expected
        if tokens
        for i in range(max(len(tokens) - 2, 1))
    ]
    assert is_one_to_one(trigrams, shingles(words, 3).hashes.tolist())


def test_tokenize_alphanumeric_ignores_case_and_punctuation():
    words = tokenize_alphanumeric(
        pa.array(["«Große» Straße — it’s No.5", "GROSSE!! STRASSE!! it s no\xa05"])
    )
    assert words.bounds.tolist() == [0, 6, 12]
    assert words.hashes[:6].tolist() == words.hashes[6:].tolist()


@given(
    st.lists(
        st.tuples(
            st.integers(0, 3), st.integers(-(2**63), 2**63 - 1), st.integers(0, 9)
        )
    )
)
@settings(deadline=None)
def test_pack_by_bucket_round_trips_records(records):
    bucket, ids, values = np.array(records, np.int64).reshape(-1, 3).T
    packed = pa.table(pack_by_bucket(bucket, ids, values=values))
    assert sorted(
        zip(unpack_ids(packed), flatten_to_numpy(packed["values"]))
    ) == sorted(record[1:] for record in records)


def test_slice_text_batches_preserves_rows():
    texts = ["a" * 7, None, "b" * 100, "", "c" * 3, "d" * 9]
    slices = list(slice_text_batches([pa.record_batch({"text": texts})], 10))
    assert len(slices) > 1
    assert [text for batch in slices for text in batch["text"].to_pylist()] == texts


def test_prefix_scan_matches_cumsum_for_any_length(spark):
    arrays = [list(range(1, n + 1)) for n in range(10)]
    rows = (
        spark.createDataFrame([(values,) for values in arrays], "v array<int>")
        .select(prefix_scan(col("v")))
        .collect()
    )
    assert [row[0] for row in rows] == [np.cumsum(values).tolist() for values in arrays]


def test_running_totals_carry_across_partitions_and_keep_null_keys(spark):
    df = spark.createDataFrame(
        [(None if i % 3 else "k", i) for i in range(40)], "key string, i long"
    )
    result = with_running_totals(
        df, ["key"], floor(col("i") / 7), ["i"], total=col("i")
    ).collect()
    assert {row.i: row.total for row in result} == {
        i: sum(j for j in range(i + 1) if bool(j % 3) == bool(i % 3)) for i in range(40)
    }
