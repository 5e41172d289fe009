import os
import random
import re
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from dictdock.llm.queries import paragraph_tokens
from dictdock.llm.token_counts import attribute_tokens, join_fields, split_sections
from tests.llm.support import documents, get_executed_plan

DOCUMENT_SPANS_SCHEMA = (
    "doc_id long, text string, spans array<struct<name:string,start:int,end:int>>"
)


@pytest.fixture(scope="module")
def offsets():
    """Return a function that computes token offsets using an independent library with the same vocabulary."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    return lambda text: tokenizer.encode(text, add_special_tokens=False).offsets


def allocate_tokens(token_offsets, sections, rule):
    counts = [0.0] * len(sections)
    n_crossing = 0
    n_outside = 0
    for start, end in token_offsets:
        overlaps = [
            (max(start, lo), min(end, hi) - max(start, lo), i)
            for i, (_, lo, hi) in enumerate(sections)
        ]
        overlaps = [overlap for overlap in overlaps if overlap[1] > 0]
        n_crossing = n_crossing + (len(overlaps) > 1)
        n_outside = n_outside + (not overlaps)
        if rule == "proportional":
            for _, overlap_length, i in overlaps:
                counts[i] += overlap_length / sum(overlap[1] for overlap in overlaps)
        elif overlaps:
            counts[
                min(
                    overlaps,
                    key=lambda overlap: (
                        -overlap[1] * (rule == "majority"),
                        overlap[0],
                        overlap[2],
                    ),
                )[2]
            ] += 1
    return counts, n_crossing, n_outside


@pytest.mark.parametrize("rule", ["first", "majority", "proportional"])
def test_counts_match_reference_allocation(spark, offsets, rule):
    rng, rows = random.Random(0), []
    parts = [
        "information",
        " the",
        " Straße",
        "😀",
        "\n\n",
        "  ",
        "<|endoftext|>",
        "日本語",
        "'s",
        " 2031",
    ]
    for doc_id in range(200):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        rows.append(
            (
                doc_id,
                text,
                [
                    ("s", rng.randint(-2, 40), rng.randint(0, 70))
                    for _ in range(rng.randint(0, 4))
                ],
            )
        )
    counts_df = attribute_tokens(
        documents(spark, rows, DOCUMENT_SPANS_SCHEMA), col("spans"), rule=rule
    )
    assert "Exchange" not in get_executed_plan(counts_df)
    for row in counts_df.collect():
        counts, n_crossing, n_outside = allocate_tokens(
            offsets(row.text), row.spans, rule
        )
        assert (row.n_tokens, row.n_crossing, row.n_outside) == (
            len(offsets(row.text)),
            n_crossing,
            n_outside,
        )
        assert row.section_tokens == pytest.approx(counts)


def test_token_spanning_two_fields_is_counted_once(spark):
    fields_df = spark.createDataFrame(
        [("in", None, "formation")], "head string, middle string, tail string"
    )
    text, sections = join_fields(
        {name: col(name) for name in fields_df.columns}, separator=""
    )
    row = (
        attribute_tokens(fields_df.withColumn("text", text), sections)
        .withColumn("names", sections["name"])
        .first()
    )
    assert (row.n_tokens, row.n_crossing, row.section_tokens, row.names) == (
        1,
        1,
        [0, 0, 1],
        fields_df.columns,
    )


def test_handles_edge_case_rows_and_sections(spark):
    spans = [None, ("a", None, 3), ("b", 0, None), ("c", 0, 99)]
    rows = [
        (None, "one two", None),
        (1, None, spans),
        (2, "", []),
        (3, "one two", spans),
        (3, "one two", spans),
    ]
    result = attribute_tokens(
        documents(spark, rows, DOCUMENT_SPANS_SCHEMA), col("spans")
    ).collect()
    assert [(row.n_tokens, row.n_outside, row.section_tokens) for row in result] == [
        (2, 2, []),
        (0, 0, [0] * 4),
        (0, 0, []),
        (2, 0, [0, 0, 0, 2]),
        (2, 0, [0, 0, 0, 2]),
    ]
    assert {row.sections for row in result} == {"extra"}
    assert attribute_tokens(documents(spark, []), split_sections()).count() == 0


def test_handles_long_texts_and_runs(spark):
    texts = ["one two\n" * 100_000, "a" * 1_200_000, " " * 1_200_000 + "x"]
    result = (
        attribute_tokens(documents(spark, enumerate(texts)), split_sections())
        .drop("text")
        .collect()
    )
    assert [row.n_tokens for row in result] == [300_000, 300_000, 1_200_000]
    assert [len(row.section_tokens) for row in result] == [100_000, 1, 1]


def test_report_allocates_tokens_crossing_sentence_boundaries(
    spark, corpus, offsets, tmp_path
):
    texts = ["It rains. Stay in!  A day?\nGood. \n\nEnd", None, "", "\n", "Yes. " * 300]
    texts += [doc["text"] for doc in corpus[:30]]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(paragraph_tokens(spark, str(tmp_path)).collect())
    assert (rows[0].n_sentences, rows[0].n_paragraphs, rows[0].n_crossing) == (6, 4, 2)

    def compute_expected_counts(text, boundary_pattern):
        boundaries = sorted(
            {
                0,
                len(text),
                *(
                    match.end()
                    for match in re.finditer(boundary_pattern, text, re.ASCII)
                ),
            }
        )
        counts, n_crossing, _ = allocate_tokens(
            offsets(text), [("", *span) for span in pairwise(boundaries)], "majority"
        )
        return ",".join(str(int(count)) for count in counts), n_crossing

    for row, text in zip(rows, texts, strict=True):
        assert (row.sentence_tokens, row.n_crossing) == compute_expected_counts(
            text or "", r"\n|[.!?] +(?=\S)"
        )
        assert row.paragraph_tokens == compute_expected_counts(text or "", r"\n")[0]


def test_report_accounts_for_every_token(spark, corpus_dir, corpus, offsets):
    rows = {row.doc_id: row for row in paragraph_tokens(spark, corpus_dir).collect()}
    for doc in corpus:
        row = rows[doc["doc_id"]]
        assert row.n_paragraphs == len(doc["text"].splitlines())
        assert (
            row.n_tokens
            == len(offsets(doc["text"]))
            == sum(map(int, row.paragraph_tokens.split(",")))
        )
