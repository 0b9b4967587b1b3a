"""Test that token shards contain the full corpus in an order determined only by the shuffle key."""

import hashlib

import numpy as np
import pytest
import tiktoken

from tests.llm.corpora import (
    documents,
    sort_in_corpus_order,
    generate_text,
    with_edge_case_rows,
)
from txnrisk.llm import token_shards
from txnrisk.llm.files import resolve_tokenizer_file
from txnrisk.llm.jobs import BYTE_VOCABULARY
from txnrisk.llm.permutation import FeistelPermutation

ROWS = with_edge_case_rows(
    [
        *((i, generate_text(i, 7 * i)) for i in range(1, 30)),
        (30, "it's <|endoftext|>  \n 12"),
    ]
)


def tokenizer():
    ranks = token_shards.read_ranks(
        resolve_tokenizer_file(BYTE_VOCABULARY).read_bytes()
    )
    return tiktoken.Encoding(
        "test",
        pat_str=token_shards.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def write(docs_df, shard_dir, key="first", length=64, per_shard=50):
    return token_shards.write_token_shards(
        docs_df,
        str(shard_dir),
        resolve_tokenizer_file(BYTE_VOCABULARY),
        key,
        length,
        per_shard,
    )


def stored(shard_dir, layout):
    content = b"".join(file.read_bytes() for file in sorted(shard_dir.glob("*.bin")))
    return np.frombuffer(content, "<u2").reshape(
        layout.n_sequences, layout.sequence_length
    )


def stream(shard_dir, layout):
    return (
        stored(shard_dir, layout)[layout.order().slots(range(layout.n_sequences))]
        .ravel()
        .tolist()
    )


def test_unshuffled_shards_match_tokenized_corpus(spark, tmp_path, either_join):
    layout = write(documents(spark, ROWS), tmp_path)
    encode = tokenizer().encode_ordinary
    expected = [
        [*encode(text or ""), layout.end_id]
        for _, text in sort_in_corpus_order(spark, ROWS)
    ]
    tokens = stream(tmp_path, layout)
    doc_offsets = spark.read.parquet(f"{tmp_path}/documents").orderBy("start").collect()
    assert [
        tokens[row["start"] : row["start"] + row["n_tokens"]] for row in doc_offsets
    ] == expected
    assert layout.n_tokens == sum(map(len, expected)) and set(
        tokens[layout.n_tokens :]
    ) == {layout.end_id}
    digests = {
        file.name: hashlib.sha256(file.read_bytes()).hexdigest()
        for file in tmp_path.glob("*.bin")
    }
    assert (
        dict(
            spark.read.parquet(f"{tmp_path}/manifest")
            .select("file", "sha256")
            .collect()
        )
        == digests
    )
    assert len(digests) > 2


def test_sequence_order_depends_on_key_not_partitioning(spark, tmp_path):
    docs_df = documents(spark, ROWS)
    runs = {
        "a": (docs_df, "first"),
        "b": (docs_df.repartition(7, "text"), "first"),
        "c": (docs_df, "second"),
    }
    layouts = {
        name: write(df, tmp_path / name, key) for name, (df, key) in runs.items()
    }
    a, b, c = (
        stored(tmp_path / name, layout).tolist() for name, layout in layouts.items()
    )
    assert a == b != c and sorted(a) == sorted(c)
    with pytest.raises(FileExistsError):
        write(docs_df, tmp_path / "a")


def test_reading_resumes_at_any_slot(spark, tmp_path):
    layout = write(documents(spark, ROWS), tmp_path)
    expected = stored(tmp_path, layout)[57:].tolist()
    blocks = [
        block
        for _, block in token_shards.read_slots(tmp_path.as_uri(), layout, 57, 10**9)
    ]
    assert np.concatenate(blocks).tolist() == expected
    actual = (
        token_shards.read_sequences(spark, str(tmp_path), first_slot=57)
        .orderBy("slot")
        .collect()
    )
    assert [row["token_ids"] for row in actual] == expected
    assert list(layout.order().slots([row["sequence_no"] for row in actual])) == list(
        range(57, layout.n_sequences)
    )


def test_very_long_texts_are_fully_tokenized(spark, tmp_path):
    text = generate_text(1, 60_000).replace(" ka ", "  \n ka\n")
    repetitive_text = f"{' ' * 1_100_000}{'a' * 120_000}"
    layout = write(
        documents(spark, [(1, text), (2, repetitive_text)]),
        tmp_path,
        length=2048,
        per_shard=512,
    )
    tokens = stream(tmp_path, layout)[: layout.n_tokens - 1]
    boundary = tokens.index(layout.end_id)
    assert (
        tokens[:boundary] == tokenizer().encode_ordinary(text)
        and tokenizer().decode(tokens[boundary + 1 :]) == repetitive_text
    )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, "key")
    slots = permutation.slots(range(size))
    assert sorted(slots) == list(permutation.numbers(slots)) == list(range(size))


def test_permutation_has_low_correlation_and_supports_large_domains():
    slots = FeistelPermutation(10_000, "key").slots(range(10_000))
    assert (
        abs(np.corrcoef(slots, range(10_000))[0, 1]) < 0.05
        and abs(np.corrcoef(slots[1:], slots[:-1])[0, 1]) < 0.05
    )
    permutation = FeistelPermutation(10**15, "key")
    indices = [0, 1, 10**15 - 1]
    assert list(permutation.numbers(permutation.slots(indices))) == indices
