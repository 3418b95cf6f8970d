"""Token ids and counts against the tiktoken library and a plain greedy search."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken

from matchmart.llm import byte_bpe, word_pieces

ODD_TEXTS = [None, "", " ", "a", "The cat's hat, 1999!", "naïve 漢字 😀 text\n\n  end ",
             "x" * 3000, "ab " * 5000, "tab\tand  two spaces   three", " no-break wide"]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def expected(ranks):
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={})


def test_ids_offsets_and_round_trip(spark, ranks, expected):
    rows = [(i, t, "kept") for i, t in enumerate(ODD_TEXTS + ODD_TEXTS[3:5])]
    df = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    model = spark.sparkContext.broadcast(byte_bpe.model_json(ranks))
    encoded = byte_bpe.encode(df, model, offsets=True)
    found = {r["doc_id"]: r for r in byte_bpe.decode(encoded, model).collect()}
    for i, text, _ in rows:
        text = text or ""
        assert found[i]["token_ids"] == expected.encode_ordinary(text)
        assert bytes(found[i]["decoded"]) == text.encode()
        if text:
            assert found[i]["token_ids_start"][0] == 0
            assert found[i]["token_ids_end"][-1] == len(text)
    spans = found[4]
    texts = [expected.decode([t]) for t in spans["token_ids"]]
    assert texts == [ODD_TEXTS[4][a:b] for a, b in zip(spans["token_ids_start"], spans["token_ids_end"])]


def test_random_texts_encode_alike(ranks, expected):
    codec = byte_bpe.Codec(byte_bpe.model_json(ranks))
    draw = random.Random(5)
    parts = ["a", "aa", "The", "ing", " ", "  ", "\n", "'s", "é", "漢", "1", "23", "!", "...", "\t"]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 30)))
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == expected.encode_ordinary(text)


def test_split_characters_go_to_the_token_that_ends_them(ranks, expected):
    codec = byte_bpe.Codec(byte_bpe.model_json(ranks))
    ids = expected.encode_ordinary("漢字😀")
    assert "".join(codec.token_texts(ids)) == "漢字😀"
    assert codec.decode(ids[:1]) == expected.decode_single_token_bytes(ids[0])


def test_empty_table(spark, ranks):
    df = spark.createDataFrame([], "doc_id long, text string")
    model = spark.sparkContext.broadcast(byte_bpe.model_json(ranks))
    assert byte_bpe.decode(byte_bpe.encode(df, model), model).count() == 0
    assert word_pieces.count_tokens(df, [b"a"]).count() == 0


def greedy(data: bytes, pieces: set[bytes]) -> int:
    count = 0
    while data:
        size = next((n for n in range(len(data), 0, -1) if data[:n] in pieces), 1)
        data, count = data[size:], count + 1
    return count


@pytest.mark.parametrize("seed", range(20))
def test_counts_equal_greedy_search(seed):
    draw = random.Random(seed)
    pieces = {bytes(draw.choices(b"abc", k=draw.randint(1, 5))) for _ in range(draw.randint(1, 15))}
    counter = word_pieces.PieceCounter(sorted(pieces))
    for _ in range(300):
        data = bytes(draw.choices(b"abcd", k=draw.randint(0, 12)))
        assert counter.count(data) == greedy(data, pieces), (data, pieces)


def test_counts_of_whole_texts(spark, ranks):
    import regex
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["n_tokens"] for r in word_pieces.count_tokens(df, ranks).collect()}
    for i, text in rows[:6] + rows[8:]:
        pieces = regex.findall(byte_bpe.SPLIT_PATTERN, text or "")
        assert found[i] == sum(greedy(p.encode(), ranks.keys()) for p in pieces)
