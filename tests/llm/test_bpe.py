import json
import os
from itertools import pairwise
from pathlib import Path
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from innledger.llm import bpe
from innledger.llm.transducer import MergeTransducer, TextDecoder
from innledger.llm.vocabulary import Vocabulary
from tests.llm.corpus import generate_text, table


def get_tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"], f"{name}.json"))


def edge_case_texts():
    rng = Random(0)
    fragments = [
        *"aAzİßΣς'’.,1²½中😀 \n\t\r\x0b\x1c\x85\xa0\u2003\u3000\u180e\u0301\0",
        "  ",
        "'S",
        "'ll",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(1500)]
    texts += [
        " ".join(
            f"a{chr(codepoint)}B {chr(codepoint)}"
            for codepoint in range(start, start + 64)
        )
        for start in range(0, 2048, 64)
    ]
    texts += [
        "".join(chr(rng.randrange(0xE000, 0x1FFFF)) for _ in range(20))
        for _ in range(200)
    ]
    long_words = [
        "a" * 9001,
        "".join(rng.choices("etaoin", k=9000)),
        "!?" * 3000,
        "😀" * 1500,
    ]
    return [
        *texts,
        *long_words,
        None,
        "",
        " ",
        "<|ENDOFTEXT|>",
        "twice",
        "twice",
        generate_text(1, 60_000),
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k", "byte_bpe_50k"])
def test_encode_and_decode_match_tokenizers_library(spark, name):
    path = get_tokenizer_path(name)
    texts = edge_case_texts()
    reference_tokenizer = Tokenizer.from_file(path)
    rows = bpe.decode(
        bpe.encode(table(spark, [(None, text) for text in texts]), path), path
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (
            row.ids
            == reference_tokenizer.encode(row.text or "", add_special_tokens=False).ids
        ), row.text
        assert row.decoded == reference_tokenizer.decode(
            row.ids, skip_special_tokens=False
        )


def test_handles_readable_decoding_invalid_ids_and_empty_input(spark):
    path = get_tokenizer_path("word_bpe_49k")
    ids = Tokenizer.from_file(path).encode("Grüße  😀").ids
    ids_df = spark.createDataFrame(
        [(ids,), (None,), ([None, -1, 10**6],)], "ids ARRAY<INT>"
    )
    assert [
        row.decoded for row in bpe.decode(ids_df, path, readable=True).collect()
    ] == ["grüße 😀 ", "", ""]
    assert bpe.encode(table(spark, []), path).collect() == []
    result = bpe.round_trip(
        table(spark, [(1, "Grüße  😀")]), path, readable=True
    ).first()
    assert (result.ids, result.decoded) == (ids, "grüße 😀 ")


@pytest.mark.parametrize("seed", range(30))
def test_streaming_matches_whole_word_merge_with_bounded_memory(seed):
    rng, merges = Random(seed), {}
    while len(merges) < 12:
        merges.setdefault(
            (rng.randrange(3 + len(merges)), rng.randrange(3 + len(merges))),
            3 + len(merges),
        )
    transducer = MergeTransducer([(*pair, merged) for pair, merged in merges.items()])
    streamed = []
    symbols = rng.choices(range(3), k=3000)
    for symbol in symbols:
        streamed += transducer.feed([symbol], ends_word=False)
        assert len(transducer.held) <= transducer.capacity
    expected = bytes(symbols)
    for pair, merged in merges.items():
        expected = expected.replace(bytes(pair), bytes([merged]))
    assert streamed and streamed + transducer.feed([], ends_word=True) == list(expected)

    word_offsets = np.array([0, 1, 3, 10, 40, 3000])
    tokens, token_offsets = transducer.encode_words(np.array(symbols), word_offsets)
    expected_per_word = [
        transducer.feed(symbols[start:end], ends_word=True)
        for start, end in pairwise(word_offsets)
    ]
    assert [
        tokens[start:end].tolist() for start, end in pairwise(token_offsets)
    ] == expected_per_word


def test_lookahead_equals_length_of_increasing_rank_chain():
    chain = [(symbol, symbol + 1, 100 + symbol) for symbol in range(9)]
    assert MergeTransducer(chain[::-1]).lookahead == 9
    assert MergeTransducer(chain).lookahead == 1


def test_decoder_buffers_incomplete_utf8_sequences():
    data = "a€😀".encode() + b"\xff\xe2\x82"
    decoder = TextDecoder()
    chunks = [decoder.feed(bytes([byte])) for byte in data] + [
        decoder.feed(b"", ends_text=True)
    ]
    assert chunks == ["a", "", "", "€", "", "", "", "😀", "�", "", "", "�"]


def test_rejects_unsupported_tokenizer_config():
    spec = json.loads(
        Path(get_tokenizer_path("byte_bpe_50k")).read_text(encoding="utf-8")
    )
    with pytest.raises(ValueError, match="supported"):
        Vocabulary(json.dumps(spec | {"normalizer": {"type": "NFKD"}}))
