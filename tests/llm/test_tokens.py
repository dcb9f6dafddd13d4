import json
import os
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from halfstar.llm import queries
from halfstar.llm.corpus import read_table
from halfstar.llm.tokens import (
    TokenEncoder,
    BpeMerger,
    PreTokenizer,
    count_tokens,
    read_tokenizer_json,
)
from tests.llm.support import documents, make_edge_case_rows, with_clashing_columns
from tests.support import data_dir

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
TEXT_FRAGMENTS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'s",
    "'LL",
    "the",
    "aaa",
    *" \nΣ\u0301.!",
]


@cache
def tools(name):
    tokenizer_json = read_tokenizer_json(
        os.path.join(os.environ["TOKENIZER_DIR"], name)
    )
    merger = BpeMerger(json.loads(tokenizer_json)["model"])
    return (
        Tokenizer.from_str(tokenizer_json),
        TokenEncoder(tokenizer_json),
        PreTokenizer(tokenizer_json),
        merger,
    )


def get_reference_token_ids(texts, name=TOKENIZER_FILES[0]):
    tokenizer, texts = tools(name)[0], [text or "" for text in texts]
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def assert_matches_reference_tokenizer(texts, name):
    (_, encoder, pre_tokenizer, merger), expected = tools(
        name
    ), get_reference_token_ids(texts, name)
    assert (
        pa.concat_arrays(list(encoder.encode(pa.array(texts)))).to_pylist() == expected
    )
    words, index_chunks = pre_tokenizer.split(pa.array(texts))
    word_indices = pa.concat_arrays(list(index_chunks))
    counts = [
        1 if word in pre_tokenizer.special else merger.count(word)
        for word in words.to_pylist()
    ]
    assert [
        sum(counts[i] for i in indices) for indices in word_indices.to_pylist()
    ] == list(map(len, expected))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4)).map("".join),
        min_size=1,
    )
)
def test_arbitrary_text_matches_reference_tokenizer(name, texts):
    assert_matches_reference_tokenizer(texts, name)


def test_latin_characters_in_varied_contexts_match_reference_tokenizer():
    patterns = "{0}", "a{0}", "{0}a", "a{0}b", "A{0}{0}.", "1{0}1", "a.{0}s", "'{0}"
    assert_matches_reference_tokenizer(
        [p.format(chr(c)) for c in range(0x180) for p in patterns], TOKENIZER_FILES[0]
    )


def test_count_tokens_handles_edge_cases(spark):
    rows = count_tokens(
        with_clashing_columns(documents(spark, make_edge_case_rows()))
    ).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert [row.n_tokens for row in rows] == list(
        map(len, get_reference_token_ids(row.text for row in rows))
    )
    assert count_tokens(documents(spark, [])).collect() == []


def test_token_counts_on_sample_documents(spark):
    folder = data_dir("sf0.01")
    docs = read_table(spark, folder, "documents")
    rows = queries.token_counts(spark, folder).join(docs, "doc_id").collect()
    for row, ids in zip(rows, get_reference_token_ids(row.text for row in rows)):
        assert row[1:4] == (len(row.text.encode()), len(ids), len(ids) > 2048)


def test_rejects_unsupported_tokenizer_type(tmp_path):
    (tmp_path / "t.json").write_text(
        '{"model": {"type": "Unigram"}, "pre_tokenizer": null}'
    )
    with pytest.raises(ValueError, match="byte-level BPE"):
        read_tokenizer_json(str(tmp_path / "t.json"))
