import json
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, reference_token_ids, prose
from tillhouse.llm import recipe, tokenizing
from tillhouse.llm.tokenizing import Vocabulary

FILES = [recipe.STORAGE_TOKENIZER, recipe.PACKING_TOKENIZER]
WHITESPACE_CHARS = [
    character for character in map(chr, range(0x3001)) if character.isspace()
] + ["᠎", "​"]
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*"   \n\n.,'sStd1é́Σ😀_", "'ll", "<|endoftext|>"]
) | st.sampled_from(WHITESPACE_CHARS)


def assert_matches_reference_encoding(vocabulary, tokenizer_file, texts):
    ids, offsets = vocabulary.encode(pa.array(texts, pa.string())).ended_with(7)
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [[*reference_token_ids(tokenizer_file, text), 7] for text in texts]


@pytest.mark.parametrize("file", FILES)
def test_segmented_encoding_matches_reference_tokenizer(spark, file):
    vocabulary = Vocabulary.load(spark, file)
    assert_matches_reference_encoding(vocabulary, file, EDGE_CASE_TEXTS)

    @settings(max_examples=150, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(EDGE_CASE_FRAGMENTS, max_size=25).map("".join)
            | st.text(max_size=20),
            max_size=6,
        )
    )
    def check_encoding(texts):
        assert_matches_reference_encoding(vocabulary, file, texts)

    check_encoding()


def test_segment_cache_eviction_preserves_token_ids(spark, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 2000)
    vocabulary = Vocabulary.load(spark, FILES[0])
    rng = random.Random(0)
    for _ in range(5):
        assert_matches_reference_encoding(vocabulary, FILES[0], [prose(rng, 900)])


def test_rejects_tokenizer_sensitive_to_segment_boundaries(spark, tmp_path):
    tokenizer_config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], FILES[0]).read_text(encoding="utf-8")
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="cannot be cut"):
        Vocabulary.load(spark, "prefixed.json", str(tmp_path))
