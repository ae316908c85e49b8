"""Token ids against the tokenizers library and the same vocabulary's own file."""

from __future__ import annotations

import os

import tokenizers

from daybook.llm.queries import rank_file
from daybook.llm.tokens import encoder, vocabulary


def test_a_spelt_out_end_mark_is_one_id():
    own = encoder(vocabulary(rank_file()))
    other = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in ("<|endoftext|>", "one  <|endoftext|> two<|endoftext|><|endoftext|>\n", "<|endoftext|", "a <| b |>"):
        ids = other.encode(text, add_special_tokens=False).ids
        assert own.encode(text, allowed_special="all") == ids
    assert own.encode("<|endoftext|>", allowed_special="all") == [50256]
