"""Piecewise encoding against encoding whole texts, with white space of all kinds. The texts are made up."""

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from totewise.llm import token_store
from totewise.llm.hashing import in_parts
from totewise.llm.token_store import PieceIds, encode_texts

WIDE = [chr(x) for x in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]


@pytest.mark.parametrize("tokens,pieces", [(1_000_000, 500_000), (50, 3)])
def test_pieces_encode_like_whole_texts(monkeypatch, tokens, pieces):
    monkeypatch.setattr(token_store, "TOKENS_PER_BATCH", tokens)
    monkeypatch.setattr(token_store, "PIECES_HELD", pieces)
    rng = np.random.default_rng(4)
    parts = [*WIDE, *" \t\n\v\f\r", "  ", "\n\n", " a", "word", "\xe9t\xe9", "it's", "12", "#!", "\x1c", "\u6587", "a\u0300", "<|endoftext|>", "\u200b"]
    texts = ["", None, " ", "x" * 9000, *("".join(rng.choice(parts, n)) for n in rng.integers(1, 60, 3000)), "", "last", None]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    known, got = PieceIds(tokenizer), []
    for _ in range(2):
        for rows, part in in_parts(pa.RecordBatch.from_pydict({"text": texts})):
            for count, lengths, ids in encode_texts(known, part, 7):
                assert count == len(lengths) and lengths.sum() == len(ids)
                got += [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])]
    expected = [tokenizer.encode(t or "", add_special_tokens=False).ids + [7] for t in texts]
    assert got == expected * 2


class Counting:
    """A tokenizer that counts the texts it is given."""

    def __init__(self, tokenizer):
        self.tokenizer, self.texts = tokenizer, 0

    def encode_batch_fast(self, texts, **options):
        self.texts += len(texts)
        return self.tokenizer.encode_batch_fast(texts, **options)

    def __getattr__(self, name):
        return getattr(self.tokenizer, name)


def test_different_words_are_encoded_many_at_once():
    tokenizer = Counting(Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    text = "".join(f" w{x}\xe9 {x}<|endoftext|>\n{x}," for x in range(2000))
    (_, part), = in_parts(pa.RecordBatch.from_pydict({"text": [text]}))
    (_, _, ids), = encode_texts(PieceIds(tokenizer), part, 7)
    assert tokenizer.texts < 60
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [7]
