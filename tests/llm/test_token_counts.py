"""Token counts against the tokenizer on whole texts."""

import os

import pytest
from tokenizers import Tokenizer

from totewise.llm.token_counts import count_tokens


@pytest.mark.parametrize("most_held", [1_000_000, 40, 0])
def test_counts_equal_encoding_whole_texts(spark, most_held):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    common = "the quick brown fox isn't the only one, is it? 'Tis 1234 "
    texts = ["", None, " \n\t ", common * 50, "ÉTÉ été ไทย 文字文字 🎉🎉 no break space ́x \x1c y \x85z", "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>",
             "x" * 5000, "it'S we'LL don 't a's", " ".join(f"word{i} w{i * 7}x," for i in range(3000)), "\x00 ﻿​-­."]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, common, "x"), (3, texts[3], "x"), (3, "other", "x")]
    made = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)
    tokenizer = Tokenizer.from_file(file)
    expected = [(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t, _ in rows]
    got = count_tokens(made, file, most_held=most_held)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected))
    assert count_tokens(made.limit(0), file).count() == 0
