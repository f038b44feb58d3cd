"""Source mixes on made-up rows, with texts that hold no words."""

import re

import pytest

from totewise.llm import mixing

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_texts_without_words_have_size_zero_and_do_not_stop_the_mix(spark):
    texts = [None, "", " \n ", "# $ *", *(f"word {i} and more" for i in range(60))]
    made = spark.createDataFrame([(i, t, "ab"[i % 2] if i % 7 else None) for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string")
    rows, plan = mixing.mix_sources(made)
    got = {r._id: r for r in rows.join(plan, mixing.SOURCE).withColumn("times", mixing.times_taken()).collect()}
    sizes = {i: len(WORD.findall(t or "")) for i, t in enumerate(texts)}
    assert {i: r._size for i, r in got.items()} == sizes
    assert all(0 <= r.times <= 2 for r in got.values())
    assert sum(t.target for t in plan.collect()) == pytest.approx(1.5 * sum(sizes.values()))
    assert mixing.repeat_to_mix(made).count() == sum(r.times for r in got.values())


def test_a_table_of_empty_texts_takes_no_words(spark):
    made = spark.createDataFrame([(1, "", "a"), (2, None, None)], "doc_id long, text string, source string")
    rows, plan = mixing.mix_sources(made)
    assert [r._size for r in rows.join(plan, mixing.SOURCE).collect()] == [0, 0]
