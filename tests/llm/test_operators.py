"""Each corpus operator against a plain Python version, on rows made up for the tests.

The rows include null and empty texts, a null id, an exact and a near copy, a long text, and columns whose names clash with
those that the operators add.
"""

import collections
import hashlib
import math
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from totewise.llm import (
    link_trust, mixing, near_duplicates, personal_data, phrase_index, quality_votes, resampling, suffix_tree,
    token_store, warc_archive)
from totewise.llm.storage import shared_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, n_words long, kept string, word string, host string"


def prose(seed, words):
    rng = np.random.default_rng(seed)
    return " ".join(f"{'' if i % 9 else 'So '}w{n}{'.' if i % 9 == 8 else ''}" for i, n in enumerate(
        rng.zipf(1.3, words) % 5000))


PASSAGE = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
LONG = prose(1, 300)
TEXTS = {
    1: LONG, 2: LONG, 3: LONG.replace("w1 ", "w1x ", 2), 4: None, 5: "", 6: " \n ", 7: "word",
    8: f"{prose(2, 60)} {PASSAGE.upper()} {prose(3, 60)}", 9: prose(4, 20_000), 10: "É é ÉTÉ été",
    11: "Call +1 (509) 555-6973 or write to ann.lee@mail.example.com, card 4539578763621486, host 10.0.0.255",
    12: "### $$$ *** " * 40, 13: "same line here\nsame line here\nother\nsame line here"}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}" if i != 7 else None, 0, "x", "y", "z") for i, t in TEXTS.items()]
    return spark.createDataFrame([*rows, (None, "text without an id", "s1", 0, "x", "y", "z")], SCHEMA)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_phrases_are_found_exactly_and_only_there(spark, docs, empty):
    items = spark.createDataFrame([(1, PASSAGE), (2, "never seen words"), (3, "Word"), (4, None), (5, "")],
                                  "item_id long, text string")
    got = by_id(phrase_index.find_contamination(docs, items), "_id")
    assert len(got) == len(TEXTS) + 1
    words = len(re.findall("[a-z0-9]+", lower(TEXTS[8])))
    assert (got[8].n_words, got[8].n_hit, got[8]["items"], got[8].contaminated) == (words, 14, ["1"], True)
    assert (got[7].n_hit, got[7]["items"]) == (1, ["3"])
    assert all(not r.n_hit and not r.contaminated for i, r in got.items() if i not in (7, 8))
    assert phrase_index.find_contamination(empty, items).count() == 0


def test_archives_return_every_page(spark, docs):
    pages = docs.select(F.col("doc_id").alias("page_id"), F.lit("http://a.b/c").alias("url"),
                        F.col("text").alias("html"), "kept")
    path = shared_path(spark, "archives")
    warc_archive.write_archives(pages, path)
    got = by_id(warc_archive.read_archives(spark, path), "page_id")
    for i, text in TEXTS.items():
        data = (text or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {2: 1}


def test_strict_personal_data_is_always_found(docs):
    got = by_id(personal_data.find_personal_data(docs).withColumn("at", personal_data.as_text("base")))
    text = TEXTS[11]
    expected = [(k, text.index(m), text.index(m) + len(m)) for k, m in (
        ("phone", "+1 (509) 555-6973"), ("email", "ann.lee@mail.example.com"), ("card", "4539578763621486"),
        ("ip", "10.0.0.255"))]
    assert got[11].at == ",".join(f"{k}:{a}:{b}" for k, a, b in expected)
    assert not any(r.spans for i, r in got.items() if i != 11)


def test_resampling_prefers_the_target(spark, empty):
    rows = [(i, prose(i, 80) if i % 4 else "buy now cheap pills " * 20) for i in range(400)]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    labels = made.filter("doc_id < 200").select("doc_id", (F.col("doc_id") % 4 > 0).cast("int").alias("good"))
    drawn = {r.doc_id for r in resampling.resample(made, labels, F.col("good"), 1).collect()}
    held_out = set(range(200, 400))
    assert len(drawn & held_out & {i for i in held_out if i % 4}) >= 145
    assert not {i for i in drawn if i % 4 == 0}
    assert resampling.resample(empty, labels, F.col("good"), 1).count() == 0


def test_text_counts_and_votes(docs, empty):
    got = by_id(quality_votes.judge_quality(docs))
    for i, text in TEXTS.items():
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = list(zip(words, words[1:], words[2:]))
        seen = collections.Counter(windows)
        repeated = {at + k for at, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_dup_lines, got[i].n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated)), i
    assert got[1].kept and not got[12].kept and not got[5].kept
    assert quality_votes.judge_quality(empty).count() == 0


def test_near_copies_form_groups(docs, empty):
    got = by_id(near_duplicates.find_near_duplicates(docs, shingle_words=2))
    assert {i: r.component_id for i, r in got.items() if r.component_id != i} == {2: 1, 3: 1}
    assert got[4].n_shingles == 0 and got[7].n_shingles == 1
    assert near_duplicates.find_near_duplicates(empty).count() == 0


def test_links_merge_chains_and_stars(spark):
    chain, star = list(range(0, 60, 2)), list(range(1, 60, 2))
    links = list(zip(chain, chain[1:])) + [(star[7], leaf) for leaf in star] + [(4, 2)]
    alone = spark.range(70).selectExpr("id AS member", "id AS component")
    got = collections.defaultdict(set)
    for row in near_duplicates.merged(alone, spark.createDataFrame(links, "a long, b long")).collect():
        got[row.component].add(row.member)
    assert sorted(map(sorted, got.values())) == sorted([chain, star, *([i] for i in range(60, 70))])


def test_mix_reaches_targets_and_is_repeatable(spark, empty):
    made = spark.createDataFrame([(i, prose(i, 20), "abc"[i % 3]) for i in range(600)],
                                 "doc_id long, text string, source string")

    def taken():
        rows, plan = mixing.mix_sources(made)
        return sorted(rows.join(plan, mixing.SOURCE).select(
            "_source", "_id", "target", "_size", mixing.times_taken().alias("times")).collect())

    first = taken()
    total, targets = collections.Counter(), {}
    for source, _, target, size, times in first:
        total[source] += times * size
        targets[source] = target
        assert times <= 2
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r[3] for r in first))
    assert all(abs(total[s] - t) <= 40 for s, t in targets.items())
    assert first == taken()
    assert mixing.repeat_to_mix(empty).count() == 0


def test_urls_follow_the_longest_rule_and_their_host(spark):
    rules = [("bad.org", "/", "block"), ("good.bad.org", "/en/", "allow")]
    pages = spark.createDataFrame(
        [(1, "http://x.bad.org/a?b", None), (2, "HTTP://Good.Bad.org/en/1#x", ""), (3, None, "x"), (4, "no scheme", None),
         (5, "http://ally.net/x", '<a href="http://x.bad.org/">'), (6, "http://notbad.org/", None)],
        "page_id long, url string, html string")
    got = {i: (r.host, r.path, r.rule, r.verdict) for i, r in by_id(link_trust.judge_urls(pages, rules), "page_id").items()}
    assert got[1] == ("x.bad.org", "/a", "bad.org/", "block")
    assert got[2] == ("good.bad.org", "/en/1", "good.bad.org/en/", "allow")
    assert got[3] == got[4] == ("", "", None, "allow")
    assert got[6] == ("notbad.org", "/", None, "allow")


def test_stored_tokens_equal_encoding_whole_texts(spark, docs):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path, start = shared_path(spark, "tokens"), 0
    known = docs.filter("doc_id IS NOT NULL")
    token_store.write_tokens(known, path, file)
    got, tokenizer = by_id(token_store.token_summary(spark, path)), Tokenizer.from_file(file)
    for i in sorted(TEXTS):
        ids = np.array(tokenizer.encode(TEXTS[i] or "", add_special_tokens=False).ids + [0], "<u4")
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_suffix_tree_learns_word_order(spark, docs):
    got = by_id(suffix_tree.score_documents(docs))
    tokens = {i: WORD.findall(lower(t)) + [None] for i, t in TEXTS.items()}
    tokens[None] = [*"text without an id".split(), None]
    held = {i: zlib.crc32(str("" if i is None else i).encode()) % 5 == 1 for i in tokens}
    counts = collections.Counter(w for i, t in tokens.items() if not held[i] for w in t)
    floor = counts.total() + 0.5 * (len(counts) + 1)
    for i, own in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / floor) for w in own)
        assert (got[i].n_tokens, got[i].held_out, got[i].base_score) == (len(own), held[i], pytest.approx(base))
    ordered = spark.createDataFrame([(i, "a b c d e f g h " * 30) for i in range(50)], "doc_id long, text string")
    assert all(r.score > r.base_score / 2 for r in suffix_tree.score_documents(ordered).collect())


def test_suffix_tree_keeps_contexts_that_are_a_small_share_of_a_large_text(spark, monkeypatch):
    texts = [(i, "filler " * 600_000 + "ping pong pang " * 8) for i in range(8)]
    docs = spark.createDataFrame([*texts, (100, "ping pong pang")], "doc_id long, text string")
    held = by_id(suffix_tree.score_documents(docs))
    assert held[100].score > held[100].base_score + 8
    monkeypatch.setattr(suffix_tree, "MOST_HELD", 0)
    joined = by_id(suffix_tree.score_documents(docs))
    assert all(joined[i].score == pytest.approx(r.score) for i, r in held.items())


def test_only_frequent_followers_are_shuffled(spark, monkeypatch):
    """Made-up words: each occurs once a row, the frequent ones in eight rows over several tasks."""
    monkeypatch.setattr(suffix_tree, "KEYS_AT_ONCE", 3000)
    often, rare = [f"often{i}" for i in range(500)], [f"rare{i}" for i in range(4000)]
    texts = [(" ".join([*often, *(rare if i < 7 else [])]),) for i in range(8)]
    docs = spark.createDataFrame(texts, "text string").repartition(4)
    bits = suffix_tree.marks_of_frequent(docs, lambda t: suffix_tree.tokens_of(t)[0], 1 << 20)
    hashes = spark.createDataFrame([(" ".join(often),), (" ".join(rare),)], "text string")
    words = [suffix_tree.count_words(hashes.filter(F.col("text").startswith(w))).toArrow()["word"].to_numpy().view(np.uint64)
             for w in ("often", "rare")]
    end = np.array([suffix_tree.END])
    assert suffix_tree.marked(bits, words[0]).all() and suffix_tree.marked(bits, end).all()
    assert suffix_tree.marked(bits, np.setdiff1d(words[1], end)).mean() < 0.05


def test_sketches_never_rule_out_a_link():
    rng = np.random.default_rng(0)
    for size in (1, 5, 50, 400, 3000, 20_000):
        for _ in range(60):
            words = rng.integers(1, 1 << 63, size + size // 9, np.uint64)
            one, other = words[:size], words[size // 9:]
            bits = np.bitwise_count(near_duplicates.sketch(one) ^ near_duplicates.sketch(other)).sum()
            assert bits <= near_duplicates.most_bits_apart(np.array([2 * size]), 80)[0]


@pytest.mark.parametrize("block_members", [8192, 20])
def test_near_duplicates_of_one_template_equal_brute_force(spark, monkeypatch, block_members):
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", block_members)
    rng = np.random.default_rng(2)
    template = [f"t{i}" for i in range(120)]
    texts = {}
    for i in range(150):
        own = list(template)
        for at in rng.choice(120, rng.integers(0, 16), replace=False):
            own[at] = f"x{rng.integers(0, 3000)}"
        texts[i] = " ".join(own)
    sets = {i: set(zip(t.split(), t.split()[1:])) for i, t in texts.items()}
    smallest = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and smallest[i] != smallest[j]:
                low, high = sorted((smallest[i], smallest[j]))
                smallest = {k: low if v == high else v for k, v in smallest.items()}
    made = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = by_id(near_duplicates.find_near_duplicates(made, shingle_words=2))
    assert len(set(smallest.values())) > 5
    assert {i: r.component_id for i, r in got.items()} == smallest


def test_hosts_that_link_only_to_a_blocked_host_are_blocked_however_many_they_are(spark):
    farm = [(i, f"http://farm{i}.com/", '<a href="http://bad.org/">') for i in range(100)]
    many = "".join(f'<a href="http://site{i}.com/">' for i in range(9)) + '<a href="http://bad.org/">'
    pages = spark.createDataFrame([*farm, (100, "http://bad.org/", '<a href="http://site1.com/">'), (101, "http://guide.com/", many)],
                                  "page_id long, url string, html string")
    got = by_id(link_trust.judge_urls(pages, [("bad.org", "/", "block")]), "page_id")
    assert {got[i].verdict for i in range(101)} == {"block"}
    assert got[101].verdict == "allow"


def test_distrust_reaches_the_end_of_a_long_chain_and_trust_has_the_same_scale(spark):
    chain = [(i, f"http://h{i}.com/", f'<a href="http://h{i + 1}.com/">') for i in range(14)]
    pages = spark.createDataFrame(
        [*chain, (14, "http://h14.com/", ""), (20, "http://good.org/", '<a href="http://fan.com/">'), (21, "http://fan.com/", "")],
        "page_id long, url string, html string")
    got = by_id(link_trust.judge_urls(pages, [("h14.com", "/", "block"), ("good.org", "/", "allow")]), "page_id")
    for i in range(14):
        assert got[i].distrust == pytest.approx(0.85 ** (14 - i), abs=0.01)
    assert got[20].trust == pytest.approx(1) and 0.3 < got[21].trust < 1 and got[0].trust == 0


def test_dictionary_learns_from_all_parts_of_records(spark):
    rng = np.random.default_rng(6)
    noise = lambda: rng.bytes(20_000).hex()
    pages = spark.createDataFrame([(i, "http://a.b/c", noise() + "the same closing words of every page " * 40) for i in range(40)],
                                  "page_id long, url string, payload string").withColumn("payload", F.col("payload").cast("binary"))
    pages = warc_archive.sampled(pages.union(pages)).withColumn("digest", F.sha2("payload", 256))
    assert pages.count() == 40
    learned = warc_archive.train_dictionary(warc_archive.with_roles(pages, warc_archive.first_pages(pages)))
    assert b"closing words" in learned and b"WARC-Payload-Digest" in learned


def test_rules_also_judge_linked_hosts_without_pages(spark):
    pages = spark.createDataFrame(
        [(1, "http://one.com/", '<a href="http://bad.org/x">'), (2, "http://two.com/", '<a href="http://mixed.com/ads/1">'),
         (3, "http://three.com/", '<a href="http://mixed.com/a"><a href="http://mixed.com/b">')],
        "page_id long, url string, html string")
    rules = [("bad.org", "/", "block"), ("mixed.com", "/ads/", "block")]
    got = by_id(link_trust.judge_urls(pages, rules), "page_id")
    assert {i: r.verdict for i, r in got.items()} == {1: "block", 2: "allow", 3: "allow"}
    assert got[1].distrust == pytest.approx(0.85) and got[2].distrust == pytest.approx(0.85 / 3)


def test_cards_and_addresses_are_found_inside_longer_runs(spark):
    # The numbers are made up for the test.
    card, other = "4539578763621486", "4845168114407329"
    dotted = "4539.5787.6362.1486"
    texts = {1: f"{card} {other} é", 2: f"é {dotted}", 3: "v 300.10.0.0.255", 4: "1234567890123456 1234567890123456"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = by_id(personal_data.find_personal_data(docs))
    found = {i: {(s.kind, texts[i][s.start:s.end]) for s in r.spans} for i, r in got.items()}
    assert found == {1: {("card", card), ("card", other)}, 2: {("card", dotted)}, 3: {("ip", "10.0.0.255")}, 4: set()}
    assert not any(r.base for r in got.values())


def test_all_strict_candidates_are_examples(spark, monkeypatch):
    """Made-up numbers, more of them than a small sample would hold."""
    kept = []
    monkeypatch.setattr(personal_data, "stored", lambda df, name: kept.append(df.cache()) or kept[-1])
    number = F.lpad(F.col("id").cast("string"), 10, "0")
    strict = spark.range(60_000).select(
        F.lit("phone").alias("kind"), F.concat(F.lit("+"), F.when(F.col("id") % 2 == 0, number).otherwise(F.right(number, F.lit(6)))).alias("match"),
        F.lit("call ").alias("left"), F.lit(" now").alias("right"), (F.col("id") % 2 == 0).alias("valid"))
    wide = spark.createDataFrame([("phone", "0123 456 789", "call ", " now")], "kind string, match string, left string, right string")
    assert personal_data.choose(strict, wide).count() == 1
    assert kept[0].count() == 60_000
