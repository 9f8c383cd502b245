"""Each corpus operator against a plain version, a round trip or hand-made rows."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from corpus_pipeline import drop_near_copies
from sessionlens.llm.chats import format_chats
from sessionlens.llm.components import connected_components
from sessionlens.llm.decontamination import leaked_items
from sessionlens.llm.licenses import license_notices
from sessionlens.llm.near_duplicates import near_duplicates
from sessionlens.llm.packing import pack_documents, plan_sequences
from sessionlens.llm.quality_model import quality_scores
from sessionlens.llm.quality_rules import quality_rules
from sessionlens.llm.secrets import find_secrets, redact_secrets
from sessionlens.llm.token_counts import count_spliced, token_counts
from sessionlens.llm.tokens import load_tokenizer
from sessionlens.llm.training_order import feistel_slots, read_shards, write_training_order
from sessionlens.llm.trigrams import trigram_query

DOCS = "doc_id long, text string, part string, rule string, n_words string"


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def made_up_texts(n=120, seed=5):
    """Invented texts: some near copies, exact copies, repeats and odd ones."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("aeioustrnl", k=rng.randint(1, 7))) for _ in range(300)]
    base = [" ".join(rng.choices(words, k=rng.randint(20, 90))) for _ in range(12)]
    texts = [None, "", " \n\t ", "One", "one", "one two three four", "É é x, y.\x1c z"]
    for _ in range(n):
        own = rng.choice(base).split()
        for _ in range(rng.choice([0, 0, 1, 1, 2, 6])):
            own[rng.randrange(len(own))] = rng.choice(words)
        texts.append(" ".join(own).capitalize() + rng.choice(["", ".", "\nsame line\nsame line"]))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i + 10, t, "x", "y", "z") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, (None, "no id at all", None, None, None)], DOCS).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates_equal_all_pairs(docs, none):
    sets = {}
    for doc, text in docs.where("doc_id is not null").select("doc_id", "text").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {doc: doc for doc in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[d]] == group[d] for d in group):
            break
    found = near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == group
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (group[r.doc_id] == r.doc_id) for r in found if r.doc_id)
    assert [(r.component_id, r.kept) for r in found if r.doc_id is None] == [(None, True)]
    assert near_duplicates(none).count() == 0


def test_short_near_copies_are_linked(spark):
    # 3 of 4 shingles shared: exactly the threshold
    rows = []
    for i in range(0, 400, 2):
        words = [f"w{i}x{k}" for k in range(8)]
        rows += [(i, " ".join(words)), (i + 1, " ".join(words[:7] if i % 4 else words[1:]))]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in range(400)}


def test_near_copies_with_repeated_ids_go_by_row(spark):
    one, two, three = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    rows = [(1, one), (2, one + " more"), (2, two), (3, three), (3, three), (None, one), (4, None)]
    left = drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert Counter(map(tuple, left)) == Counter([(1, one), (2, two), (3, three), (None, one), (4, None)])


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(0, 30)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)}


def test_quality_rules_equal_plain_counts(docs, none):
    for r in quality_rules(docs).collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        again = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.split()]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.base_failed == (len(words) < 50 or 2 * len(again) > len(words))
    assert quality_rules(none).count() == 0 and quality_rules(docs).where("kept").count() > 0


def test_quality_scores_tell_held_out_rows(spark, none):
    texts = made_up_texts(400)[7:]
    rows = [(i, t * 2 if i % 3 else " ".join(w + "!!" for w in t.upper().split()), None, None, None) for i, t in enumerate(texts)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, len(texts), 2)] + [(1, None)], "doc_id long, quality int")
    docs = spark.createDataFrame([*rows, (None, None, None, None, None)], DOCS)
    found = quality_scores(docs, labels).collect()
    right = [(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in found if r.doc_id is not None and r.doc_id % 2]
    assert len(found) == len(rows) + 1 and sum(right) > 0.95 * len(right) and all(0 <= r.score <= 1 for r in found)
    assert quality_scores(none, labels).count() == 0
    assert {r.score for r in quality_scores(docs, labels.limit(0)).collect()} == {0.5}


def test_token_counts_equal_the_library(docs, none, tokenizer):
    own = load_tokenizer(tokenizer)
    size = lambda t: len(own.encode(t or "", add_special_tokens=False).ids)
    for r in docs.select("doc_id", "text").join(token_counts(docs, tokenizer, chunk_chars=200, overlap_chars=8), "doc_id").collect():
        assert (r.n_tokens, r.n_bytes) == (size(r.text), len((r.text or "").encode()))
    assert token_counts(none, tokenizer).count() == 0
    rng = random.Random(3)
    pieces = ["a", "bc", " ", "\n", "'s", "1", "é", "<|endoftext|>", "...", ",", "́", "　"]
    for _ in range(300):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 200)))
        assert count_spliced(own, text, rng.choice([8, 20, 50]), rng.choice([1, 4, 20])) == size(text), text


def test_training_order_round_trip(spark, docs, none, tokenizer, tmp_path):
    places = write_training_order(docs, tokenizer, f"{tmp_path}/a", key=3, size=16, per_shard=40).collect()
    stride = 16 * 2 + 1
    shards = {r.shard: bytes(r.content) for r in read_shards(spark, f"{tmp_path}/a").collect()}
    assert all(len(x) % stride == 0 for x in shards.values())
    got = defaultdict(dict)
    for p in places:
        at = p.record * stride + 2 * p.offset
        got[p.doc_id][p.doc_start] = np.frombuffer(shards[p.shard][at : at + 2 * p.length], "<u2").tolist()
    own = load_tokenizer(tokenizer)
    for doc, text in docs.select("doc_id", "text").collect():
        ids = [i for _, part in sorted(got[doc].items()) for i in part]
        assert ids == [*own.encode(text or "", add_special_tokens=False).ids, own.get_vocab_size() - 1]
    assert write_training_order(none, tokenizer, f"{tmp_path}/b").count() == 0


@pytest.mark.parametrize("count", [1, 2, 3, 64, 1000])
def test_slots_are_a_permutation(count):
    slots = [feistel_slots(np.arange(count), count, key).tolist() for key in (1, 2)]
    assert all(sorted(s) == list(range(count)) for s in slots) and (count < 64 or slots[0] != slots[1])


def test_packing_fills_sequences_without_gaps(docs, none, tokenizer):
    found = pack_documents(docs, tokenizer, size=32).collect()
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for held in sequences.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 32
    assert len(sequences) <= 1.1 * sum(r.length for r in found) / 32 + 1
    assert {r.doc_id for r in found} == {r.doc_id for r in docs.select("doc_id").collect()}
    assert pack_documents(none, tokenizer).count() == 0


def test_plans_hold_every_length_once():
    rng = random.Random(1)
    for _ in range(200):
        counts = Counter(rng.randint(1, 20) for _ in range(rng.randint(1, 60)))
        held = Counter()
        for run in plan_sequences(dict(counts), 20):
            assert run.room >= 0
            for length, copies, _, _ in run.held:
                held[length] += copies * run.count
        assert held == counts


def test_longer_conversations_replace_their_beginnings(spark):
    # made-up chat turns
    talk = [("user", "hi"), ("assistant", "hello"), ("user", "bye"), (None, None)]
    rows = [(c, t, *talk[t], 1) for c, n in ((1, 2), (2, 4), (3, 4), (4, 1)) for t in range(n)]
    rows += [(5, 0, "user", "hi", 1), (5, 1, "user", "other", 1), (5, 1, "user", "other", 1), (None, 0, "user", "x", 1)]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part int")
    for part_turns in (1000, 2):
        joined = defaultdict(str)
        for r in format_chats(chats, "{role}:{text};", part_turns).orderBy("conv_id", "part").collect():
            joined[r.conv_id] += r.text
        assert joined == {2: "user:hi;assistant:hello;user:bye;user:;", 5: "user:hi;user:other;"}
    assert format_chats(chats.limit(0)).count() == 0


def test_questions_with_other_values_are_found(spark, none):
    # made-up questions
    item = "If Alice buys 3 apples for 5 kg and then Alice gives Bob 3 more apples how many remain with her today"
    other = "If Carol buys 7 apples for 9 lb and then Carol gives Dan 7 more apples how many remain with her today"
    texts = [f"Before. {item} and after", other, other.replace("Carol gives", "Eve gives"), item[:50], None, ""]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(None, item), (0, "again")], "doc_id long, text string")
    items = spark.createDataFrame([(9, item), (8, None), (None, item)], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.verbatim) for r in leaked_items(docs, items).collect()}
    assert found == {(0, 9, True), (1, 9, False)}
    assert leaked_items(none, items).count() == 0 == leaked_items(docs, items.limit(0)).count()


def test_license_phrases_and_similar_blocks(spark, none):
    texts = ["x Under the\nMIT-License, cc by-nc", "licensed under the GNU general public license, version 3", "mit license the under", None, ""]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r for r in license_notices(docs).collect()}
    assert [tuple(p) for p in found[0].places] == [(1, "mit"), (5, "cc-by-nc")]
    assert [b.label for b in found[1].blocks] == ["gpl-3"] and found[1].blocks[0].score == 1
    assert not any(found[i].places or found[i].blocks for i in (2, 3, 4)) and found[4].n_words == 0
    assert license_notices(none).count() == 0


def test_license_notices_with_extra_words_are_found_anywhere(spark):
    notices = {
        "cc-by-sa": "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        "gpl-3": "licensed under the terms of the GNU General Public License version 3",
    }
    rows = [(i, label, "word " * i + text + " word" * 20) for label, text in notices.items() for i in range(20)]
    found = license_notices(spark.createDataFrame(rows, "doc_id long, label string, text string")).collect()
    assert [(r.doc_id, r.label, [tuple(b) for b in r.blocks]) for r in found] == [(i, x, [(i, x, 1.0)]) for i, x, _ in rows]


def test_secrets_and_their_removal(spark, none):
    # made-up credentials
    texts = [
        "é Token=ab; PASSWORD:'abcdef' secret=token:abcdef12",
        "AKIA" + "A1" * 9 + " AKIASHORT " + "0a" * 12,
        "password=" + "a" * 30,
        None,
        "",
    ]
    docs = spark.createDataFrame([(1, t) for t in texts] + [(None, texts[1])], "doc_id long, text string")
    found = find_secrets(docs)
    spans = Counter((r.text, tuple(map(tuple, r.secrets))) for r in found.collect())
    second = ((0, 1, 22), (33, 2, 57))
    assert spans == Counter(
        [(texts[0], ((12, 0, 28),)), (texts[1], second), (texts[1], second), (texts[2], ((0, 0, 39), (9, 2, 39))), (None, ()), ("", ())]
    )
    clean = {r.text for r in redact_secrets(found).collect()}
    assert "[SECRET] AKIASHORT [SECRET]" in clean and "[SECRET]" in clean and None in clean
    assert find_secrets(none).count() == 0


def test_private_keys_are_secret_to_their_end(spark):
    # made-up keys: random base64, not of any real key
    rng = random.Random(2)
    lines = ["".join(rng.choices("abcXYZ0189+/", k=64)) for _ in range(5)] + ["Qw9/x+=="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    headers = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00FF", ""]
    keys = [
        "\n".join([begin, *lines, end]),
        "\r\n".join([begin, *headers, *lines, end]),
        "\\n".join([begin, *lines, end]),
        " ".join([begin, *lines, end]),
        "\n".join([begin, *lines]),
        "\n".join([begin, *headers, *lines]),
        "\\n".join([begin, *lines]),
        "\n".join([begin, *lines[:5] * 4000]),
        "\n".join([begin, *lines[:5] * 4000, end]),
        begin,
    ]
    texts = [f"before {key}\nand the text after it" for key in keys] + [f"before {keys[4]}\n{keys[0]}\nand the text after it"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = dict(map(tuple, redact_secrets(find_secrets(docs)).collect()))
    assert clean == dict.fromkeys(range(len(keys)), "before [SECRET]\nand the text after it") | {
        len(keys): "before [SECRET]\n[SECRET]\nand the text after it"
    }


def test_trigram_queries():
    assert trigram_query("(cat|dogs)[0-9]+") == [frozenset({"cat"}), frozenset({"dog", "ogs"})]
    assert trigram_query("[a-f]+") == [] == trigram_query("ab?c?")


def test_comma_after_a_dotted_capital_i(spark, tokenizer):
    texts = ["TARİ, son", "İ. İ, x", "i̇, ok."]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    expected = {i: len(load_tokenizer(tokenizer).encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)}
    assert {r.doc_id: r.n_tokens for r in token_counts(docs, tokenizer).collect()} == expected


def test_large_ids_beside_missing_ones(spark, tokenizer, tmp_path):
    big = 2**60 + 1
    docs = spark.createDataFrame([(big, "one two", 2**61 + 1), (None, "three", None)], "doc_id long, text string, other long").coalesce(1)
    ids = lambda df: {r.doc_id for r in df.collect()}
    assert {(r.doc_id, r.other) for r in token_counts(docs, tokenizer).collect()} == {(big, 2**61 + 1), (None, None)}
    assert ids(near_duplicates(docs)) == ids(pack_documents(docs, tokenizer, 64)) == {big, None}
    assert ids(write_training_order(docs, tokenizer, str(tmp_path / "order"))) == {big, None}


def test_quality_labels_that_nothing_explains(spark):
    docs = spark.createDataFrame([(i, "same words here", 7) for i in range(40)], "doc_id long, text string, n_words long")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    found = quality_scores(docs, labels).collect()
    assert {r.n_words for r in found} == {7}
    assert all(abs(r.score - 0.5) < 0.01 for r in found)


def test_very_many_secrets_in_one_text(spark):
    """A long list of checksums, made up for the test."""
    sums = [f"{i:032x}" for i in range(100_000)]
    docs = spark.createDataFrame([(1, "é " + "\n".join(sums))], "doc_id long, text string")
    found = find_secrets(docs)
    spans = found.first().secrets
    assert [(s.start, s.end) for s in spans] == [(2 + 33 * i, 34 + 33 * i) for i in range(len(sums))]
    assert redact_secrets(found).first().text == "é " + "\n".join(["[SECRET]"] * len(sums))


@pytest.mark.parametrize("item, text, found", [
    ("What is love", "he asked what is love and left", True),
    ("What is love", "he asked what was love and left", False),
    ("Alice buys 3 apples. Bob buys 4 pears. How many fruits are there?",
     "Carol buys 7 apples. Dan buys 9 pears. How many fruits are there?", True),
    ("Alice buys 3 apples. Bob buys 4 pears. How many fruits are there?",
     "so alice buys 3 apples. bob buys 4 pears. how many fruits are there?", True),
    ("1 2 3 4 5 6 7 8", "then 1 2 3 4 5 6 7 8 came", True),
    ("1 2 3 4 5 6 7 8", "then 9 2 9 4 9 6 9 8 came", False),
])
def test_odd_benchmark_items(spark, item, text, found):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    items = spark.createDataFrame([(5, item)], "item_id long, text string")
    assert leaked_items(docs, items).count() == int(found)


def test_tables_of_numbers_are_quick(spark):
    rng = random.Random(3)
    numbers = lambda n: " ".join(str(rng.randrange(1000)) for _ in range(n))
    docs = spark.createDataFrame([(i, numbers(5000)) for i in range(4)], "doc_id long, text string")
    items = spark.createDataFrame([(i, "The table holds these values: " + numbers(60)) for i in range(10)], "item_id long, text string")
    assert leaked_items(docs, items).count() == 0
