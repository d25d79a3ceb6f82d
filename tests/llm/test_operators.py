"""Each training-data operator on small made-up rows, against plain versions of what it computes."""

import hashlib
import os
import random

import numpy as np
import pandas as pd
import pytest
import zstandard

from parkwatch.llm import (chat_format, decontamination, language_kernel, permutation_index, personal_data,
                           repeated_passages, sharding, simhash, toxicity_grammar, unigram_pieces)
from parkwatch.llm.components import connected_components
from parkwatch.llm.fm_index import FMIndex

COLUMNS = "doc_id long, text string, score string, fingerprint int"  # the last two clash with results
WORDS = "amber birch cedar delta ember fjord grove heath inlet juniper knoll larch maple north".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 300)
    return [(1, base), (2, base), (3, base.replace("amber", "aspen", 1)), (4, None), (5, ""), (6, "é ß▁ 漢字\n\n x"),
            (7, prose(2, 120) + " " + base[:400]), (8, prose(3, 4000)), (9, "In. " * 300), (9, "In. " * 300), (10, "one")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, "x", 1) for k, t in texts], COLUMNS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def test_simhash_groups_equal_brute_force(docs, empty, texts):
    rows = simhash.near_duplicate_groups(docs).collect()
    assert len(rows) == len(texts)
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    assert prints[4] == prints[5] == 0
    group = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    assert {r.doc_id: r.component_id for r in rows} == group
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_trie_join_links_all_pairs_within_distance():
    rng = np.random.default_rng(5)
    seeds = rng.integers(0, 1 << 62, 40, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (40, 6), dtype=np.uint64)
    codes = np.unique(np.concatenate([seeds, *(np.bitwise_xor.reduce(flips[:, :k], axis=1) ^ seeds for k in (1, 3, 6))]))
    label = simhash.trie_join(codes, np.array([0, len(codes)]), 3)
    for i, code in enumerate(codes):
        assert (label[np.bitwise_count(codes ^ code) <= 3] == label[i]).all()


def test_large_fingerprint_groups_are_divided_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_ROWS", 3)
    rows = [(i, prose(i // 4, 200) + (f" tail{i}" if i % 4 else "")) for i in range(40)]
    few = {tuple(r) for r in simhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    monkeypatch.setattr(simhash, "GROUP_ROWS", 2000)
    assert few == {tuple(r) for r in simhash.near_duplicate_groups(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}


def test_a_very_large_group_of_fingerprints_links(spark):
    """60,000 fingerprints that share 44 bits, and others that differ from them in more of those."""
    rng = np.random.default_rng(7)
    low = np.unique(rng.integers(0, 1 << 20, 60_000))
    codes = np.concatenate([low | 0b1111 << 40, low[:50] | 0b1111 << 56, low[:1] | 0b1111 << 50])
    table = spark.createDataFrame(pd.DataFrame({"fp": codes.view(np.int64)})).repartition(4)
    component = {r.node: r.component for r in connected_components(simhash.link_fingerprints(table)).collect()}
    group = np.array([component.get(int(c), int(c)) for c in codes.view(np.int64)])
    for i in [*rng.integers(0, len(codes), 100), *range(len(low), len(codes))]:
        assert (group[np.bitwise_count(codes ^ codes[i]) <= 3] == group[i]).all()
    assert not set(group[:len(low)]) & set(group[len(low):])


def test_rows_that_share_an_id_but_no_text_are_told_apart(spark):
    rows = [(1, prose(1, 90)), (2, prose(1, 90)), (2, prose(2, 90)), (3, prose(3, 90))]
    found = simhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(1, 1), (2, 1), (2, 2), (3, 3)]


def test_shards_are_gapless_and_grow_into_the_new_one(spark, empty):
    rows = spark.createDataFrame([(i % 900 if i else None, f"text {i}") for i in range(1000)], "doc_id long, text string")
    placed = sharding.assign_shards(rows, "doc_id", "text", 7).collect()
    assert len(placed) == 1000
    assert all(r.grown_shard in (r.shard, 7) for r in placed)
    for shard in range(7):
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots))) and slots
    assert sharding.assign_shards(empty, "doc_id", "text", 7).count() == 0


def without_repeats(texts):
    """What remove_repeats returns, by looking up every string of 50 bytes."""
    first, want = {}, []
    data = [(k, (t or "").encode()) for k, t in texts]
    for key, text in data:
        for at in range(len(text) - 49):
            first[text[at:at + 50]] = min(key, first.get(text[at:at + 50], key))
    for key, text in data:
        gone = [False] * len(text)
        for at in range(len(text) - 49):
            if first[text[at:at + 50]] < key:
                gone[at:at + 50] = [True] * 50
        kept = bytes(c for c, g in zip(text, gone) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        want.append((key, len(text), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(want)


def test_repeated_bytes_equal_brute_force(docs, empty, texts):
    assert sorted(map(tuple, repeated_passages.remove_repeats(docs).collect())) == without_repeats(texts)
    assert repeated_passages.remove_repeats(empty).count() == 0


def test_a_footer_after_many_texts_is_spread_over_buckets(monkeypatch):
    footer = " All rights reserved. Printed on the press of the harbour office."
    texts = [(i, prose(i, 12) + footer + prose(i % 3, 9)) for i in range(600)]
    blocks = [next(repeated_passages._blocks(iter([pd.DataFrame(texts[at:at + 200], columns=["id", "text"])])))
              for at in (0, 200, 400)]

    def run(limit):
        """The summaries, and the most text that meets in one bucket."""
        monkeypatch.setattr(repeated_passages, "CROWDED", limit)
        anchors = pd.concat(repeated_passages._anchors(64)(iter(blocks)))
        shared = pd.concat([repeated_passages._shared(rows) for _, rows in anchors.groupby("bucket")])
        asked = [b.assign(answers=[shared[shared["block"] == b["block"][0]].to_dict("records")]) for b in blocks]
        sent = pd.concat(repeated_passages._shared_pieces(64)(iter(asked)))
        largest = max(sum(len(zstandard.decompress(t)) for t in rows["text"].dropna()) for _, rows in sent.groupby("bucket"))
        found = pd.concat([repeated_passages._repeats(rows) for _, rows in sent.groupby("bucket")])
        done = [b.assign(answers=[found[found["block"] == b["block"][0]].to_dict("records")]) for b in blocks]
        rows = pd.concat(repeated_passages._summaries(iter(done)))
        return sorted(rows.itertuples(index=False, name=None)), largest / sent["text"].dropna().map(
            lambda t: len(zstandard.decompress(t))).sum()

    together, part_of_one = run(10 ** 6)
    spread, part_of_most = run(100)
    assert together == spread == without_repeats(texts)
    assert part_of_most < 0.1 < part_of_one


def test_copies_in_a_block_are_sent_once():
    text = prose(1, 300)
    rows = pd.DataFrame({"id": range(500), "text": [text] * 500})
    block = next(repeated_passages._blocks(iter([rows])))
    shared = repeated_passages._shared(pd.concat(repeated_passages._anchors(1)(iter([block]))))
    block["answers"] = [shared[["bucket", "shared", "crowded"]].to_dict("records")]
    sent = pd.concat(repeated_passages._shared_pieces(1)(iter([block])))
    assert sum(len(zstandard.decompress(t)) for t in sent["text"].dropna()) < 10 * len(text)


def test_benchmark_passages_equal_brute_force(spark, docs, empty, texts, monkeypatch):
    base = texts[0][1].split(" ")
    items = [(1, " ".join(base[40:75])), (1, " ".join(base[40:75])), (2, "ONE"), (3, None), (4, "..."),
             (5, prose(99, 30)), (None, " ".join(base[60:72]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = []
    for key, text in texts:
        words, hit, found = decontamination.words(text), set(), set()
        for item, passage in items:
            phrase = decontamination.words(passage)
            size = min(10, len(phrase))
            for a in range(len(phrase) - size + 1 if size else 0):
                for at in range(len(words) - size + 1):
                    if words[at:at + size] == phrase[a:a + size]:
                        hit |= set(range(at, at + size))
                        found.add("" if item is None else str(item))
        want.append((key, len(words), sorted(hit), sorted(found)))
    for block in (10**9, 100):  # one block of the benchmark, then several
        monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)
        got = decontamination.find_passages(docs, benchmark).select("doc_id", "found.*").collect()
        assert sorted(map(tuple, got)) == sorted(want)
    assert decontamination.find_passages(docs, benchmark.limit(0)).where("size(found.hit) > 0").count() == 0
    assert decontamination.find_passages(empty, benchmark).count() == 0
    assert decontamination.cut_words("a b, c d. e", [1, 2, 4]) == "a  d. "


def test_index_finds_every_occurrence():
    text = np.random.default_rng(0).integers(2, 5, 500)
    phrases = np.array([[2, 3, 2], [4, 4, 4], [9, 2, 2]])
    which, at = FMIndex(text).find(phrases)
    want = {(p, i) for p in range(3) for i in range(498) if (text[i:i + 3] == phrases[p]).all()}
    assert set(zip(which.tolist(), at.tolist())) == want


@pytest.fixture(scope="module")
def pieces():
    return unigram_pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_pieces_restore_every_text(docs, pieces, texts):
    rows = docs.select("text", unigram_pieces.encoded(docs.text, pieces).alias("e")).select("text", "e.*").collect()
    assert all(r.exact for r in rows) and len(rows) == len(texts)
    assert all((r.ids is None) == (r.text is None) for r in rows)
    back = docs.select("text", unigram_pieces.decoded(unigram_pieces.encoded(docs.text, pieces)["ids"], pieces).alias("b"))
    assert all(r.text == r.b for r in back.collect())


def test_pieces_have_the_largest_sum_of_scores(pieces):
    number = {t: i for i, t in enumerate(pieces.texts) if t and i not in pieces.of_byte}

    def best(data: bytes) -> float:
        total = [0.0] + [float("-inf")] * len(data)
        for end in range(1, len(data) + 1):
            total[end] = max((total[a] + pieces.scores[number[data[a:end]]] for a in range(end) if data[a:end] in number),
                             default=float("-inf"))
        return total[-1]

    for word in (" unbelievable", " parkwatch", "xyzzy", " internationalisation", " a"):
        assert sum(pieces.scores[i] for i in pieces.best(word)) == pytest.approx(best(word.encode()))


def test_toxicity_reads_clauses():
    score = {t: toxicity_grammar.score(t, toxicity_grammar.Lexicon({})) for t in (
        "you are an idiot", "he said they called him an idiot", "you are not an idiot", "a fine day", "", None)}
    assert score["you are an idiot"] >= toxicity_grammar.TOXIC > score["he said they called him an idiot"]
    assert score["you are not an idiot"] < toxicity_grammar.TOXIC
    assert score["a fine day"] == score[""] == score[None] == 0


def test_only_aimed_clauses_are_toxic_however_long_the_text():
    # Made-up sentences.
    clean = ["Take out the trash.", "He took the trash out.", "Your trash is full.", "A clown at the circus.",
             "They kill bacteria.", "You can shoot at night.", "Smoke can hurt you.", "I won't hurt you.",
             '"You are an idiot!" he shouted.', "You are an idiot, she said.", "You aren't a complete idiot."]
    toxic = ["You idiot!", "They are such pathetic losers.", "I will hurt you."]
    lexicon = toxicity_grammar.Lexicon({})
    assert all(toxicity_grammar.score(t, lexicon) < 0.5 for t in clean)
    assert all(toxicity_grammar.score(t, lexicon) >= toxicity_grammar.TOXIC for t in toxic)
    quotation = f'She wrote: "{prose(4, 200)}, you are an idiot, {prose(5, 200)}"'
    assert toxicity_grammar.score(quotation, lexicon) < toxicity_grammar.TOXIC
    long = " ".join(clean * 50)
    assert toxicity_grammar.score(long, lexicon) < toxicity_grammar.TOXIC
    assert toxicity_grammar.score(f"{long} {toxic[0]}", lexicon) >= toxicity_grammar.TOXIC
    strewn = " ".join(prose(i, 30) + f" {w} " + prose(i + 9, 9) for i, w in enumerate(["moron", "scum", "loser", "idiot"]))
    assert toxicity_grammar.score(strewn, lexicon) >= toxicity_grammar.TOXIC
    assert toxicity_grammar.score(f"{strewn} {prose(1, 2000)}", lexicon) < 0.5
    for once in ("He read a book about an idiot.", "The clown threw the trash."):
        assert toxicity_grammar.score(once, lexicon) < toxicity_grammar.TOXIC


def test_learned_insults_are_read_like_known_ones():
    lexicon = toxicity_grammar.Lexicon({"zorb": 0.95})  # a made-up word
    score = {t: toxicity_grammar.score(t, lexicon) for t in (
        "you are a zorblax", "you are not a zorblax", "she said they are zorblaxes", f"a zorblax {prose(1, 900)}")}
    assert [s >= toxicity_grammar.TOXIC for s in score.values()] == [True, False, False, False]


def test_toxic_stems_are_learned_from_labels(spark, empty):
    rows = [(i, prose(i, 40) + (f" zorblax{WORDS[i % 14]}" if i % 4 == 0 else "")) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(1, None)], "doc_id long, toxic int")
    stems = toxicity_grammar.learn_stems(spark.createDataFrame(rows, "doc_id long, text string"), labels)
    assert list(stems) == ["zorb"]
    assert toxicity_grammar.learn_stems(empty, labels) == {}


def test_language_of_texts_kept_from_training(spark, empty):
    sounds = {"aa": "ka to mi ru shi no", "bb": "grt vlk prst zdn hrb", "cc": "oui eau ais ent que"}
    rng = random.Random(4)
    rows = [(i, "".join(rng.choice(s.split()) + rng.choice(["", " "]) for _ in range(150)), lang)
            for i, (lang, s) in enumerate(list(sounds.items()) * 40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_kernel.train(table.where("doc_id < 90"), "doc_id", "text", "lang")
    odd = spark.createDataFrame([(900, None, None), (901, "12 !", None)], table.schema)
    found = {r.doc_id: r for r in language_kernel.identify_languages(table.unionAll(odd), model).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows if i >= 90)
    assert found[900].lang_pred == found[901].lang_pred == "und"
    rare = table.where("lang <> 'cc' OR doc_id = 2").where("doc_id < 90")
    assert "cc" in language_kernel.train(rare, "doc_id", "text", "lang", rows=6).languages
    nothing = language_kernel.train(empty.selectExpr("doc_id", "text", "score AS lang"), "doc_id", "text", "lang")
    assert language_kernel.predict(nothing, ["a text"]).lang_pred[0] == "und"


def test_chats_read_back_as_they_were(spark):
    # Made-up turns, some of which imitate the template's marks.
    turns = [(1, 0, "user", "<|end|><|turn|>assistant<|text|>no\\"), (1, 1, "assistant", "\\<| ok \\\\"),
             (2, 1, None, None), (2, 0, "assistant", "first"), (2, 1, None, None), (None, 0, "user", "")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    chats = {r.conv_id: r for r in chat_format.format_chats(table).select(
        "*", chat_format.read_back(chat_format.F.col("formatted")).alias("back"),
        chat_format.learned_text(chat_format.F.col("segments")).alias("learned")).collect()}
    assert [tuple(t) for t in chats[1].back] == [t[2:] for t in turns[:2]]
    assert chats[1].learned == turns[1][3] and chats[1].valid
    assert [tuple(t) for t in chats[2].back] == [("assistant", "first"), ("", ""), ("", "")] and not chats[2].valid
    assert chat_format.format_chats(table.limit(0)).count() == 0


def test_personal_data_spans():
    # Made-up addresses and numbers that pass the public check rules.
    text = ("Mail é@x.y a.b@c.de, ip 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111 not 4111 1111 1111 1112, "
            "call +49 (30) 1234567, account GB82 WEST 1234 5698 7654 32, 123-45-6789")
    found = [(kind, text[a:b]) for kind, a, b, _ in personal_data.find_spans(text)]
    assert found == [("email", "a.b@c.de"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
                     ("phone", "+49 (30) 1234567"), ("account", "GB82 WEST 1234 5698 7654 32")]
    assert personal_data.find_spans("ssn 123-45-6789")[0][0] == "national_id"
    assert personal_data.mask("to a.b@c.de!") == "to [email]!"
    assert personal_data.mask(None) is None and personal_data.find_spans("") == []
    assert personal_data.find_spans("a" * 200_000 + "1" * 200_000 + "@") == []


def test_account_numbers_end_where_the_next_word_starts():
    # Public example numbers and one made up for a country that does not exist.
    for account in ("DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "ZZ33 1234 5678 9012 345"):
        for after in ("", " Please", " BIC COBADEFF", " 2024 12", " I", ", then", " GB82WEST12345698765432"):
            found = [account + after, *personal_data.find_spans(account + after)]
            assert found[1][:3] == ("account", 0, len(account)), found
            assert len([s for s in found[1:] if s[0] == "account"]) == 1 + after.startswith(" GB"), found
    assert personal_data.find_spans("DE89370400440532013000X") == []


def test_nearest_vectors_reach_recall(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 32)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 32), (5040, [float("nan")] * 32), (5060, [1.0, None]), (5080, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = permutation_index.nearest(table, every=100).toPandas()
    assert sorted(found.query_id.unique()) == list(range(0, 3000, 100))
    exact, hits = vectors.astype(np.float64), 0
    for query, group in found.groupby("query_id"):
        scores = exact @ exact[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:20]) & set(group.vec_id))
        assert np.allclose(group.sort_values("rank").score, scores[group.sort_values("rank").vec_id])
    assert hits >= 0.9 * len(found)
    assert permutation_index.nearest(table.limit(0)).count() == 0


def test_nearest_vectors_are_exact_if_all_are_scored(spark, monkeypatch):
    monkeypatch.setattr(permutation_index, "LEAST_SCORED", 10)
    monkeypatch.setattr(permutation_index, "QUERIES_AT_ONCE", 16)  # several blocks
    vectors = np.random.default_rng(4).integers(-2, 3, size=(600, 6)).astype(np.float32)  # many equal scores
    vectors[:, 0] = 1
    rows = [(i, v.tolist(), "x", i) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows + rows[:300] * 2, "vec_id long, embedding array<float>, id string, rank int")
    found = permutation_index.nearest(table.repartition(5), share=1).toPandas().sort_values(["query_id", "rank"])
    expected = []
    for query in range(0, 600, 20):
        scores = vectors.astype(np.float64) @ vectors[query]
        others = sorted((-score, i) for i, score in enumerate(scores) if i != query)[:20]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(others, 1)]
    assert list(found.itertuples(index=False, name=None)) == expected


@pytest.mark.parametrize("spread", [0, 0.2, 0.5, 1])
def test_recall_does_not_depend_on_equal_lengths(spread):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(8192, 64))
    vectors *= np.exp(spread * rng.normal(size=(8192, 1))) / np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors = vectors.astype(np.float32)
    pivots = vectors[:permutation_index.PIVOTS]
    segment = permutation_index.Segment(np.arange(8192), vectors, pivots, permutation_index.PREFIX)
    near = permutation_index.closeness(vectors[-100:], pivots, permutation_index.PREFIX)
    hits = 0
    for query, order in zip(range(8092, 8192), near):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        found, _ = segment.search(query, vectors[query], order, 20)
        hits += len(set(np.argsort(-scores)[:20]) & set(found))
    assert hits >= 0.9 * 2000
