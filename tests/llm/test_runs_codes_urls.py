"""Periodic runs, vector codes and url verdicts on small made-up rows, against plain versions."""

import hashlib
import random

import numpy as np
import pandas as pd
import pytest

from parkwatch.llm import jobs, periodic_runs, url_filter, vector_codes
from parkwatch.llm.url_filter import Rule


def plain_runs(words, min_words, min_periods):
    """Every period in turn; a run whose period is a multiple of a shorter one's is the same run."""
    found = []
    for p in range(1, len(words) // min_periods + 1):
        start = None
        for i in range(len(words) - p + 1):
            same = i < len(words) - p and words[i] == words[i + p]
            if same and start is None:
                start = i
            if not same and start is not None:
                end = i + p
                if end - start >= max(min_words, min_periods * p) and not any(
                        s <= start and end <= s + n and p % q == 0 for s, n, q in found):
                    found.append((start, end - start, p))
                start = None
    return sorted(found, key=lambda r: (r[0], r[2]))


def circling(rng: random.Random) -> str:
    words = []
    while len(words) < rng.randrange(1, 400):
        period = [rng.choice("abc") for _ in range(rng.randrange(1, 12))]
        words += period * rng.randrange(1, 9) + period[:rng.randrange(len(period))]
    return " ".join(words)


def test_runs_equal_plain_search(monkeypatch):
    rng = random.Random(6)
    texts = [circling(rng) for _ in range(150)] + [None, "", " \n", "one", "la " * 5000, "x y " * 30]
    for at_once in (1 << 18, 50):
        monkeypatch.setattr(periodic_runs, "WORDS_AT_ONCE", at_once)
        for shortest, times in ((24, 3), (3, 3), (10, 5)):
            found = periodic_runs.find_runs(texts, shortest, times)
            for text, runs, collapsed in zip(texts, found["runs"], found["collapsed"]):
                words = [w.decode() for w in (text or "").encode().split()]
                want = [(0, 5000, 1)] if len(words) == 5000 else plain_runs(words, shortest, times)
                assert [tuple(r.values()) for r in runs] == want
                gone = {i for s, n, p in want for i in range(s + p, s + n)}
                assert collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_run_digests_name_the_run_with_most_periods(spark):
    text = "a b c " * 9 + "x " + "d e " * 14 + "y"
    rows = [(1, text, 7), (1, text, 7), (2, None, 7), (None, "", 7)]
    table = spark.createDataFrame(rows, "doc_id long, text string, length long")
    found = {r.doc_id: tuple(r)[1:] for r in jobs.run_digests(table).collect()}

    def sha(value):
        return hashlib.sha256(value.encode()).hexdigest()

    assert found[1] == (2, 28, 28, 2, 14000, sha("0,27,3\n28,28,2\n"), sha("a b c x d e y"))
    assert found[2] == found[None] == (0, None, None, None, None, sha(""), sha(""))
    tie = " ".join(["q r"] * 12 + ["z"] + ["s"] * 24 + ["z"] + ["t u"] * 12)
    assert jobs.run_digests(spark.createDataFrame([(1, tie)], "doc_id long, text string")).first().start == 25
    assert jobs.run_digests(table.limit(0)).count() == 0


def plain_codes(vectors, parts, entries, rounds):
    values = np.floor(np.array(vectors, np.float64) * 4096).astype(np.int64).reshape(len(vectors), parts, -1)
    books = values[:entries].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        distance = ((values[:, :, None] - books[None]) ** 2).sum(axis=3)
        code = distance.argmin(axis=2)
        if step == rounds:
            return code, distance.min(axis=2).sum(axis=1), books
        for p in range(parts):
            for e in range(books.shape[1]):
                if (code[:, p] == e).any():
                    books[p, e] = values[code[:, p] == e, p].sum(axis=0) // (code[:, p] == e).sum()


@pytest.mark.parametrize("kind", ["clusters", "ties", "few"])
def test_codes_equal_plain_lloyd(spark, monkeypatch, kind):
    monkeypatch.setattr(vector_codes, "BLOCK_ROWS", 256)
    rng = np.random.default_rng(2)
    vectors = {"clusters": rng.normal(size=(20, 8))[rng.integers(0, 20, 900)] + 0.02 * rng.normal(size=(900, 8)),
               "ties": rng.integers(0, 2, (700, 8)) / 4096, "few": rng.normal(size=(5, 8))}[kind]
    rows = [(i, v.tolist(), "x" if i % 3 else None) for i, v in enumerate(vectors)]
    odd = [(-1, None, "x"), (-2, [0.0] * 7 + [None], "x"), (-3, [0.0] * 7 + [float("nan")], "x"),
           (-4, [float("-inf")] + [0.0] * 7, None)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, code string").repartition(3)
    coded, books = vector_codes.compress(table.withColumnRenamed("code", "label"), keep=["label"], parts=4)
    code, error, want = plain_codes(vectors, 4, 16, 6)
    assert (books == want).all()
    assert sorted(map(tuple, coded.collect()), key=lambda r: r[0]) == [
        (i, label, bytes(c.astype(np.uint8)).hex(), e) for (i, _, label), c, e in zip(rows, code, error.tolist())]


def test_codes_of_no_vectors(spark, tmp_path):
    table = spark.createDataFrame([(1, None, 3)], "vec_id long, embedding array<float>, label int")
    coded, books = vector_codes.compress(table)
    assert coded.count() == 0 and books.size == 0
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert jobs.compress_vectors(spark, str(tmp_path)).columns == [
        "vec_id", "code", "error", "label_error", "codebooks_sha256"]


def test_names_split_into_their_most_probable_words():
    counts = {"cheap": 50, "pills": 40, "pill": 60, "s": 5, "the": 500, "rapist": 1, "therapist": 20, "a": 300}
    assert url_filter.split_name("cheappills", counts, 1000) == ["cheap", "pills"]
    assert url_filter.split_name("therapist", counts, 1000) == ["therapist"]
    assert url_filter.split_name("cheapzzqx", counts, 1000) == ["cheap", "zzqx"]
    assert url_filter.split_name("", counts, 1000) == []


def test_words_of_pages_leave_out_markup(spark):
    html = ['<p class="big">The cat</p><script>var dog = "</p>";</script><STYLE>p{}</STYLE> theé CAT', None, ""]
    words = url_filter.count_words(spark.createDataFrame([(h,) for h in html], "html string"))
    assert {r.word: r.n for r in words.collect()} == {"the": 1, "cat": 2}


def test_urls_are_judged_by_rules_then_by_words(spark):
    rules = [Rule("allow", "org", "/"), Rule("block", "bad.org", "/x"), Rule("block", "com", "/")]
    good, bad = ["garden", "music", "school"], ["cheap", "pills", "casino"]
    rng = random.Random(1)
    urls = [f"https://{rng.choice(good)}{rng.choice(good)}{i}.org/{rng.choice(good)}" for i in range(60)]
    urls += [f"https://{rng.choice(bad)}{rng.choice(bad)}{i}.com/{rng.choice(bad)}" for i in range(60)]
    cases = {"http://WWW.Bad.org/xyz?q=/": ("www.bad.org", "/xyz", "bad.org/x", "block"),
             "http://notbad.org/x": ("notbad.org", "/x", "org/", "allow"),
             "ftp://musicgarden.net/school#://": ("musicgarden.net", "/school", None, "allow"),
             "http://cheapcasino.net/pills": ("cheapcasino.net", "/pills", None, "block"),
             "http://bad.org?/x": ("bad.org", "", None, "allow"), "no address": ("", "", None, "allow"),
             None: ("", "", None, "allow"), f"http://{'music' * 5000}.net/": ("music" * 5000 + ".net", "/", None, "allow")}
    rows = [(i, u, "clash") for i, u in enumerate([*urls, *cases, *cases])]
    pages = spark.createDataFrame(rows, "page_id long, url string, verdict string")
    words = spark.createDataFrame([(w, 50) for w in good + bad], "word string, n long")
    found = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(pages, words, rules).collect()}
    assert len(found) == len(rows)
    assert [found[i] for i in range(120, len(rows))] == [*cases.values()] * 2
    assert url_filter.judge_urls(pages.limit(0), words.limit(0), rules).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(pages, words, []).collect()} == {"allow"}


def test_blocks_keep_every_row():
    rows = pd.DataFrame({"row": [{"key": i} for i in range(1000)], "vector": [[float(i), 0.0] for i in range(1000)]})
    blocks = pd.concat(vector_codes._blocks(2, 1)(iter([rows[:300], rows[300:301], rows[301:]])))
    assert [r["key"] for block in blocks["rows"] for r in block] == list(range(1000))
    assert all(len(block).bit_count() == 1 for block in blocks["rows"])
