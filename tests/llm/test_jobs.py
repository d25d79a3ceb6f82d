"""The jobs over a folder of tables, against plain versions of what they return."""

import hashlib
import re
import zlib

import pytest

from parkwatch.llm import jobs

# Made-up texts; no address, number or insult in them is real.
TEXTS = [None, "", "Write to a.b@mail.example.org, or call +49 (30) 1234-5678.", "You are an idiot.", "ß漢字 10.0.0.1 and 300.1.1.1",
         "Card 4111 1111 1111 1111, not 4111 1111 1111 1112.", "a fine day " * 5000, "a fine day", "a fine day",
         "x@y.z at 1.2.3.4, x@y.z"]
BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
        "card": r"[0-9](?:[ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}


def valid(kind: str, found: str) -> bool:
    digits = [int(c) for c in found if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en", 7) for i, t in enumerate(TEXTS)]
    # The last column clashes with results.
    spark.createDataFrame(rows, "doc_id long, text string, lang string, score int").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(3, 1), (3, 1), (7, 0), (8, None)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_personal_data_equals_plain_patterns(spark, folder):
    found = {r.doc_id: r for r in jobs.find_personal_data(spark, folder).collect()}
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        spans = [(m.start(), n, f"{kind}:{m.start()}:{m.end()}") for n, (kind, pattern) in enumerate(BASE.items())
                 for m in re.finditer(pattern, text or "") if valid(kind, m[0])]
        joined = ",".join(s for _, _, s in sorted(spans))
        assert found[i].base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert [found[i][f"n_{kind}"] for kind in BASE] == [sum(s[1] == n for s in spans) for n in range(len(BASE))]
        assert {s for _, _, s in spans} <= set(found[i].spans.split(","))


def test_shards_hold_every_document_once(spark, folder):
    placed = {r.doc_id: r for r in jobs.shard_documents(spark, folder).collect()}
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        assert (placed[i].size, placed[i].text_crc32, placed[i].law) == (len(data) + 8, zlib.crc32(data), "key")
        assert 0 <= placed[i].shard < jobs.SHARDS and placed[i].grown_shard in (placed[i].shard, jobs.SHARDS)
    for shard in {r.shard for r in placed.values()}:
        slots = sorted(r.slot for r in placed.values() if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sorted(placed) == list(range(len(TEXTS)))


def test_toxic_documents_and_those_kept_from_training(spark, folder):
    scored = {r.doc_id: r for r in jobs.score_toxicity(spark, folder).collect()}
    assert [i for i in sorted(scored) if scored[i].predicted] == [3]
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 3 == 1) for i, r in scored.items())
    assert scored[0].score == scored[1].score == scored[6].score == 0
