"""Each operator against a plain version, an exact round trip, or held-out accuracy, on small invented tables."""

from __future__ import annotations

import gzip
import hashlib
import json
import random
import re
import zlib

import numpy as np
import pytest

from contrail.llm import chat, components, decontamination, langid, mixing, outliers, pii, simhash, toxicity, warc
from tests.llm.conftest import prose, table


def edited(text: str, seed: int, changes: int) -> str:
    draw, words = random.Random(seed), text.split()
    for _ in range(changes):
        words[draw.randrange(len(words))] = "changed"
    return " ".join(words)


def groups_of(links: list[tuple[int, int]], nodes) -> dict:
    least = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_components_follow_a_long_path(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, 101), (101, 102), (7, 7)]
    got = dict(components.connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    want = groups_of(links, {n for link in links for n in link})
    assert got == {n: c for n, c in want.items() if n != c}


def test_fingerprints_link_at_three_bits_and_not_at_four(spark):
    draw = random.Random(3)
    prints = {0, (1 << 63) | 5}
    for _ in range(60):
        base = draw.getrandbits(64)
        prints |= {base, *(base ^ sum(1 << b for b in draw.sample(range(64), n)) for n in (1, 2, 3, 4))}
    near = simhash.near_links(spark.createDataFrame([(x,) for x in simhash.signed(sorted(prints))], "fingerprint long"))
    links = [(a % (1 << 64), b % (1 << 64)) for a, b in near.collect()]
    assert all((a ^ b).bit_count() <= 3 for a, b in links)
    assert groups_of(links, prints) == groups_of([(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 3], prints)


def test_near_copies_share_a_group(spark):
    texts = [prose(1, 400), prose(1, 400).upper(), prose(2, 400), None, ""]
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(table(spark, texts)).collect()}
    assert {k: v[1] for k, v in got.items()} == {0: 0, 1: 0, 2: 2, 3: 3, 4: 3}
    assert got[3][0] == "0" * 16


def test_short_items_are_found_in_long_documents(spark):
    items = {i: prose(100 + i, 12 + i) for i in range(20)}
    texts = [prose(200 + i, 20_000 if i % 5 == 0 else 60) for i in range(20)]
    texts = [f"{t[:200]} {items[i].title()}! {t[200:]}" if i % 2 == 0 else t for i, t in enumerate(texts)]
    found = decontamination.contaminated(table(spark, texts), spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(i, i) for i in range(0, 20, 2)]


def test_half_an_item_is_no_leak(spark):
    item = prose(5, 40)
    found = decontamination.contaminated(table(spark, [" ".join(item.split()[:25]) + " " + prose(6, 50)]), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert found.count() == 0


def luhn(number: str) -> bool:
    digits = [int(c) for c in reversed(number)]
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list[str]:
    out = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            holds = {"email": True, "ip": kind != "ip" or all(int(x) < 256 for x in m[0].split(".")), "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}
            if holds[kind]:
                out.append((m.start(), rank, m.end(), kind))
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(out)]


def test_personal_data_equals_plain_patterns(spark):
    # Made-up addresses and the well-known test card numbers, glued together at random.
    parts = ["a@b.c", "a@b.c_x@y.z", "1.2.3.4", "999.1.2.3.4", "4111 1111-1111 1111", "+1 (555) 010-4567", "é", "😀", " ", "-", "12", ".", "@", "x.y", "\n", "5500000000000004", "+", "("]
    draw = random.Random(8)
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 25))) for _ in range(1500)]
    docs = table(spark, texts)
    for row in pii.by_document(docs, pii.personal_data(docs)).collect():
        want = plain_spans(texts[row["doc_id"]])
        assert row["base_sha256"] == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert set(want) <= set(row["spans"].split(",")) or not want


def test_redaction_merges_overlapping_spans(spark):
    docs = table(spark, ["é call +1 555 010 4567 or a@b.c", None])
    spans = spark.createDataFrame([(0, "phone", 7, 22), (0, "card", 10, 22), (0, "email", 26, 31)], "doc_id long, kind string, start long, end long")
    assert [r["text"] for r in pii.redacted(docs, spans).orderBy("doc_id").collect()] == ["é call [PHONE] or [EMAIL]", None]


def test_toxic_words_are_learnt(spark):
    # "grumble" stands for an insult.
    texts = [prose(i, 60) + (" grumble " + prose(i + 900, 20) if i % 3 == 0 else "") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)], "doc_id long, toxic int")
    held = [r for r in toxicity.score_documents(table(spark, texts), labels).collect() if r["held_out"]]
    assert len(held) > 40
    assert np.mean([r["predicted"] == (r["doc_id"] % 3 == 0) for r in held]) > 0.95


def test_languages_are_told_apart(spark):
    # Two invented languages with letters of their own.
    texts = [prose(i, 30).translate(str.maketrans("aeiou", "yäöåy")) if i % 2 else prose(i, 30) for i in range(200)]
    docs = table(spark, [*texts, "123 !", None], ["north" if i % 2 else "south" for i in range(200)] + ["north", None])
    rows = {r["doc_id"]: r for r in langid.identify_languages(docs).collect()}
    assert np.mean([r["lang_pred"] == ("north" if i % 2 else "south") for i, r in rows.items() if r["held_out"] and i < 200]) > 0.95
    assert [rows[i]["lang_pred"] for i in (200, 201)] == ["und", "und"]


def test_text_statistics_equal_a_plain_count(spark):
    texts = ["a b\na b\n\n \na b", "x " * 20, "q#w $ | e", " ".join([*"abcdefgh", "z", *"abcdefgh"]), "one word \x0b two"]
    got = outliers.statistics(texts)
    assert got["n_words"].tolist() == [6, 20, 4, 17, 2]
    assert got["n_dup_lines"].tolist() == [2, 0, 0, 0, 0]
    assert got["n_symbols"].tolist() == [0, 0, 3, 0, 0]
    assert got["n_repeat_words"].tolist() == [0, 20, 0, 16, 0]
    assert got["word_chars"].tolist() == [6, 20, 6, 17, 11]


def test_junk_is_an_outlier_of_its_source(spark):
    texts = [prose(i, 100) for i in range(300)] + [" ".join(w + "%%%" for w in prose(i, 100).split()) for i in range(20)]
    kept = {r["doc_id"]: r["kept"] for r in outliers.judge_quality(table(spark, texts)).collect()}
    assert all(kept[i] for i in range(300))
    assert not any(kept[i] for i in range(300, 320))


def test_mix_meets_capped_targets(spark):
    sources = [None if i % 50 == 0 else f"s{i % 4 if i % 20 else 9}" for i in range(1000)]
    rows = mixing.mix(table(spark, [prose(i, 10 + i % 30) for i in range(1000)], sources=sources)).collect()
    by = {}
    for r in rows:
        size, target, size_sum, taken = by.get(sources[r["doc_id"]], (r["source_size"], r["target"], 0, 0))
        by[sources[r["doc_id"]]] = (size, target, size_sum + r["size"], taken + r["taken"])
        assert r["taken"] <= 3 * r["size"]
    assert sum(x[1] for x in by.values()) == pytest.approx(sum(x[2] for x in by.values()))
    weights = dict(zip(sorted(by, key=lambda s: (s is None, s)), [5, 2, 1] * 2, strict=False))
    free = {s for s, x in by.items() if x[1] < 3 * x[0] - 1e-6}
    assert len({round(by[s][1] / weights[s], 6) for s in free}) == 1
    for size, target, size_sum, taken in by.values():
        assert size == size_sum and target <= 3 * size + 1e-6 and abs(taken - target) <= 20


def test_chat_examples_round_trip(spark):
    said = "\\### Assistant: </turn> <turn> <\\/turn> ok <"
    turns = [(1, 0, "system", said), (1, 1, "user", said), (1, 2, "assistant", said), (1, 3, "user", ""), (1, 4, "assistant", "bye"), (1, 5, "a\nb", "end")]
    examples = chat.examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = examples.orderBy("example").collect()
    assert [r["example"] for r in rows] == [3, 5, 6]
    assert rows[1]["text"].startswith(rows[0]["text"])
    assert [r["text"][r["loss_start"] : r["loss_start"] + r["loss_chars"]] for r in rows[1:]] == ["bye", ""]
    read = chat.digests(examples).first()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert (read["n_turns"], read["turns_sha256"]) == (6, sha("".join(f"{role}\n{text}\n" for _, _, role, text in turns)))
    assert (read["loss_chars"], read["loss_sha256"]) == (len(said) + 3, sha(said + "bye"))


def test_warc_derivatives_refer_to_their_source(spark):
    page = '<html lang="en"><title>T &amp; t</title><script>x</script><body><p>One <b>two</b></p><a href="/n">three</a></body></html>'
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nX-A: b\r\n\r\n" + page.encode()
    rows = [("<urn:uuid:1>", "http://a.example/", "2026-01-01T00:00:00Z", {"WARC-Type": "response"}, block), ("<urn:uuid:2>", None, None, None, None)]
    responses = spark.createDataFrame(rows, "record_id string, target_uri string, date string, warc_headers map<string,string>, block binary")
    records = warc.encode(warc.derive(responses)).orderBy("refers_to", "warc_type").collect()
    assert [(r["refers_to"], r["warc_type"]) for r in records] == [("<urn:uuid:1>", "conversion"), ("<urn:uuid:1>", "metadata"), ("<urn:uuid:2>", "metadata")]
    assert records[0]["content"] == "One two\nthree"
    assert '["X-A", "b"]' in records[1]["content"] and warc.digest(page.encode()) in records[1]["content"] and '"T & t"' in records[1]["content"]
    for r in records:
        head, _, rest = bytes(r["warc"]).partition(b"\r\n\r\n")
        length = int(re.search(rb"Content-Length: (\d+)", head)[1])
        assert rest[length:] == b"\r\n\r\n" and warc.digest(rest[:length]) == r["block_digest"]
    assert warc.derive(responses.limit(0)).count() == 0


def test_packed_and_chunked_bodies_are_read():
    page = b"<p>One two</p>"
    chunked = lambda data: b"".join(b"%x;a=b\r\n%s\r\n" % (len(part), part) for part in (data[:5], data[5:])) + b"0\r\n\r\n"
    raw = zlib.compress(page, wbits=-15)
    bodies = [("", "chunked", chunked(page)), ("gzip", "chunked", chunked(gzip.compress(page))), ("deflate", "", raw), ("deflate", "", zlib.compress(page)), ("", "chunked", page)]
    # The last two are made-up bodies that nobody can unpack.
    for content, transfer, body in [*bodies, ("gzip", "", b"damaged"), ("unknown", "", page)]:
        head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Encoding: {content}\r\nTransfer-Encoding: {transfer}\r\n\r\n"
        metadata, *conversion = warc.derived("<urn:uuid:1>", None, None, None, head.encode() + body)
        readable = (content, transfer, body) in bodies
        assert [record[-1] for record in conversion] == (["One two"] if readable else [])
        assert json.loads(metadata[-1]).get("unpacked", True) == readable
