"""Exact dedup, sharding, mixing, URL rules, SimHash and top-k search against brute force."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from prepframe.llm import exact_dedup, mixing, sharding, simhash, top_k, url_filter
from prepframe.llm.components import components


@pytest.mark.parametrize("table_bytes", [1 << 27, 400])
def test_exact_duplicates_match_grouping_by_text(odd_docs, table_bytes):
    rows = [(r["doc_id"], r["text"] or "") for r in odd_docs.collect()]
    groups = defaultdict(list)
    for key, text in rows:
        groups[text].append(key)
    want = sorted((key, max(groups[t]), len(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for key, t in rows)
    got = exact_dedup.exact_duplicates(odd_docs, table_bytes).collect()
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got) == want
    assert sorted(r["doc_id"] for r in got if r["kept"]) == sorted(max(ids) for ids in groups.values())


def test_shards_are_level_whole_and_numbered(odd_docs):
    got = sharding.shard_documents(odd_docs, 4).collect()
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in odd_docs.collect()}
    assert len(got) == odd_docs.count()
    assert all((r["size"], r["text_crc32"]) == (len(texts[r["doc_id"]]) + 8, zlib.crc32(texts[r["doc_id"]])) for r in got)
    for shard in {r["shard"] for r in got}:
        own = [r["slot"] for r in got if r["shard"] == shard]
        assert sorted(own) == list(range(len(own))) and 0 <= shard < 4


def test_packing_levels_every_resource():
    sizes = np.random.default_rng(1).pareto(2.5, (4000, 3)) + 1
    placed = sharding.pack(sizes, 24)
    loads = np.array([np.bincount(placed, sizes[:, i], 24) for i in range(3)])
    assert (loads.max(axis=1) / loads.mean(axis=1) < 1.03).all()


def test_mix_meets_targets_and_repeats_itself(spark):
    draw = random.Random(2)
    rows = [(i, " ".join(["w"] * draw.randint(0, 30)), None if i % 3 == 0 else "ab"[i % 2]) for i in range(9000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(docs).collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]] = r["target"]
        assert r["copies"] <= 2 and r["size"] == len((r["text"] or "").split())
    total = 1.5 * sum(sizes.values())
    want, open_ = {}, dict(zip(["a", "b", None], [5, 2, 1]))
    while open_:  # give by weight, and again what went beyond a source's limit
        left = total - sum(want.values())
        over = {s: 2.0 * sizes[s] for s, w in open_.items() if left * w / sum(open_.values()) > 2 * sizes[s]}
        want |= over or {s: left * w / sum(open_.values()) for s, w in open_.items()}
        open_ = {s: w for s, w in open_.items() if s not in want}
    assert target == pytest.approx(want)
    assert all(abs(taken[s] / want[s] - 1) < 0.05 for s in want)
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(docs.repartition(7)).collect()))
    assert mixing.emit_mix(docs).count() == sum(r["copies"] for r in got)


def test_url_rules_match_trying_every_rule(spark):
    hosts = ["org", "Example.ORG", "a.example.org", "anexample.org", "x.com", "com", "b.net", "www.casino-win.net", "b.net:80", ""]
    tails = ["", "/", "/es/1", "/es", "/en/1", "/en/12?x=/es/", "/en/2#a/b", "/fr/", "/FR/", "/de/x/y", "?q=http://org/", "/é/\n"]
    urls = [None, "", "org/es/", "://", *[f"http://{h}{t}" for h in hosts for t in tails]]
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls + urls[-9:])], "page_id long, url string, rule string")
    for r in url_filter.judge_urls(pages).collect():
        url = (urls + urls[-9:])[r["page_id"]] or ""
        rest = url.split("://", 1)[1] if "://" in url else ""
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = host.lower()
        fits = []
        for verdict, site in url_filter.SITE_RULES:
            own, _, start = site.partition("/")
            if (host == own or host.endswith("." + own)) and path.startswith("/" + start):
                fits.append((len(site), site, verdict))
        rule, verdict = max(fits)[1:] if fits else (None, "block" if "casino" in host else "allow")
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == (host, path, rule, verdict)


def plain_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(nodes: list[int], linked) -> dict[int, int]:
    root = {n: n for n in nodes}
    for a in nodes:
        for b in nodes:
            if a < b and root[a] != root[b] and linked(a, b):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {n: new if r == old else r for n, r in root.items()}
    return root


def test_near_duplicates_match_comparing_all_pairs(odd_docs):
    texts = {r["doc_id"]: r["text"] or "" for r in odd_docs.collect()}
    codes = {key: plain_fingerprint(t) for key, t in texts.items()}
    want = plain_components(sorted(texts), lambda a, b: (codes[a] ^ codes[b]).bit_count() <= 3)
    got = simhash.near_duplicates(odd_docs).collect()
    assert len(got) == odd_docs.count()
    assert {(r["doc_id"], r["fingerprint"], r["component_id"]) for r in got} == {(k, f"{codes[k]:016x}", want[k]) for k in texts}


def test_shards_of_fingerprints_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD", 100)
    monkeypatch.setattr(simhash, "LEAF", 16)
    draw = random.Random(3)
    codes = {draw.getrandbits(64) for _ in range(900)} | {draw.getrandbits(32) << 32 for _ in range(200)}
    for code in list(codes)[:700]:  # chains, and codes that agree in one half
        for _ in range(3):
            for _ in range(draw.randint(1, 4)):
                code ^= 1 << draw.randrange(64)
            codes.add(code)
    nodes = np.array(sorted(codes), dtype=np.uint64).view(np.int64)
    close = np.bitwise_count(nodes[:, None].view(np.uint64) ^ nodes[None, :].view(np.uint64)) <= 3
    parent = np.arange(len(nodes))
    simhash.join_links(parent, *np.nonzero(close))
    while (parent[parent] != parent).any():
        parent = parent[parent]
    found = components(simhash.linked_fingerprints(spark.createDataFrame([(int(n),) for n in nodes], "code long"), 3)).collect()
    root = {int(n): int(n) for n in nodes} | {r["node"]: r["root"] for r in found}
    groups, want = defaultdict(set), defaultdict(set)
    for i, n in enumerate(nodes):
        groups[root[int(n)]].add(int(n))
        want[parent[i]].add(int(n))
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, want.values()))


def test_components_join_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (7, 7)], "a long, b long")
    root = {r["node"]: r["root"] for r in components(links).collect()}
    assert root == {i: 0 for i in range(201)} | {500: 500, 501: 500}


@pytest.mark.parametrize("block", [4096, 3])
def test_top_products_match_sorting_all(spark, monkeypatch, block):
    monkeypatch.setattr(top_k, "BLOCK", block)
    draw = np.random.default_rng(4)
    vectors = [(i, [float(x) for x in draw.normal(size=8).astype(np.float32)]) for i in range(300)]
    vectors += [(300 + i, vectors[0][1]) for i in range(40)]
    odd = [(900, None), (910, []), (920, [None] * 8), (930, [float("nan")] * 8), (940, [1.0, 2.0]), (950, [float("inf")] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>").repartition(3)
    got = top_k.top_products(table, table.where("vec_id % 10 = 0"))
    whole = {i: [int(np.floor(1024 * x)) for x in v] for i, v in vectors}
    want = []
    for q in range(0, 340, 10):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:10]
        want += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores)]
    assert sorted(map(tuple, got.collect())) == want


def test_no_rows_give_no_rows(spark, no_docs):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    pages = spark.createDataFrame([], "page_id long, url string")
    for result in (exact_dedup.exact_duplicates(no_docs), sharding.shard_documents(no_docs), mixing.mix_sources(no_docs),
                   simhash.near_duplicates(no_docs), top_k.top_products(none, none), url_filter.judge_urls(pages)):
        assert result.count() == 0


def test_shards_of_a_small_table_are_level(spark):
    # Made-up texts: one nearly fills a shard, one has eight copies, the others differ in length.
    sizes = [9000] + [1500] * 8 + [200 + 37 * i % 2300 for i in range(191)]
    docs = spark.createDataFrame([(i, ("c" if s == 1500 else f"{i} ") + "x" * s) for i, s in enumerate(sizes)], "doc_id long, text string")
    rows = sharding.shard_documents(docs).collect()
    held = [sum(r["size"] for r in rows if r["shard"] == k) for k in range(24)]
    mean = sum(held) / 24
    assert len(rows) == 200 and max(held) <= max(1.1 * mean, max(r["size"] for r in rows)) and min(held) >= 0.9 * mean
    for k in range(24):
        assert sorted(r["slot"] for r in rows if r["shard"] == k) == list(range(sum(r["shard"] == k for r in rows)))
