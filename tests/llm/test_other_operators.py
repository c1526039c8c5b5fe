import collections
import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from sitelens.llm import embeddings, sharding, token_files, url_rules
from sitelens.llm.components import connected_components
from sitelens.llm.packing import WordTokenizer, tokenizer_definition


def test_shards_share_slots_evenly_and_move_little():
    names = [f"s{k}" for k in range(20)]
    before, after = sharding.fill_table(names, 1009), sharding.fill_table(names[:-1], 1009)
    counts = collections.Counter(before)
    assert max(counts.values()) - min(counts.values()) <= 1
    moved = sum(names[a] != names[b] for a, b in zip(before, after, strict=True) if names[a] != "s19")
    assert moved < 0.15 * 1009


def signed_hash(text):
    return int.from_bytes(xxhash.xxh64_digest(text, 42), "big", signed=True)


def test_placement_matches_whole_preference_lists(spark):
    """Every shard lists all slots in its order of preference, and strikes off what others took."""
    names, size = ["a", "b", "c", "d"], 31
    lists = []
    for name in names:
        digest = hashlib.blake2b(name.encode(), digest_size=16).digest()
        first, step = (int.from_bytes(half, "little") for half in (digest[:8], digest[8:]))
        lists.append([(first + k * (step % (size - 1) + 1)) % size for k in range(size)])
    owner = {}
    for turn in range(size):
        wanted = lists[turn % len(names)]
        owner[next(slot for slot in wanted if slot not in owner)] = names[turn % len(names)]
    placed = sharding.assign_shards(spark.range(-50, 200).toDF("doc_id"), names, "doc_id", size=size).collect()
    assert {r.doc_id: r.shard for r in placed} == {k: owner[signed_hash(str(k)) % size] for k in range(-50, 200)}


def test_every_row_gets_a_shard(docs, no_docs):
    placed = sharding.assign_shards(docs.withColumn("shard", F.lit("old")), ["a", "b", "c"], "doc_id", fallback="text", size=101).collect()
    assert len(placed) == docs.count() and {r.shard for r in placed} <= {"a", "b", "c"}
    assert sharding.assign_shards(no_docs, ["a"], "doc_id", size=101).count() == 0


def judge(url):
    host, path = "", ""
    if url is not None and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    fitting = []
    for rule in url_rules.REVIEWED:
        name, _, start = rule.pattern[2:].partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
            fitting.append((len(rule.pattern), rule.pattern, rule.action))
    return host, path, *(max(fitting)[1:] if fitting else (None, "allow"))


def test_urls_are_judged_as_by_trying_every_rule(spark):
    urls = [
        None, "", "no scheme.org/", "http://A.Example.ORG/es/x?y", "https://example.org/en/12", "https://notexample.org/en/12", "http://x.org", "http://x.org?u=a.org/", "http://org/",
        "http://x.com/fr/1#a", "http://x.com/FR/1", "http://x.com/de/", "http://x.com/de", "http://a.b?://c.org/", "http://x.com.evil/de/", "http://x.net/a\nb/org/",
    ]
    found = url_rules.judge_urls(spark.createDataFrame([(k, u, "z") for k, u in enumerate(urls)], "page_id long, url string, verdict string"), url_rules.REVIEWED).collect()
    assert {r.page_id: (r.host, r.path, r.pattern, r.verdict) for r in found} == {k: judge(u) for k, u in enumerate(urls)}


def test_spam_words_block_only_whole_tokens(spark):
    urls = ["http://m.free-bets.example.com/", "http://casinos.example.com/", "http://x.com/poker/1"]
    found = url_rules.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), url_rules.SPAM).collect()
    assert [r.verdict for r in found] == ["block", "allow", "block"]


def test_components_match_a_search(spark):
    rng = np.random.default_rng(2)
    links = [(int(a), int(b)) for a, b in rng.integers(0, 300, (220, 2))] + [(k, k + 1) for k in range(400, 460)]
    group = {n: n for link in links for n in link}
    for _ in range(100):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: g for n, g in group.items() if any(n in link and link[0] != link[1] for link in links)}


def test_embedding_links_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    vectors = [(centres[k % 12] + rng.normal(scale=0.03, size=16)).tolist() for k in range(240)]
    vectors += [vectors[0], vectors[0], (np.array(vectors[1]) * 1e30).tolist()]
    odd = [None, [], [0.0] * 16, [None, *vectors[0][1:]], [float("nan"), *vectors[0][1:]], [float("inf"), *vectors[0][1:]], vectors[0][:8]]
    table = spark.createDataFrame([*enumerate(vectors + odd), (0, vectors[0]), (None, vectors[0])], "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in embeddings.link_vectors(table).collect()}
    units = np.array(vectors)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    np.fill_diagonal(near, False)
    assert sum(found[k].n_links for k in range(len(vectors))) >= 0.99 * near.sum()
    assert all(found[k].n_links <= near[k].sum() for k in range(len(vectors)))
    assert all(found[k].component_id == k % 12 for k in range(240))
    assert all(found[len(vectors) + k].n_links == 0 for k in range(len(odd)))
    assert found[None].n_links == 0 and found[None].component_id is None
    assert embeddings.link_vectors(table.limit(0)).count() == 0


def test_documents_are_found_across_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK", 7)
    monkeypatch.setattr(token_files, "SPAN", 3)
    rng = np.random.default_rng(6)
    expected = set()
    for name, closed in (("a", True), ("b", False), ("c", True)):
        lengths = rng.choice([0, 1, 3, 50], 40)
        ids = np.concatenate([np.append(rng.integers(1, 9, n), 0) for n in lengths])
        ids = ids if closed else np.append(ids, [5, 5])
        ids.astype("<u2").tofile(tmp_path / f"{name}.bin")
        for k, n in enumerate([*lengths, *([] if closed else [2])]):
            expected.add((name, k, int(lengths[:k].sum() + k), int(n)))
    (tmp_path / "empty.bin").write_bytes(b"")
    found = token_files.count_tokens(spark, f"file://{tmp_path}", 0).collect()
    assert {(r.path[-5], r.document, r.start, r.n_tokens) for r in found} == expected and len(found) == len(expected)


def test_tokenizer_encodes_a_known_string_once():
    tokenizer = WordTokenizer(tokenizer_definition())
    texts = pa.array([" ".join(f"word{i}" for i in range(500)), None, "word1 word2"])
    ids, offsets = tokenizer.encode(texts)
    known = len(tokenizer.keys)
    again, _ = tokenizer.encode(texts)
    assert known == len(tokenizer.keys) == 500
    assert ids.tolist() == again.tolist() and offsets[2] - offsets[1] == 1
