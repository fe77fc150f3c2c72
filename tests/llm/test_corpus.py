"""The corpus operators against plain versions of the same rules, on small made-up rows with odd ones among them."""

import base64
import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import (
    bpe,
    exact_copies,
    leakage,
    main_text,
    near_copies,
    repeats,
    resampling,
    sharding,
    url_filter,
    warc,
)
from tests.oracle import assert_same

DOCS = "doc_id long, text string, key string, row string, id string"


def _words(seed: int, count: int, kinds: int = 400) -> str:
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(kinds)}" for _ in range(count))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up documents: a shared passage, copies, near copies, nulls, empty, stuttering and long texts."""
    shared = _words(0, 60)
    plain = [_words(i, 20 + 7 * i) for i in range(1, 25)]
    texts = plain + [f"{_words(90 + i, 15)} {shared}\t{_words(70 + i, 15)}" for i in range(4)]
    texts += [plain[5], plain[5].upper(), plain[6] + " end", None, None, "", " \n ", "one", "so " * 90, _words(5, 30_000)]
    return [(i, text, "k", "r", "x") for i, text in enumerate(texts)] + [(3, plain[2], "k", "r", "x")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_exact_copies_match_the_statement(spark, tiny_dir):
    assert_same(exact_copies.run_exact_copies(spark, tiny_dir), exact_copies.EXACT_COPIES_SQL, tiny_dir)


@pytest.mark.parametrize("key_bits", [64, 2])
def test_exact_copies_with_colliding_keys_and_split_buckets(docs, texts, key_bits):
    groups = Counter((text or "").lower() for _, text, *_ in texts)
    found = exact_copies.find_exact_copies(docs, bucket_rows=4, key_bits=key_bits).collect()
    assert len(found) == len(texts)
    assert sum(row["kept"] for row in found) == len(groups)
    assert sorted(row["group_size"] for row in found) == sorted(groups[(text or "").lower()] for _, text, *_ in texts)


def test_dropping_copies_keeps_columns_and_one_row_each(docs, empty, texts):
    kept = exact_copies.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({(text or "").lower() for _, text, *_ in texts})
    assert exact_copies.drop_exact_copies(empty).count() == 0


def test_repeats_match_a_window_count(docs, empty, texts):
    length, seen = 35, Counter()
    split = [(text or "").encode().split() for _, text, *_ in texts]
    for words in split:
        seen.update(tuple(words[i:i + length]) for i in range(len(words) - length + 1))
    expected = []
    for (number, *_), words in zip(texts, split, strict=True):
        covered = set()
        for i in range(len(words) - length + 1):
            if seen[tuple(words[i:i + length])] > 1:
                covered.update(range(i, i + length))
        expected.append((number, len(words), len(covered), b" ".join(w for i, w in enumerate(words) if i not in covered).decode()))
    assert sorted(map(tuple, repeats.remove_repeats(docs).collect())) == sorted(expected)
    assert repeats.remove_repeats(empty).count() == 0


def _plain_fingerprint(text: str) -> int:
    words = text.lower().split()
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_copies_match_all_pairs(docs, empty, texts):
    prints = [_plain_fingerprint(text or "") for _, text, *_ in texts]
    group = list(range(len(prints)))
    for i, one in enumerate(prints):
        for j, other in enumerate(prints[:i]):
            if (one ^ other).bit_count() <= 2:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min(texts[i][0] for i, x in enumerate(group) if x == g) for g in group}
    found = near_copies.find_near_copies(docs).select("id", "print", "component_id").collect()
    assert sorted((r[0], r[1] % 2**64, r[2]) for r in found) == sorted(
        (row[0], own, least[g]) for row, own, g in zip(texts, prints, group, strict=True))
    assert near_copies.drop_near_copies(docs).count() == len(set(group))
    assert near_copies.find_near_copies(empty).count() == 0


def test_tiles_link_what_all_pairs_link(spark):
    pick = np.random.default_rng(1)
    base = pick.integers(-2**63, 2**63, 60, dtype=np.int64)
    values = np.unique(np.concatenate([base ^ (np.int64(1) << np.int64(b)) for b in (0, 7, 20, 41)] + [base]))
    prints = spark.createDataFrame([(int(v),) for v in values], "print long")
    for block_rows in (1, 1000):
        roots = near_copies.connected_components(near_copies.tile_links(prints, 2, block_rows)).collect()
        assert len(roots) == len(values) and len({row["root"] for row in roots}) == 60


def test_leaks_within_the_error_budget(spark, empty):
    item = "the quick brown fox jumps over the lazy dog while seven wizards watch from afar"
    rows = [(1, f"before {item.upper()} after"), (2, item.replace("fox", "fix").replace("lazy", "lzy")), (3, item[:50]),
            (4, None), (5, ""), (6, "tiny item"), (6, "tiny item")]
    benchmark = spark.createDataFrame([(10, item), (10, item), (11, "tiny  item"), (12, None), (13, " ")], "item_id int, text string")
    found = leakage.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark, block_chars=1)
    assert sorted((r["id"], r["item_id"], r["edits"]) for r in found.collect()) == [(1, 10, 0), (2, 10, 2), (6, 11, 0), (6, 11, 0)]
    assert leakage.find_leaks(empty, benchmark).count() == 0
    assert leakage.find_leaks(empty, benchmark.limit(0)).count() == 0


def test_edit_distance_matches_the_plain_matrix():
    pick = random.Random(4)
    for _ in range(300):
        item = "".join(pick.choices("abc", k=pick.randint(1, 12)))
        text = "".join(pick.choices("abc", k=pick.randint(0, 20)))
        row = [0] * (len(text) + 1)
        for i, char in enumerate(item):
            new = [i + 1]
            for j, other in enumerate(text):
                new.append(min(row[j] + (char != other), row[j + 1] + 1, new[j] + 1))
            row = new
        assert leakage.closest_match(item, text, 99) == min(row)


def test_tokens_match_the_library(spark, empty, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
    odd = ["a<|endoftext|> b", "漢字 кот'll  \n\n x\x1c\x1d y— z  ", "'s't '''re 12 3½ ² ǅ", "\x85\x00 é", "<|endoftext|>"]
    rows = docs.select("doc_id", "text").unionByName(
        spark.createDataFrame([(100 + i, text) for i, text in enumerate(odd)], "doc_id long, text string"))
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for number, text in rows.collect():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append((number, ids, tokenizer.decode(ids, skip_special_tokens=False)))
    found = bpe.decode_documents(bpe.encode_documents(rows, path, chunk_words=50), path)
    assert sorted((r["id"], r["ids"], r["text"]) for r in found.collect()) == sorted(expected)
    assert bpe.encode_documents(empty, path).count() == 0


def test_shards_are_even_and_gapless(docs, empty, texts, tmp_path):
    placed = sharding.assign_shards(docs, 4).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(placed) == len(texts) and set(placed["shard"]) <= set(range(4))
    assert sizes.max() - sizes.min() <= 2 * placed["size"].max()
    assert all(sorted(own) == list(range(len(own))) for _, own in placed.groupby("shard")["slot"])
    assert sharding.assign_shards(empty, 4).count() == 0
    unique = docs.dropDuplicates(["doc_id"])
    assert sharding.write_shards(unique, 3, str(tmp_path / "shards")).count() == unique.count()


def test_archives_round_trip(spark, tmp_path):
    big = "x" * (17 << 20)
    rows = [(1, "http://a/\n", "<p>é WARC/1.1\r\n\r\n</p>"), (2, None, None), (3, "http://b", ""), (4, "http://c", big), (5, "http://d", big)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "archives"))
    records = warc.read_archives(spark, str(tmp_path / "archives"))
    found = warc.resolve_revisits(records).select(
        warc.record_key(F.col("record_id")).cast("long"), "record_type", warc.record_key(F.col("refers_to")).cast("long"),
        "payload_digest", F.col("payload").cast("string")).collect()
    kinds = {1: ("response", None), 2: ("revisit", 3), 3: ("response", None), 4: ("revisit", 5), 5: ("response", None)}
    digest = {n: base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode() for n, _, html in rows}
    assert sorted(map(tuple, found)) == [(n, *kinds[n], digest[n], html or "") for n, _, html in rows]
    warc.write_archives(pages.limit(0), str(tmp_path / "none"))


def test_main_text_of_the_labelled_pages_and_others(spark):
    model = main_text.train_model(spark)
    story = "A long enough paragraph that tells what happened, when and to whom."
    page = (f"<title>no</title><nav><ul><li><a href=/>Home</a></ul></nav><main><h1>News &amp; more</h1><p>{story}<p>It\n rains.<br>So"
            f"<aside><p>{story}</p></aside><div class=comments><p>{story}</p></div></main><footer><p>{story}</p></footer>")
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "only text")], "page_id long, url string, html string")
    found = {r["id"]: r["text"] for r in main_text.extract_main_text(pages, model).collect()}
    assert found == {1: f"News & more {story} It rains. So", 2: "", 3: "", 4: "only text"}


def test_roles_named_after_long_class_lists(spark):
    model = main_text.train_model(spark)
    story, classes = "A long enough paragraph that tells what happened, when and to whom.", "flex px-4 mt-2 text-sm " * 20
    page = (f"<article><p>{story}</p><div class='{classes}' id=comments><p>{story}</p></div>"
            f"<div class='{classes}' role=navigation><p>{story}</p></div></article>")
    assert main_text.PageTree(page).roles == ["none", "content", "content", "comments", "comments", "menu", "menu"]
    assert main_text.main_text(page, model) == story


def test_training_pages_do_not_depend_on_row_order(spark):
    rows = [(i, "<p>No article here.</p>") for i in range(30)]
    rows += [(100 + i, f"<nav>x</nav><article><h{i % 6 + 1}>Title</h{i % 6 + 1}>{'<p>Text</p>' * i}</article>") for i in range(12)]
    seen = []
    for order in (rows, rows[::-1]):
        model = main_text.train_model(spark, spark.createDataFrame(order, "page_id long, html string"), marked_pages=4)
        seen.append({feature: np.round(chances, 9).tolist() for feature, chances in model.node.items()})
    plain = {feature: np.round(chances, 9).tolist() for feature, chances in main_text.train_model(spark).node.items()}
    assert seen[0] == seen[1] != plain


def test_marginals_match_enumeration():
    model = main_text.TreeModel(Counter({("role a", 0): 5, ("role a", 1): 2, ("role b", 1): 4, ("below 0", 0): 6, ("below 0", 1): 1,
                                         ("below 1", 0): 2, ("below 1", 1): 5}))
    parents, seen = [0, 0, 1, 1, 0], [("role a",), ("role b",), ("role a",), ("role b",), ("role a",)]
    total, main = 0.0, np.zeros(5)
    for bits in range(16):
        labels = [0, *(bits >> i & 1 for i in range(4))]
        chance = np.prod([model.node[seen[n][0]][labels[n]] * model.edge[labels[parents[n]]][labels[n]] for n in range(1, 5)])
        total, main = total + chance, main + chance * np.array(labels)
    assert np.allclose(model.marginals(parents, seen), main / total)


def test_resampling_on_held_out_labels(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    train, test = labels.filter("doc_id % 2 = 0"), labels.filter("doc_id % 2 = 1").toPandas()
    kept = {r["id"] for r in resampling.resample_documents(docs, train).collect()}
    good = (test["quality"] == 1) & (test["toxic"] == 0)
    assert test[good]["doc_id"].isin(kept).mean() > 0.85
    assert test[test["quality"] == 0]["doc_id"].isin(kept).mean() < 0.15


def test_resampling_rejects_toxic_documents_of_a_small_table(spark, tiny_dir):
    docs, labels = (spark.read.parquet(f"{tiny_dir}/{name}.parquet") for name in ("documents", "labels"))
    kept = {r["id"] for r in resampling.resample_documents(docs, labels).collect()}
    judged = labels.filter("quality = 1").toPandas()
    assert judged[judged["toxic"] == 0]["doc_id"].isin(kept).mean() > 0.95
    assert judged[judged["toxic"] == 1]["doc_id"].isin(kept).mean() < 0.15


def test_resampling_rejects_documents_with_rare_toxic_words(spark):
    # Made-up documents; "aslur" to "jslur" stand for toxic words, each in 4 of 1,000 documents.
    rows = [(i, _words(i, 60) + "".join(f" {'abcdefghij'[(i + j) % 10]}slur" for j in range(4) if i < 10)) for i in range(1000)]
    labels = spark.createDataFrame([(i, 1, int(i < 10)) for i, _ in rows], "doc_id long, quality int, toxic int")
    kept = {r["id"] for r in resampling.resample_documents(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()}
    assert len(kept) == 990 and len(kept & set(range(10))) <= 1


def test_resampling_without_labels_or_rows(spark, docs, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert resampling.resample_documents(docs, labels).count() == docs.count()
    some = spark.createDataFrame([(1, 1, 0), (2, None, None), (3, 0, 1)], labels.schema)
    assert resampling.resample_documents(empty, some).count() == 0


def test_url_rules_and_propagation(spark):
    link = "<a class=x href='https://{}/p'>x</a>"
    rows = [(1, "http://Bad.com/de/1", ""), (2, "http://farm.net/x", link.format("bad.com") * 3), (3, "http://good.org/a?b", link.format("fine.net")),
            (4, "http://fine.net/", ""), (5, None, None), (6, "no url", ""), (7, "http://example.org/en/12", ""), (8, "http://good.org", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, url_filter.PAGE_RULES).collect()}
    assert found == {
        1: ("bad.com", "/de/1", "com/de/", "block"), 2: ("farm.net", "/x", None, "block"), 3: ("good.org", "/a", "org/", "allow"),
        4: ("fine.net", "/", None, "allow"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"),
        7: ("example.org", "/en/12", "example.org/en/1", "block"), 8: ("good.org", "", None, "allow")}
    assert url_filter.judge_urls(pages.limit(0), url_filter.PAGE_RULES).count() == 0


def test_few_blocked_pages_among_many_spread_distrust(spark):
    link = "<a href='//{}/'>x</a>"
    rows = [(i, f"http://mixed.com/de/{i}", "") for i in range(2)] + [(10 + i, f"http://mixed.com/en/{i}", "") for i in range(8)]
    rows += [(20, "http://farm.net/", link.format("mixed.com")), (21, "http://fair.com/de/1", ""), (22, "http://fair.com/en/1", "")]
    rows += [(30 + i, f"http://fair.com/fr/{i}", "") for i in range(2)]
    # Many allowed pages elsewhere don't make an allowed page of this host count for less.
    rows += [(40 + i, f"http://good.org/{i}", "") for i in range(20)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["id"]: r["verdict"] for r in url_filter.judge_urls(pages, url_filter.PAGE_RULES).collect()}
    assert {found[10 + i] for i in range(8)} == {"block"} and found[20] == "block"
    assert found[21] == "block" and found[22] == "allow"


def test_distrust_reaches_the_end_of_a_long_chain(spark):
    rows = [(0, "http://h0.com/de/", "")] + [(i, f"http://h{i}.com/", f"<a href='//h{i - 1}.com/'>x</a>") for i in range(1, 17)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r["verdict"] for r in url_filter.judge_urls(pages, url_filter.PAGE_RULES).collect()} == {"block"}


def test_link_scores_match_the_solved_equations(spark):
    links = [("a", "b", 3), ("a", "c", 1), ("b", "a", 1), ("c", "b", 2), ("c", "d", 2)]
    scores = url_filter.propagate(spark.createDataFrame(links, "source string, target string, links long"),
                                  spark.createDataFrame([("a", 4), ("d", 1)], "host string, weight long"))
    moves = np.zeros((4, 4))
    for source, target, count in links:
        moves["abcd".index(target), "abcd".index(source)] = count / sum(n for s, _, n in links if s == source)
    expected = np.linalg.solve(np.eye(4) - 0.85 * moves, [4, 0, 0, 1])
    assert np.allclose([score for _, score in sorted(map(tuple, scores.collect()))], expected, rtol=1e-3)
