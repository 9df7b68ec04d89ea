"""Every corpus operator against a plain version on small invented rows, odd ones included."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tabreg.llm import jobs
from tabreg.llm.decontaminate import _term_weights, drop_leaks, find_leaks
from tabreg.llm.importance import drop_low_quality, gumbel_top_k
from tabreg.llm.mixing import mixed_documents, plan_mixture, split_quotas, target_words
from tabreg.llm.quality_rules import judge_quality
from tabreg.llm.repeated_bytes import END, common_prefixes, remove_repeated_bytes
from tabreg.llm.repeated_windows import repeated_windows
from tabreg.llm.simhash import drop_near_duplicates, near_duplicates
from tabreg.llm.token_files import read_token_files, write_token_files
from tabreg.llm.shared_folder import new_path
from tabreg.llm.textspans import split_words, word_hashes
from tabreg.llm.tokens import count_tokens
from tabreg.llm.url_filter import filter_urls

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, block int, size string"
WORD = r"[^\x20\x09-\x0D]+"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts: copies, shared passages, marks, accents, a long text, nulls, and names that clash with working columns."""
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("abcdeéß"), rng.integers(1, 8))) for _ in range(400)]
    text = lambda n: " ".join(rng.choice(words, n))
    passage, page = text(60), text(90)
    texts = [page, page, f"{text(30)}\n{passage} {text(40)}", f"{text(9)}, {passage}\t{text(5)}.", page.replace(words[0], "new"), None, "", " \n ", "one", "A B", "x" * 300, "x" * 300 + "y", f"{text(3000)} {passage} {text(3000)}", "it's <|endoftext|> 12 ΣΑΣ", *(text(70) for _ in range(20))]
    return [(i, t, ("en", "de", None)[i % 3], ("b", "a", None, "ä")[i % 4], 0, i, "s") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_windows_match_a_plain_scan(docs, rows):
    got = {r["doc_id"]: r for r in repeated_windows(docs, 20, block_bytes=20_000).collect()}
    seen = set()
    for i, text, *_ in rows:
        words = re.findall(WORD, text or "")
        gone = np.zeros(len(words), bool)
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            gone[k : k + 20] |= window in seen
            seen.add(window)
        assert got[i]["n_words"] == len(words)
        assert got[i]["text"] == " ".join(w for w, g in zip(words, gone) if not g)
        assert sum(s["end"] - s["begin"] for s in got[i]["removed"]) == gone.sum()


@pytest.mark.parametrize("hot_runs", [4096, 1])
def test_repeated_bytes_match_a_plain_scan(docs, rows, hot_runs):
    got = {r["doc_id"]: r for r in remove_repeated_bytes(docs, 50, block_bytes=20_000, hot_runs=hot_runs).collect()}
    first = {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 49):
            gone[k : k + 50] |= first.setdefault(data[k : k + 50], i) < i
        assert bytes(got[i]["text"]) == bytes(b for b, g in zip(data, gone) if not g)
        assert len(got[i]["removed"]) == (np.diff(gone, prepend=False) & gone).sum()


def test_common_prefixes_tell_strings_apart():
    parts = [b"abracadabra abracadabra", b"cadabra abra", b"aaaaaaaaaaaaaaaaaaaaaaaa"]
    text = b"".join(p + bytes([END]) for p in parts)
    order, border = common_prefixes(np.frombuffer(text, np.uint8), 6)
    whole = lambda i: END not in text[i : i + 6]
    for i, j, differs in zip(order, order[1:], border[1:]):
        if whole(i) and whole(j):
            assert differs == (text[i : i + 6] != text[j : j + 6])


def test_near_duplicates_match_all_pairs(docs, rows):
    prints = {}
    for i, text, *_ in rows:
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    label = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            label[i] = min(label[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
    got = near_duplicates(docs).collect()
    assert {r["doc_id"]: (r["fingerprint"] % (1 << 64), r["component_id"]) for r in got} == {i: (prints[i], label[i]) for i in prints}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(label.values())


def test_tokens_match_the_tokenizer_and_survive_the_files(spark, docs, rows):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t, *_ in rows}
    assert {r["doc_id"]: r["n_tokens"] for r in count_tokens(docs, TOKENIZER).collect()} == {i: len(x) for i, x in ids.items()}
    path = new_path(spark, "tokens")
    write_token_files(docs, path, TOKENIZER, file_text_bytes=10_000)
    start = 0
    for r in read_token_files(spark, path).orderBy("doc_id").collect():
        assert (r["start"], r["token_ids"]) == (start, [*ids[r["doc_id"]], 1])
        start += r["n_tokens"]


def test_quality_counts_match_a_plain_count(docs, rows):
    got = {r["doc_id"]: r for r in judge_quality(docs).collect()}
    for i, text, *_ in rows:
        words = re.findall(WORD, text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
        assert (got[i]["n_words"], got[i]["word_chars"], got[i]["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
        assert got[i]["base_failed"] == (len(words) < 50 or 2 * len(covered) > len(words))


def test_reworded_benchmark_passages_are_found(spark, docs, rows):
    item = " ".join(re.findall(WORD, rows[2][1])[30:60])
    changed = item.split()
    changed[4], changed[11] = "other", "words"
    more = spark.createDataFrame([(100, f"{rows[20][1]} {' '.join(changed)}!", "en", "a", 0, 0, "")], SCHEMA)
    items = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id bigint, text string")
    found = find_leaks(docs.union(more), items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(2, 7), (3, 7), (12, 7), (100, 7)}
    assert drop_leaks(docs, items).count() == len(rows) - 3


def test_exact_copies_are_found_in_a_large_benchmark(spark):
    rng = np.random.default_rng(8)
    text = lambda n: " ".join(f"w{k}" for k in rng.integers(0, 20_000, n))
    items = [text(20) for _ in range(1020)]
    docs = spark.createDataFrame([(i, f"{text(50)} {items[17 * i]} {text(50)}") for i in range(60)], "doc_id bigint, text string")
    found = find_leaks(docs, spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, 17 * i) for i in range(60)}


def test_long_items_are_found_beside_much_longer_ones(spark):
    rng = np.random.default_rng(9)
    text = lambda n: " ".join(f"w{k}" for k in rng.integers(0, 20_000, n))
    items = [text(400), text(900), text(5000)]
    docs = spark.createDataFrame([(i, f"{text(6000)} {item} {text(6000)}") for i, item in enumerate(items)], "doc_id bigint, text string")
    found = find_leaks(docs, spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 0), (1, 1), (2, 2)}


def test_word_weights_count_every_document(spark):
    docs = spark.range(50_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 5000 == 0, "common rare").otherwise("common").alias("text"))
    terms = word_hashes(split_words([b"rare"], True))
    idf, unseen = _term_weights(docs, terms)
    assert np.allclose([idf[0], unseen], [np.log(50_001 / 10.5), np.log(2 * 50_001)])


def test_mixture_meets_its_targets(docs):
    plan = plan_mixture(docs).withColumn("taken", F.col("size") * F.size("shards"))
    got = plan.collect()
    for source in {r["source"] for r in got}:
        own = [r for r in got if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own)
        assert all(r["taken"] <= 3 * r["size"] for r in own)
    assert sorted(map(str, got)) == sorted(map(str, plan_mixture(docs).withColumn("taken", F.col("size") * F.size("shards")).collect()))
    assert mixed_documents(docs).columns == docs.columns


def test_token_files_keep_the_order_of_the_mixture(spark, docs):
    mixed = corpus_pipeline.mix(spark, docs, "").withColumn("shard", F.pmod("place", F.lit(3)).cast("int")).persist()
    wanted = [r["doc_id"] for r in mixed.orderBy("shard", "place").collect()]
    assert [r["doc_id"] for r in corpus_pipeline.write_tokens(spark, mixed, "").orderBy("start").collect()] == wanted != sorted(wanted)
    path = new_path(spark, "tokens")
    write_token_files(mixed, path, TOKENIZER, by_shard=True)
    assert {r["file"]: r["count"] for r in spark.read.parquet(path).groupBy("file").count().collect()} == dict(Counter(r["shard"] for r in mixed.collect()))


def test_one_huge_document_does_not_end_a_source_early(spark):
    n_words = F.when(F.col("id") < 2, 150_000).otherwise(1000)
    docs = spark.range(802).select(F.col("id").alias("doc_id"), F.expr("if(id % 2 = 0, 'a', 'b')").alias("source"), F.repeat(F.lit("w "), n_words).alias("text"))
    for seed in range(4):
        plan = plan_mixture(docs, seed).groupBy("source").agg(F.sum(F.col("size") * F.size("shards")).alias("taken"), F.first("target").alias("target"))
        assert all(0 <= r["target"] - r["taken"] <= 1000 for r in plan.collect())


def test_targets_and_quotas_are_exact():
    assert target_words(np.array([10, 100, 0]), np.array([3, 1, 2])).tolist() == [30, 80, 0]
    quotas = split_quotas(np.array([50, 7, 0]), 5, np.random.default_rng(0))
    assert quotas.sum(0).tolist() == [50, 7, 0] and set(quotas.sum(1)) <= {11, 12}


def test_url_rules_and_learned_verdicts(spark):
    urls = ["https://a.Example.NET/en/1", "http://x.net/1?p=1", "http://net.org/fr/2", "http://x.example.com/de/3#t", "no host", None, "http://x.net", "http://q.org/a"] * 3
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in filter_urls(pages, jobs.URL_RULES).collect()}
    assert got[0] == ("a.example.net", "/en/1", "example.net/en/", "allow") and got[1] == ("x.net", "/1", "net/", "block")
    assert got[2][2:] == ("org/fr/", "allow") and got[3][2:] == ("example.com/de/", "block")
    assert got[4][:3] == got[5][:3] == ("", "", None) and got[6][:3] == ("x.net", "", None)
    assert len(got) == 24 and {v[3] for v in got.values()} <= {"allow", "block"}


def test_learned_verdicts_follow_the_url_not_its_domain(spark):
    # Made-up URLs: nine in ten blocked ones are long and full of digits, nine in ten allowed ones are not.
    rng = np.random.default_rng(4)
    letters = lambda n: "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), n))
    clean = lambda start: f"https://{letters(6)}.{start}/{letters(8)}"
    junk = lambda start: f"https://{letters(6)}.{start}/{rng.integers(10**11, 10**12)}?{letters(1)}={rng.integers(10**6)}&{letters(1)}=1"
    labelled = [(clean if k % 10 == 0 else junk)("one.com/no") for k in range(300)] + [(junk if k % 10 == 0 else clean)("two.org/ok") for k in range(300)]
    urls = [clean("one.com/xy") for _ in range(50)] + [junk("two.org/xy") for _ in range(50)] + labelled
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    blocked = {r["page_id"] for r in filter_urls(pages, {"one.com/no/": "block", "two.org/ok/": "allow"}).where("verdict = 'block'").collect()}
    assert len(blocked & set(range(50))) <= 5 and len(blocked & set(range(50, 100))) >= 45


def test_learned_verdicts_know_domains_with_both_verdicts(spark):
    # Made-up URLs of one form: nine in ten decided ones of bald.com are blocked, one in ten of kung.com.
    urls = [f"https://{host}.com/{'xy'[(k % 10 == 0) == (host == 'bald')]}/{k * 7919 % 9000 + 1000}" for host in ("bald", "kung") for k in range(1000)]
    unruled = [f"https://{host}.com/z/{k * 6007 % 9000 + 1000}" for host in ("bald", "kung") for k in range(50)]
    pages = spark.createDataFrame(list(enumerate(unruled + urls)), "page_id bigint, url string")
    rules = {f"{host}.com/{path}/": verdict for host in ("bald", "kung") for path, verdict in (("x", "block"), ("y", "allow"))}
    blocked = {r["page_id"] for r in filter_urls(pages, rules).where("verdict = 'block' and rule is null").collect()}
    assert len(blocked & set(range(50))) >= 40 and len(blocked & set(range(50, 100))) <= 10


def test_resampling_rejects_what_the_labels_reject(spark, docs):
    good = [r["text"] for r in docs.where("doc_id > 13").collect()]
    bad = [t + " %%%$$$ ###!!! %%%$$$" for t in good]
    labelled = spark.createDataFrame([(t, True) for t in good] + [(t, False) for t in bad], "text string, is_target boolean")
    mixed = spark.createDataFrame([(i, t) for i, t in enumerate(good[:10] + bad[:10])], "doc_id bigint, text string")
    kept = {r["doc_id"] for r in drop_low_quality(mixed, labelled).collect()}
    assert len(kept & set(range(10))) >= 9 and len(kept - set(range(10))) <= 1
    weighted = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit(0.0).alias("log_weight"))
    assert gumbel_top_k(weighted, 137).where("kept").count() == 137


def test_resampling_rejects_junk_of_a_kind_without_labels(spark, docs):
    good = [r["text"] for r in docs.where("doc_id > 13").collect()]
    # Made-up junk whose letters no labelled text has.
    junk = [f"{t} {'ZQXJ WVKY ' * 10}" for t in good[:10]]
    labelled = spark.createDataFrame([(t, True) for t in good] + [(f"{t} %%%$$$ ###!!!", False) for t in good], "text string, is_target boolean")
    mixed = spark.createDataFrame(list(enumerate(good[:10] + junk)), "doc_id bigint, text string")
    kept = {r["doc_id"] for r in drop_low_quality(mixed, labelled).collect()}
    assert len(kept & set(range(10))) >= 9 and len(kept - set(range(10))) <= 1


def test_empty_tables_give_no_rows(spark, none, docs):
    items = spark.createDataFrame([(1, "a b c")], "item_id bigint, text string")
    labelled = spark.createDataFrame([], "text string, is_target boolean")
    pages = spark.createDataFrame([], "page_id bigint, url string")
    for result in (repeated_windows(none), remove_repeated_bytes(none), near_duplicates(none), count_tokens(none, TOKENIZER), judge_quality(none), find_leaks(none, items), plan_mixture(none), drop_low_quality(none, labelled), filter_urls(pages, {"net/": "block"})):
        assert result.count() == 0
    assert find_leaks(docs, items.limit(0)).count() == 0
