"""Text operators against plain Python versions, on small rows made up for the tests.

The rows include NULL and empty texts, repeated rows, ties and odd white space.
"""

import collections
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from snaplink.llm import bpe, fuzzy_hash, language_model, line_dedup, near_duplicates, quality_classifier, quality_rules
from snaplink.llm import source_mixing, token_files, url_rules
from snaplink.llm.text_measures import MEASURES, measure
from snaplink.session import work_dir

SCHEMA = "doc_id bigint, text string, source string, n_words string"
ODD = [None, "", " \n\t ", "one", "a b\x0bc\fd", "ünï code wörds", "x" * 5000]


def sentence(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join(f"w{i}" for i in rng.integers(0, 5000, n))


@pytest.fixture(scope="module")
def rows():
    base = sentence(1, 200)
    words = base.split()
    passage = sentence(2, 60)
    texts = [*ODD, base, base, " ".join([*words[:100], "changed", *words[101:]]), sentence(3, 200),
             f"intro {sentence(4, 30)}\n{passage}\nend one", f"other {sentence(5, 30)}\n{passage}\nend two", "same line here\n" * 40]
    out = [(i, t, f"s{i % 3}" if i % 5 else None, "clash") for i, t in enumerate(texts)]
    return [*out, out[8], (None, base, "s1", None), (None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def words_of(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)}).encode().split()


def test_measures_match_plain_counts(rows):
    texts = [r[1] for r in rows]
    got = measure(pa.array(texts, pa.string()))
    for text, row in zip(texts, got):
        words = (text or "").encode().split()
        grams = collections.Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeated = {j for i in range(len(words) - 4) if grams[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
        lines = [x for x in (text or "").split("\n") if x.encode().split()]
        want = [len(words), sum(len(w.decode()) for w in words), sum((text or "").count(c) for c in "#*$%&|<>"),
                len(lines), len(lines) - len(set(lines)), len(repeated)]
        assert row[:6].tolist() == want
        assert row[MEASURES.index("n_distinct_words")] == len(set(words))


def test_quality_ledger_keeps_rows_and_counts_ablations(docs, rows):
    ledger = quality_rules.quality_ledger(docs)
    found = ledger.select("doc_id", "failed_rules", quality_rules.passes("prose").alias("kept")).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"] for r in found if r["kept"]} >= {7, 8, 9, 10, 11, 12}
    assert not {r["doc_id"] for r in found if r["kept"]} & {0, 1, 2, 3, 13}
    for row in quality_rules.policy_ablation(ledger, "prose").collect():
        bit = 1 << [name for name, _ in quality_rules.RULES].index(row["rule"])
        assert row["n_failed"] == sum(bool(r["failed_rules"] & bit) for r in found)
        assert row["n_only_this"] == sum(r["failed_rules"] == bit for r in found)
    assert quality_rules.policy_ablation(ledger.limit(0), "prose").agg(F.sum("n_failed")).first()[0] == 0


def test_additive_model_learns_an_interaction():
    rng = np.random.default_rng(0)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality_classifier.fit_additive_model(x[:3000], y[:3000], pair_rounds=40)
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9
    one_class = quality_classifier.fit_additive_model(x[:5], np.ones(5))
    assert 0.5 < one_class.score(x[:2])[0] < 1


def test_near_duplicates_match_exact_sets(docs, rows):
    found = near_duplicates.near_duplicate_groups(docs, percent=85).collect()
    assert len(found) == len(rows)
    by_id = {r["doc_id"]: r for r in found if r["doc_id"] is not None}
    for i, text in {r[0]: r[1] for r in rows if r[0] is not None}.items():
        words = words_of(text)
        assert by_id[i]["n_shingles"] == (len({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))}) if words else 0)
    assert [by_id[i]["component_id"] for i in (7, 8, 9, 10)] == [7, 7, 7, 10]
    assert [by_id[i]["component_id"] for i in (0, 1, 2)] == [0, 1, 2]
    assert [by_id[i]["first"] for i in (7, 8, 9)] == [True, False, False]
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_a_document_loaded_twice_is_kept_once(spark):
    rows = [(1, sentence(1, 80)), (1, sentence(1, 80)), (2, sentence(2, 80)), (3, sentence(1, 80))]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id int, text string"), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2]


def test_linked_sets_follows_chains():
    sets = [range(0, 100), range(5, 105), range(10, 110), range(500, 510)]
    values = np.concatenate([np.array(s) for s in sets])
    assert near_duplicates.linked_sets(values, np.array([len(s) for s in sets]), 85).tolist() == [0, 0, 0, 3]


def test_repeated_passages_go_and_first_copies_stay(docs, rows):
    texts = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(docs, 50).where("doc_id IS NOT NULL").collect()}
    source = {r[0]: r[1] for r in rows}
    assert texts[7] == source[7] and texts[8] == "" and texts[11] == source[11]
    assert texts[12] == "\n".join([source[12].split("\n")[0], "two"])  # "end" follows the passage in both
    assert texts[13].count("same line here") == 1
    assert texts[9].split() == ["changed"]
    assert all(texts[i] == source[i] for i in (0, 1, 2, 3, 4, 5, 6, 10))
    assert line_dedup.drop_repeated_lines(docs, 50).count() == len(rows)
    assert line_dedup.drop_repeated_lines(docs.limit(0), 50).count() == 0


def test_exactly_the_repeated_words_go(spark):
    rng = np.random.default_rng(6)
    pool = [sentence(20 + i, 90).split() for i in range(6)]
    texts = []
    for _ in range(60):
        words = []
        for _ in range(rng.integers(1, 5)):
            low = rng.integers(0, 60)
            words += [*sentence(rng.integers(1 << 30), rng.integers(0, 20)).split(), *pool[rng.integers(6)][low: low + rng.integers(20, 90)]]
        texts.append("".join(w + rng.choice([" ", "\n"], p=[0.9, 0.1]) for w in words))
    seen, want = set(), []
    for text in texts:
        words = text.split()
        gone = set()
        for i in range(len(words) - 49):
            window = tuple(words[i: i + 50])
            gone.update(range(i, i + 50) if window in seen else ())
            seen.add(window)
        want.append([w for i, w in enumerate(words) if i not in gone])
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), 50).orderBy("doc_id").collect()
    assert [r["text"].split() for r in found] == want


def test_mix_meets_targets_to_the_word(docs, rows):
    plan = source_mixing.plan_mix(docs, (5, 2, 1), shards=4, block=64).collect()
    assert len(plan) == len(rows)
    taken = collections.Counter()
    for row in plan:
        used = sum(s["n_words"] for s in row["spans"])
        assert row["size"] == len((next(r[1] for r in rows if r[0] == row["doc_id"]) or "").encode().split()) or row["doc_id"] is None
        assert used <= 3 * row["size"]
        taken[row["source"]] += used
    for row in plan:
        assert abs(taken[row["source"]] - row["target"]) <= 1
    mixed = source_mixing.mix_sources(docs, (5, 2, 1), shards=4)
    assert sum(len(r["text"].encode().split()) for r in mixed.collect()) == sum(taken.values())
    assert source_mixing.plan_mix(docs.limit(0), (1,)).count() == 0


def test_mix_cuts_one_document_of_a_source_at_most(spark):
    texts = [(i, sentence(i, 30 + 97 * (i % 5)), "ab"[i % 2]) for i in range(60)]
    plan = source_mixing.plan_mix(spark.createDataFrame(texts, "doc_id int, text string, source string"), (3, 1), shards=4, block=64).collect()
    cut = collections.Counter(r["source"] for r in plan for s in r["spans"] if s["n_words"] < r["size"])
    assert cut and max(cut.values()) == 1 and len(plan) == 60
    assert all(s["first"] == 0 and 0 <= s["shard"] < 4 for r in plan for s in r["spans"])


def test_permutation_and_quotas():
    for n in (1, 2, 5, 64, 1000):
        assert sorted(source_mixing.permute(np.arange(n), n, 3).tolist()) == list(range(n))
    quotas = np.array([10, 0, 999, 7])
    shards = source_mixing.split_quotas(quotas, 7, 1)
    assert shards.shape == (7, 4) and (shards.sum(axis=0) == quotas).all() and np.ptp(shards.sum(axis=1)) <= 3
    assert source_mixing.target_words([10, 1000], [1, 1]) == [30, 980]


def test_fingerprints_follow_edits():
    text = sentence(8, 2000)
    half = text[: len(text) // 2] + sentence(9, 1000)
    prints = fuzzy_hash.fingerprints(pa.array([text, text, half, sentence(10, 2000), "", None]))
    near = fuzzy_hash.likeness_of([prints[0]] * 4 + [prints[4]] * 2, [*prints[1:5], prints[5], prints[0]])
    assert prints[0] == prints[1] and near[0] == 1 and 0.3 < near[1] < 0.7 and near[2] < 0.15 and near[3:].tolist() == [0, 1, 0]


def test_common_subsequence_matches_table():
    rng = np.random.default_rng(1)
    pairs = [["".join(rng.choice(["AA", "AB", "BA"], rng.integers(0, 65))) for _ in range(2)] for _ in range(50)]
    for (a, b), got in zip(pairs, fuzzy_hash.signature_likeness(*map(list, zip(*pairs)))):
        x, y = ([s[i:i + 2] for i in range(0, len(s), 2)] for s in (a, b))
        table = np.zeros((len(x) + 1, len(y) + 1), int)
        for i in range(len(x)):
            for j in range(len(y)):
                table[i + 1, j + 1] = table[i, j] + 1 if x[i] == y[j] else max(table[i, j + 1], table[i + 1, j])
        assert got == pytest.approx(2 * table[-1, -1] / max(1, len(x) + len(y)))


def test_url_rules(spark):
    urls = ["http://A.shop.example.org/x/1?q#f", "no scheme", None, "https://example.net", "ftp://sub.example.net/b/c"] + [
        f"http://{h}.example.{t}/{p}/{i}" for i, (h, t, p) in enumerate((h, t, p) for h in "ab" for t in ("net", "org") for p in ("x", "y"))] * 5
    urls += [f"http://{h}.example.net/{p}/{i}" for i in range(50) for h in "ab" for p in ("x", "y")]  # unlisted pages are few
    listed = [url_rules.ListedRule("allow", "net"), url_rules.ListedRule("block", "example.net", "/x/")]
    found = url_rules.judge_urls(spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "id int, url string"), listed).orderBy("id").collect()
    assert [(r["host"], r["path"]) for r in found[:5]] == [
        ("a.shop.example.org", "/x/1"), ("", ""), ("", ""), ("example.net", ""), ("sub.example.net", "/b/c")]
    assert found[4]["rule"] == "net/" and found[3]["rule"] is None and len(found) == len(urls)
    for r in found[5:]:
        assert r["verdict"] == ("block" if "/x/" in r["path"] else "allow")
        assert (r["rule"] is None) == (".org" in r["host"])


def test_mined_url_rules_leave_ordinary_pages_alone(spark):
    urls = [f"http://{host}/{path}/{i}" for i in range(20) for host, path in (
        ("a.example.com", "en"), ("b.example.com", "de"), ("c.example.org", "en"), ("d.example.org", "de"), ("e.example.net", "en"))]
    listed = [url_rules.ListedRule("allow", "com"), url_rules.ListedRule("block", "example.com", "/en/")]
    found = url_rules.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), listed).collect()
    assert {r["host"] for r in found if r["verdict"] == "block"} == {"a.example.com"} and len(found) == len(urls)


def test_language_model_scores(spark, docs, rows):
    learn = docs.where("doc_id % 2 = 0 AND doc_id IS NOT NULL")
    counts = collections.Counter(w for r in rows if r[0] is not None and r[0] % 2 == 0 for w in [*words_of(r[1]), None])
    total, different = sum(counts.values()), len(counts)
    found = language_model.score_corpus(docs.select("doc_id", "text"), learn).collect()
    assert len(found) == len(rows)
    for r in found:
        if r["doc_id"] is not None:
            tokens = [*words_of(next(x[1] for x in rows if x[0] == r["doc_id"])), None]
            want = sum(np.log10((counts[w] + 1) / (total + different + 1)) for w in tokens)
            assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
            assert r["base_score"] == pytest.approx(want) and r["score"] < 0


def test_unit_probabilities_add_up():
    a, b, norm = language_model.LogBilinear.start(np.arange(language_model.UNITS)).tables()
    assert np.exp(a[3] + b[5] - norm[3, 5]).sum() == pytest.approx(1, abs=1e-4)


needs_vocabulary = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@needs_vocabulary
def test_tokens_match_the_tokenizers_library(spark, docs, rows):
    from tokenizers import Tokenizer

    path = bpe.tokenizer_path("byte_bpe_50k.json")
    library, codec = Tokenizer.from_file(path), bpe.BytePairCodec(path)
    rng = np.random.default_rng(4)
    parts = ["a", "aaaa", " ", "  ", "\n", " \n ", "'s", "the", " the", "é", "日本", "123", "%%%", "<|endoftext|>", "ing", "\x00"]
    for _ in range(500):
        text = "".join(rng.choice(parts, rng.integers(0, 10)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert codec.encode(text) == ids and codec.decode(ids) == library.decode(ids, skip_special_tokens=False)
    want = sorted((r[0] is not None, r[0] or 0, library.encode(r[1] or "", add_special_tokens=False).ids) for r in rows)
    got = docs.select("doc_id", bpe.encode_text("text", path).alias("ids")).collect()
    assert sorted((r["doc_id"] is not None, r["doc_id"] or 0, r["ids"]) for r in got) == want

    dataset = token_files.write_token_files(docs, work_dir(spark, "tokens"), path, end_id=2, parts=3)
    back = token_files.read_token_documents(spark, dataset).collect()
    crcs = sorted(zlib.crc32(np.array([*ids, 2], "<u4").tobytes()) for _, _, ids in want)
    assert sorted(r["ids_crc32"] for r in back) == crcs
    back.sort(key=lambda r: r["start"])
    assert [r["start"] for r in back] == np.cumsum([0, *(r["n_tokens"] for r in back)])[:-1].tolist()
    assert [r["doc_id"] or -1 for r in back] == sorted(r["doc_id"] or -1 for r in back)


def test_pages_with_many_common_segments(spark):
    deep = "/".join(f"part{chr(97 + i)}" for i in range(26))
    urls = [f"http://deep.example.com/{deep}/{'en' if i % 2 else 'fr'}/{chr(97 + i % 7)}" for i in range(300)]
    urls += [f"http://other.example.net/{deep}/en/{i}" for i in range(5)] + [None, ""]
    listed = [url_rules.ListedRule("block", "example.com", f"/{deep}/en/"), url_rules.ListedRule("allow", "example.com")]
    found = url_rules.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), listed).collect()
    verdicts = collections.Counter((r["host"], r["verdict"]) for r in found)
    assert verdicts == {("deep.example.com", "block"): 150, ("deep.example.com", "allow"): 150, ("other.example.net", "block"): 5, ("", "allow"): 2}


def test_url_rules_without_pages(spark):
    found = url_rules.judge_urls(spark.createDataFrame([], "url string, verdict int"), [url_rules.ListedRule("block", "com")])
    assert found.columns == ["url", "host", "path", "rule", "verdict"] and found.count() == 0
