"""Each text operator against a direct computation over small tables that the tests build, odd rows included."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from procurelens.llm import decontaminate, direct_codes, mixing, personal_data, secret_scan, simhash, suffix_tree, token_output, toxicity, warc
from procurelens.llm.components import connected_components
from procurelens.llm.spans import listed

DOCS = "doc_id long, text string, lang string, source string, token string"
WORD = r"[^\x20\x09-\x0D]+"


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: prose, copies with one word changed, nulls, white space only, and one of very many words."""
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdeéß", k=draw.randint(1, 7))) for _ in range(400)]
    out: list[str | None] = [" ".join(draw.choices(words, k=draw.randint(1, 200))).capitalize() for _ in range(120)]
    out += [f"{t} {draw.choice(words)}" for t in out[:30]] + out[:10]
    return [*out, None, "", " \n\t", "one", "ONE", "two words", " ".join(draw.choices(words, k=60_000))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with a column whose name clashes with one the operators use, and a repeated row."""
    rows = [(i, t, [None, "en", "fr"][i % 3], [None, "a", "b", "c"][i * i % 4], "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def linked(prints: dict[int, int], radius: int) -> dict[int, int]:
    """The smallest id reachable from each, by comparing all pairs."""
    least = {i: i for i in prints}
    while True:
        new = {i: min(least[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= radius) for i in prints}
        if new == least:
            return least
        least = new


def test_near_duplicates_match_all_pairs(docs, texts):
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(texts) + 1
    prints = {r["doc_id"]: r["fingerprint"] % 2**64 for r in found}
    assert {r["doc_id"]: r["component_id"] for r in found} == linked(prints, 2)
    assert prints[texts.index("")] == 0


def test_fingerprint_by_hand():
    import xxhash

    words = "a b c a b c a".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(5)]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > 5)
    assert simhash.fingerprint(b" A b\tc a B c a\n") == expected
    assert simhash.fingerprint(b"one two") == xxhash.xxh64_intdigest("one two", 42)


def test_spans_of_a_text_with_very_many_matches(spark):
    """A made-up log of 100,000 numbers, and texts around the length at which matches are placed together."""
    from pyspark.sql import functions as F

    from procurelens.llm.spans import STRETCH, spans

    texts = [" é, ".join(str(i) for i in range(n)) + " end" for n in (0, 1, STRETCH - 1, STRETCH, STRETCH + 1, 2 * STRETCH, 100_000)]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", spans(F.col("text"), "[0-9]+").alias("found"))
    for text, places in found.collect():
        assert [tuple(p) for p in places] == [(*m.span(), m[0]) for m in re.finditer("[0-9]+", text)]


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_masks_cover_every_pair(radius):
    masks, draw = simhash.covering_masks(radius), random.Random(radius)
    for _ in range(2000):
        changed = sum(1 << bit for bit in draw.sample(range(64), radius))
        assert any(not mask & changed for mask in masks)


def test_full_buckets_lose_no_link(spark):
    """Very many fingerprints that agree on most bits are divided and still all found."""
    draw = random.Random(8)
    values = list({draw.getrandbits(10) << 3 | 0x5A00000000000001 for _ in range(600)})
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = simhash.links(simhash.buckets(prints, 2, bucket_rows=64), 2)
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert {v: found.get(v, v) for v in values} == linked({v: v for v in values}, 2)


def test_one_document_of_each_group_stays(docs, nothing):
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    groups = simhash.near_duplicates(docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({r["component_id"] for r in groups.collect()})
    assert simhash.one_of_each_group(nothing).count() == 0


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 901), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == dict.fromkeys(range(301), 0) | {900: 900, 901: 900}


def test_passages_match_all_windows(spark):
    """Made-up items and texts over few words, so that windows overlap, repeat and meet short items."""
    draw = random.Random(2)
    text = lambda n: " ".join(draw.choices(["a", "B", "cé", "1"], k=n))
    items = [(f"i{k}", text(draw.choice([0, 2, 4, 5, 9]))) for k in range(8)] + [(None, text(5)), ("i1", text(6)), ("x", None)]
    rows = [(k, text(draw.randint(0, 60)).replace(" ", draw.choice([" ", ", ", "--"])), "en", "s", "x") for k in range(80)] + [(99, None, None, None, None)]
    windows = defaultdict(set)
    word = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t))
    for item, body in items:
        words = word(body)
        for at in range(len(words) - min(4, len(words)) + 1) if words else ():
            windows[tuple(words[at : at + 4])].add(item)
    docs, table = spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id string, text string")
    found = {r["doc_id"]: r for r in decontaminate.find_passages(docs, table, window=4).collect()}
    for doc, body, *_ in rows:
        words, hit, ids = word(body), set(), set()
        for window, names in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at : at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    ids |= names
        assert (found[doc]["n_words"], found[doc]["n_hit"], found[doc]["item_ids"]) == (len(words), len(hit), sorted(ids - {None}))
    clean = decontaminate.remove_passages(docs, table, window=4, max_coverage=0.9)
    assert clean.schema == docs.schema
    assert decontaminate.find_passages(clean, table, window=4).filter("n_hit > 0").count() == 0
    assert clean.filter("text is null").count() == 1


def test_items_beyond_one_automaton_are_searched_in_parts(spark, monkeypatch):
    """Made-up items and texts over few words; several automata find and cut what a single one does."""
    draw = random.Random(6)
    text = lambda n: " ".join(draw.choices(["a", "B", "cé", "1"], k=n))
    items = spark.createDataFrame([(f"i{k}", text(n)) for k, n in enumerate([3, 5, 6, 30])], "item_id string, text string")
    docs = spark.createDataFrame([*((k, text(draw.randint(0, 40)), "en", "s", "x") for k in range(60)), (99, None, None, None, None)], DOCS)
    run = lambda: [sorted(map(tuple, t.collect()), key=str) for t in (
        decontaminate.find_passages(docs, items, window=5), decontaminate.remove_passages(docs, items, window=5, max_coverage=0.6))]
    whole = run()
    monkeypatch.setattr(decontaminate, "MAX_ITEM_BYTES", 40)
    assert len(list(decontaminate.passage_indexes(items, window=5))) > 2
    assert run() == whole


def test_no_items_leave_texts_alone(spark, docs):
    empty = spark.createDataFrame([], "item_id string, text string")
    assert sorted(decontaminate.remove_passages(docs, empty).collect(), key=str) == sorted(docs.collect(), key=str)


def targets_of(spark, sizes: dict[str | None, int]) -> dict[str | None, float]:
    sources = spark.createDataFrame([*sizes.items()], "source string, source_size long")
    return {r["source"]: r["target"] for r in mixing.targets(sources).collect()}


@pytest.mark.parametrize("longest", [2_000, 20_000])
def test_mix_meets_targets(spark, longest):
    """Sizes with a heavy tail: one document may hold a tenth of its source, and its half is what a total may be off."""
    draw = random.Random(1)
    rows = [(i, "w " * min(longest, int(draw.paretovariate(1.1) * 20)), None, draw.choice(["a", "a", "a", "b", "é", None]), "x") for i in range(12_000)]
    docs = spark.createDataFrame(rows, DOCS)
    plan = mixing.mix(docs).toPandas()
    source = {r[0]: r[3] for r in rows}
    sizes = defaultdict(int)
    for i, text, _, name, _ in rows:
        sizes[name] += len(text.split())
    expected = targets_of(spark, dict(sizes))
    assert sum(expected.values()) == pytest.approx(sum(sizes.values()))
    taken = defaultdict(int)
    for row in plan.itertuples():
        taken[source[row.doc_id]] += row.copies * row.size
        assert row.size == len(rows[row.doc_id][1].split()) and 0 <= row.copies <= 3
    for name, target in expected.items():
        assert taken[name] == pytest.approx(target, rel=0.002, abs=longest / 2 if longest > 2_000 else 0)
    again = mixing.mix(docs.repartition(7)).toPandas()
    assert again.sort_values("doc_id")["copies"].tolist() == plan.sort_values("doc_id")["copies"].tolist()


def test_targets_share_out_what_is_above_a_limit(spark):
    assert targets_of(spark, {"a": 100, "b": 10, None: 90}) == {"a": 200 - 30 - 127.5, "b": 30.0, None: 127.5}
    assert targets_of(spark, {"a": 0}) == {"a": 0.0}
    assert targets_of(spark, {}) == {}


def test_targets_of_very_many_sources(spark):
    """120,000 sources against sharing out one after the other in plain Python."""
    draw = random.Random(8)
    sizes = {f"s{i:06}": int(draw.paretovariate(0.9)) for i in range(120_000)}
    weight = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes))}
    left, free, expected = float(sum(sizes.values())), float(sum(weight.values())), {}
    for s in sorted(sizes, key=lambda s: sizes[s] / weight[s]):
        expected[s] = min(3.0 * sizes[s], left / free * weight[s])
        left, free = left - expected[s], free - weight[s]
    found = targets_of(spark, sizes)
    assert found.keys() == expected.keys() and all(found[s] == pytest.approx(expected[s]) for s in found)


def test_a_row_repeated_very_often_is_mixed(spark, monkeypatch):
    """The same row makes up most of a source; its copies stay even, and more rows than a task repeats are dealt to several."""
    monkeypatch.setattr(mixing, "REPEATS", 1000)
    others = spark.createDataFrame([(i, "w " * (i % 50), "en", "ab"[i % 2], "x") for i in range(4000)], DOCS)
    same = spark.range(30_000).selectExpr("-1L doc_id", "'one two three' text", "'en' lang", "'a' source", "'x' token")
    docs = others.unionByName(same)
    plan = mixing.mix(docs).toPandas()
    assert len(plan) == 34_000
    again = plan[plan["doc_id"] == -1]["copies"]
    assert len(again) == 30_000 and again.max() - again.min() <= 1
    for _, rows in plan.groupby("target"):
        assert (rows["copies"] * rows["size"]).sum() == pytest.approx(rows["target"].iloc[0], rel=0.002)
    taken = mixing.mixed(docs).groupBy("doc_id").count().toPandas().set_index("doc_id")["count"]
    assert taken.to_dict() == plan[plan["copies"] > 0].groupby("doc_id")["copies"].sum().to_dict()


def test_mix_of_odd_tables(spark, docs, nothing):
    assert mixing.mix(nothing).count() == 0
    assert mixing.mix(docs).count() == docs.count()
    assert mixing.mixed(docs).columns == docs.columns
    clashing = docs.withColumnsRenamed({"token": "copies", "lang": "row_hash"})
    assert mixing.mixed(clashing).columns == clashing.columns and mixing.mixed(clashing).count() == mixing.mixed(docs).count()


def test_direct_codes_read_any_place():
    draw = np.random.default_rng(3)
    for ids in (draw.integers(0, 2**32, 3000), draw.integers(0, 300, 5000), np.zeros(0, int), np.array([0]), np.array([255, 256, 65536])):
        packed = direct_codes.encode(ids)
        file = direct_codes.TokenFile(lambda n, at: packed[at : at + n], len(packed))
        assert len(file) == len(ids) and (file.tokens(0, len(ids)) == ids).all()
        for _ in range(30 * bool(len(ids))):
            first = int(draw.integers(0, len(ids)))
            n = int(draw.integers(0, len(ids) - first + 1))
            assert (file.tokens(first, n) == ids[first : first + n]).all()
        with pytest.raises(IndexError):
            file.tokens(len(ids), 1)


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_hold_the_tokenizers_ids(docs, nothing, texts, vocabulary):
    path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    tokenizer, start = Tokenizer.from_file(path), 0
    found = sorted(token_output.token_output(docs, path).collect(), key=lambda r: (r["doc_id"], r["start"]))
    for row in found:
        ids = [*tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, 2]
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert token_output.token_output(nothing, path).count() == 0


def test_words_encoded_alone_match_whole_texts():
    """Made-up strings with accents, special tokens, separators and letters whose case changes in odd ways."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = ["J̌A ﬁ İI STRASSE ß, ÉÀ.", "a,. b.. x~y ~ ~~", "don't Don'T. I'll,", "<|endoftext|> a<|startoftext|>b", "\x1c q\x85r 1st 22.", "Ǆ ΑΣ. K é, É.", "", " . ,"]
    encoder, tokenizer = token_output.WordEncoder(path), Tokenizer.from_file(path)
    for text, packed in zip(odd, encoder.encode([t.encode() for t in odd]), strict=True):
        assert np.frombuffer(packed, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_toxicity_of_unseen_texts(spark, nothing):
    """Made-up stems with changing endings stand for insults; a tenth of the labels are wrong."""
    draw = random.Random(6)
    word = lambda stem="": stem + "".join(draw.choices("aeiourst", k=draw.randint(2, 5)))
    rows, labels = [], []
    for i in range(1600):
        toxic = draw.random() < 0.3
        words = [word() for _ in range(draw.randint(3, 60))] + [word(draw.choice(["zzgr", "zzbl"]))] * toxic
        draw.shuffle(words)
        rows.append((i, " ".join(words), draw.choice(["en", "fr", None]), "s", "x"))
        labels.append((i, int(toxic != (draw.random() < 0.1))))
    docs = spark.createDataFrame([*rows, (5000, None, None, None, None), (5001, "", "en", None, None)], DOCS)
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.train(docs, known.filter("doc_id % 4 != 0"))
    judged = lambda table, model: toxicity.judged(toxicity.scores(table, model), model.thresholds)
    found = {r["doc_id"]: r for r in judged(docs, model).collect()}
    right = [(found[i]["score"] >= 0.5) == ("zz" in text) for i, text, *_ in rows if i % 4 == 0]
    assert sum(right) > 0.95 * len(right)
    assert not found[5000]["toxic"] and found[5000]["score"] == found[5001]["score"]
    kept = toxicity.without_toxic(docs, model)
    assert kept.schema == docs.schema and {r["doc_id"] for r in kept.collect()} == {i for i, r in found.items() if not r["toxic"]}
    assert judged(nothing, model).count() == 0
    assert judged(docs, toxicity.train(docs, known.filter("false"))).filter("toxic").count() == 0


def test_a_document_beyond_the_sample_is_passed_over(spark):
    """Made-up texts; the first one in the order of the sample is longer than all the words that one model learns from."""
    rows = [(i, "zzgr bad" if i % 2 else "fine day", "en", "s", "x") for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int")
    first = toxicity._known(labels).orderBy("place").first()["doc_id"]
    rows[first] = (first, "zzgr " * 5000, "en", "s", "x")
    model, learnt = toxicity.fit(spark.createDataFrame(rows, DOCS), labels, most_words=2000)
    assert len(learnt) > 100 and model.score(toxicity.hashed_words(b"zzgr bad")) > 0.5 > model.score(toxicity.hashed_words(b"fine day"))


def test_scores_match_a_plain_network():
    """Each filter at each place, one word after the other."""
    model, draw = toxicity.TextClassifier.new(), random.Random(5)
    for n in (0, 1, 2, 40):
        words = toxicity.hashed_words(" ".join(draw.choices(["a", "bé", "longer", "words"], k=n)).encode())
        vectors = [model.embedding[a] + model.embedding[b] for a, b in words]
        tops = [max(sum(float(vectors[at + i] @ kernel[i][:, f]) for i in range(len(kernel))) for at in range(len(words) - 2))
                for kernel in model.filters for f in range(kernel.shape[2])]
        plain = sum(max(0.0, top + float(b)) * float(w) for top, b, w in zip(tops, model.bias, model.output)) + model.output_bias
        assert model.score(words) == pytest.approx(1 / (1 + np.exp(-plain)), rel=1e-4)


def test_thresholds_cover_labels_outside_the_sample(spark, monkeypatch):
    """Made-up texts; a rare language has too few toxic rows in the sample for a threshold of its own, but enough in all."""
    monkeypatch.setattr(toxicity, "SAMPLE_ROWS", 200)
    rows = [(i, "zzgr bad" if i // 20 % 2 else "fine day", "en" if i % 20 else "da", "s", "x") for i in range(1200)]
    labels = spark.createDataFrame([(i, int("zz" in text)) for i, text, *_ in rows], "doc_id long, toxic int")
    model = toxicity.train(spark.createDataFrame(rows, DOCS), labels)
    assert set(model.thresholds) == {None, "en", "da"}


def test_base_scores_and_held_out_gain(spark, docs, nothing):
    from math import isclose, log10

    draw = random.Random(9)
    pairs = [" ".join(draw.choice(["new york", "los angeles", "red", "blue", "it is", "the"]) for _ in range(40)) for _ in range(200)]
    table = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(pairs)], DOCS)
    tree, words = suffix_tree.train(table.filter("doc_id < 150"))
    counts = defaultdict(int)
    for text in pairs[:150]:
        for w in [*text.split(), None]:
            counts[w] += 1
    total = sum(counts.values()) + 0.5 * (len(counts) + 1)
    for row in suffix_tree.score(table, tree, words).collect():
        tokens = [*pairs[row["doc_id"]].split(), None]
        assert isclose(row["base_score"], sum(log10((counts[w] + 0.5) / total) for w in tokens), rel_tol=1e-9)
        assert row["score"] > row["base_score"] and row["n_tokens"] == row["n_known"] == len(tokens)
    unseen = suffix_tree.score(docs, tree, words).collect()
    assert len(unseen) == docs.count() and all(r["score"] < 0 for r in unseen)
    assert suffix_tree.score(nothing, *suffix_tree.train(nothing)).count() == 0


def test_rare_contexts_are_learnt_in_a_large_corpus(spark):
    """Made-up words. Each run is seen 100 times in 600,000 tokens, and one word has two followers told apart by the word before."""
    draw = random.Random(8)
    fill = lambda n: [f"w{draw.randrange(3000)}" for _ in range(n)]
    runs = ["salt pepper", "one gate opens", "two gate closes"]
    texts = [" ".join([*fill(1000), runs[i % 3], *fill(1000)]) for i in range(300)]
    tree, words = suffix_tree.train(spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], DOCS))
    asked = ["salt pepper", "pepper salt", "one gate opens", "one gate closes"]
    found = {r["doc_id"]: r["score"] - r["base_score"] for r in suffix_tree.score(
        spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(asked)], DOCS), tree, words).collect()}
    assert found[0] > 3 and found[0] > found[1] + 3 and found[2] > found[3] + 1


class PlainTree:
    """The same tree from counts of all runs in plain Python."""

    def __init__(self, texts: list[str]):
        self.runs = defaultdict(int)
        for text in texts:
            tokens = [*text.split(), None]
            for length in range(1, suffix_tree.DEPTH + 2):
                for at in range(len(tokens) - length + 1):
                    self.runs[tuple(tokens[at : at + length])] += 1
        self.words = [w for (w, *more) in self.runs if not more]
        self.total = sum(self.runs[w,] for w in self.words) + 0.5 * (len(self.words) + 1)
        self.contexts: dict = {}
        for context in sorted((r for r, n in self.runs.items() if n >= 32 and len(r) <= suffix_tree.DEPTH), key=len):
            count = self.runs[context]
            named = {w: self.runs[*context, w] for w in self.words if self.runs.get((*context, w), 0) >= 4}
            before = {w: self.chance(context[1:], w) for w in named}
            after = {w: (n + 4 * before[w]) / (count + 4) for w, n in named.items()}
            named = {w: n for w, n in named.items() if count * (after[w] * math.log(after[w] / before[w]) - after[w] + before[w]) >= 3}
            before, after = ({w: chances[w] for w in named} for chances in (before, after))
            left, left_before = 1 - sum(after.values()), 1 - sum(before.values())
            share = left / left_before if min(left, left_before) >= 1e-9 else 1.0
            gain = sum(n * math.log(after[w] / before[w]) for w, n in named.items()) + (count - sum(named.values())) * math.log(share)
            if named and gain >= 20:
                self.contexts[context] = after, share

    def chance(self, context: tuple, word: str | None) -> float:
        if not context:
            return (self.runs.get((word,), 0) + 0.5) / self.total
        if context not in self.contexts:
            return self.chance(context[1:], word)
        after, share = self.contexts[context]
        return after[word] if word in after else share * self.chance(context[1:], word)

    def score(self, text: str) -> float:
        tokens = [*text.split(), None]
        return sum(math.log10(self.chance(tuple(tokens[max(0, i - suffix_tree.DEPTH) : i]), w)) for i, w in enumerate(tokens))


@pytest.mark.parametrize("held", [1_000_000, 12, 0])
def test_scores_match_a_plain_tree(spark, monkeypatch, held):
    """Made-up phrases with contexts of one to three words, and texts with unseen words; rows held by tasks or joined."""
    monkeypatch.setattr(suffix_tree, "HELD_KEYS", held)
    draw = random.Random(12)
    phrases = ["a b c d", "x b c e", "b c f", "a a a", "g", "h i", "i h", "d e f g h", *(f"r{i}" for i in range(30))]
    made = [" ".join(draw.choices(phrases, k=draw.randint(0, 60))) for _ in range(250)]
    plain = PlainTree(made[:200])
    assert {len(c) for c in plain.contexts} == {1, 2, 3}
    root = sum(plain.chance((), w) for w in plain.words)
    assert all(sum(plain.chance(c, w) for w in plain.words) == pytest.approx(root, abs=1e-2) for c in plain.contexts)
    asked = [*made, "new new a b new c d", "a a a a a a a", ""]
    table = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(asked)], DOCS)
    found = {r["doc_id"]: r["score"] for r in suffix_tree.score(table, *suffix_tree.train(table.filter("doc_id < 200"))).collect()}
    assert found == {i: pytest.approx(plain.score(t), rel=1e-9) for i, t in enumerate(asked)}


def test_followers_are_counted_with_few_bytes_on_disk(spark, monkeypatch):
    """Made-up words; nearly all pairs are rare, so what tasks exchange is about as long as the texts."""
    monkeypatch.setattr(suffix_tree, "COUNTED_TOKENS", 40_000)
    draw = random.Random(5)
    made = [[f"w{int(draw.random() ** 2 * 3000)}" for _ in range(1000)] for _ in range(300)]
    table = spark.createDataFrame([(i, " ".join(t), None, None, None) for i, t in enumerate(made)], DOCS)
    every = suffix_tree.KeyFilter(suffix_tree._word_counts(table))
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    written = lambda: {path: path.stat().st_size for folder in folders for path in Path(folder).rglob("shuffle_*.data")}
    before = written()
    found = suffix_tree._followers(table, 1, every, every, 300_300).toArrow().to_pylist()
    assert 0 < sum(size for path, size in written().items() if path not in before) < 14 * 300_000
    pairs = Counter(pair for t in made for pair in zip(t, [*t[1:], ""]))
    key = {w: int(suffix_tree.token_keys([w.encode()])[1][:1].view(np.int64)[0]) for w in {w for pair in pairs for w in pair}}
    expected = {(key[a], key[b]): n for (a, b), n in pairs.items() if n >= suffix_tree.LEAST_NAMED}
    assert len(found) == len(expected) > 100 and {(r["context"], r["word"]): r["n"] for r in found} == expected


def test_token_keys_tell_words_apart():
    """Made-up bytes with all kinds of white space, zeros, words around the limits of eight and 64 bytes, and empty texts."""
    draw = random.Random(4)
    texts = [bytes(draw.choices(b"abAB \t\n\v\f\r\0\x1c\xc3\xa9", k=draw.randrange(200))) for _ in range(300)]
    texts += [b"", b" ", *(b"x" * n + b" " + b"X" * n for n in (7, 8, 9, 63, 64, 65, 200)), b""]
    tokens = [[*text.lower().split(), None] for text in texts]
    starts, keys = suffix_tree.token_keys(texts)
    assert starts.tolist() == np.cumsum([0, *map(len, tokens[:-1])]).tolist()
    pairs = set(zip([t for text in tokens for t in text], keys.tolist(), strict=True))
    assert len(pairs) == len({t for t, _ in pairs}) == len({k for _, k in pairs})


def test_rare_words_are_not_rows_of_their_own(spark, monkeypatch):
    """Made-up words that no task holds: what texts ask of the tree doesn't add a row per word."""
    monkeypatch.setattr(suffix_tree, "HELD_KEYS", 0)
    table = spark.createDataFrame([(i, " ".join(f"w{i * 7 + k}" for k in range(50)), None, None, None) for i in range(200)], DOCS)
    tree, rest = suffix_tree.train(table)
    written, save = {}, suffix_tree.saved
    monkeypatch.setattr(suffix_tree, "saved", lambda df, job: written.setdefault(job, save(df, job)))
    assert all(r["n_known"] == r["n_tokens"] == 51 for r in suffix_tree.score(table, tree, rest).collect())
    assert 200 < written["asked_runs"].count() < 300


def test_bundles_give_back_every_page(spark, monkeypatch, tmp_path):
    """Frames of a few records, equal payloads, null html and urls that need escaping."""
    monkeypatch.setattr(warc, "FRAME_BYTES", 300)
    pages = [(i, f"http://host/{i}?q=a b\r\nX: y", [None, "", "<p>é</p>", "x" * 500, f"own {i}"][i % 5], 1) for i in range(60)] + [(99, None, "own 4", 1)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, bundle int")
    index = warc.write_bundles(table, f"{tmp_path}/bundles", least_revisit_bytes=1)
    found = {r["record_id"]: r for r in warc.read_records(index).collect()}
    assert len(found) == len(pages)
    first = {}
    for page, _, html, _ in pages:
        first.setdefault(html or "", page)
    for page, _, html, _ in pages:
        row, payload = found[f"<urn:page:{page}>"], (html or "").encode()
        revisit = bool(payload) and first[html] != page
        assert row["record_type"] == ("revisit" if revisit else "response") and row["payload_bytes"] == len(payload)
        assert row["payload"] is None if revisit else bytes(row["payload"]) == payload
        assert row["refers_to"] == (f"<urn:page:{first[html]}>" if revisit else None)
        assert "\n" not in row["url"]


def test_bundle_is_plain_zstandard(spark, tmp_path):
    import zstandard

    pages = spark.createDataFrame([(1, "http://host/", "hello")], "page_id long, url string, html string")
    (path,) = {r["bundle"] for r in warc.write_bundles(pages, f"{tmp_path}/plain").collect()}
    with open(path.removeprefix("file:"), "rb") as file:
        unpacked = zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
    assert unpacked.startswith(b"WARC/1.1\r\n") and unpacked.endswith(b"hello\r\n\r\n")


def spans_by_hand(text: str, kinds: dict) -> str:
    found = [(m.start(), place, kind, m.end()) for place, (kind, (pattern, keep)) in enumerate(kinds.items())
             for m in re.finditer(pattern, text, re.A) if keep(m)]
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))


def digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


def luhn(number: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
    return sum(x - 9 * (x > 9) for x in doubled) % 10 == 0


def test_personal_formats_match_plain_patterns(spark):
    """Made-up strings of digits, signs and letters that often look like addresses, cards and phone numbers."""
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) < 256 for x in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    draw = random.Random(1)
    parts = ["1", "25", "9", "a", "@", "@", ".", ".", "-", " ", "+", "(", "x.co", "é", "😀", "_", "%", "000", "12345"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 60))) for _ in range(1500)]
    texts += ["4111 1111-11111111", "a@b.c%x@c.de", "1.2.3.4.5.6.7.8", " 9" * 50_000, "a" * 100_000 + "@"]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate([*texts, None])], DOCS)
    found = personal_data.find_personal_data(docs).select("doc_id", listed({k: personal_data.F.col(k) for k in kinds}).alias("spans"))
    assert {r["doc_id"]: r["spans"] for r in found.collect()} == {i: spans_by_hand(t, kinds) for i, t in enumerate([*texts, ""])}


def test_labelers_tell_names_and_numbers(spark, nothing):
    """Made-up people and numbers."""
    yes = ["call Mr. John Smith at 555 123 4567", "phone Dr Anna Weber 030 1234 5678", "contact Mrs Emma Jones mobile 555 987 6543"]
    no = ["see page 12-34", "version 10 20", "in the year 2019-2020", "chapter 10/12"]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate((yes + no) * 20)], DOCS)
    found = personal_data.find_personal_data(docs, personal_data.train(docs)).collect()
    assert all(bool(r["number"]) == (r["doc_id"] % 7 < 3) and bool(r["name"]) == (r["doc_id"] % 7 < 3) for r in found)
    assert personal_data.train(nothing) == {}
    assert personal_data.find_personal_data(nothing, personal_data.train(docs)).count() == 0


def test_names_without_a_title(spark):
    """Made-up people; a listed given name or the words before bring them in, while places and headings stay out."""
    people = ["please call Maria Lopez today", "we met Dr. Anna Weber there", "contact Wolfram Abendroth by post", "phone Mr Thomas Bernhardinger-Li"]
    others = ["see the General Public entry", "in New York it rains", "on page The The again", "an order of North Street goods", "Red Paint is here"]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate((people + others) * 30)], DOCS)
    found = {r["doc_id"] % 9: [x["match"] for x in r["name"]] for r in personal_data.find_personal_data(docs, personal_data.train(docs)).collect()}
    assert [found[i] for i in range(9)] == [
        ["Maria Lopez"], ["Dr. Anna Weber"], ["Wolfram Abendroth"], ["Mr Thomas Bernhardinger"], [], [], [], [], []]


def test_reliability_of_labelers_is_recovered(spark):
    """Labelers of known reliability; the one that is nearly always right outweighs two that are often wrong."""
    draw, known, patterns = random.Random(2), [0.95, 0.62, 0.62, 0.8], defaultdict(int)
    for _ in range(60_000):
        truth = 1 if draw.random() < 0.35 else -1
        patterns[tuple(0 if draw.random() < 0.2 else truth if draw.random() < r else -truth for r in known)] += 1
    right, belief = personal_data.reliabilities(patterns)
    assert right == pytest.approx(known, abs=0.03)
    assert belief[-1, 1, 1, 0] < 0.5 < belief[1, -1, -1, 0]
    rows = [(list(p), [*(2 * i + (v < 0) if v else -1 for i, v in enumerate(p)), 9, 20], n) for p, n in patterns.items()]
    constant, weights = personal_data.fit(spark.createDataFrame(rows, "votes array<int>, features array<int>, count long"), 4)
    score = {tuple(p): constant + sum(weights[x] for x in places if x >= 0) for p, places, _ in rows}
    assert score[-1, 1, 1, 0] < 0 < score[1, -1, -1, 0]


def test_secrets_match_plain_patterns(spark, docs):
    """Made-up credentials and near misses."""
    kinds = {
        "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
        "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 24),
    }
    draw = random.Random(5)
    parts = ["Password", "secret", "TOKEN", "api_key", "ApiKey", "=", ":", " ", '"', "abc", "AKIA", "ABCDEFGH12345678", "deadbeef", "0123456789ab", "é", "."]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 25))) for _ in range(1500)]
    table = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate([*texts, None])], DOCS)
    found = secret_scan.find_secrets(table).select("doc_id", listed({k: personal_data.F.col(k) for k in kinds}).alias("spans"))
    assert {r["doc_id"]: r["spans"] for r in found.collect()} == {i: spans_by_hand(t, kinds) for i, t in enumerate([*texts, ""])}
    assert secret_scan.find_secrets(docs).count() == docs.count()


def test_addresses_with_long_credentials(spark):
    """Made-up credentials."""
    text = f"see https://{'u' * 150}:{'x' * 900}@host/ and http://host:80/"
    found = secret_scan.find_secrets(spark.createDataFrame([(1, text, None, None, None)], DOCS)).first()["address"]
    assert [x["match"] for x in found] == [f"://{'u' * 150}:{'x' * 900}@"]


def test_trigram_queries():
    assert secret_scan.trigram_query("AKIA[A-Z]+") == [frozenset({"aki", "kia"})]
    assert secret_scan.trigram_query("(abcd|xyz)e?") == [frozenset({"abc", "bcd"}), frozenset({"xyz"})]
    assert secret_scan.trigram_query("[0-9a-f]{24,}") == []
    assert secret_scan.trigram_query("abc|de") == []
    assert frozenset({"tok", "oke", "ken"}) in secret_scan.trigram_query(secret_scan.ASSIGN)


def test_digest_of_the_listed_spans(spark):
    """A made-up credential."""
    row = spark.createDataFrame([(1, "token=abcdefgh")], "doc_id long, text string")
    found = secret_scan.find_secrets(row).select(listed({"assign": personal_data.F.col("assign")}).alias("spans")).first()
    assert found["spans"] == "assign:0:14" and len(hashlib.sha256(found["spans"].encode()).hexdigest()) == 64
