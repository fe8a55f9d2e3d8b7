"""Corpus operators against plain-Python versions, on small rows made up here."""

import collections
import math
import random
import re
import tracemalloc
import zlib

import numpy as np
import pandas as pd
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketry.llm import (
    language_id, near_duplicates, packing, quality_network, repeat_removal, rule_lists, source_mix, token_store,
    tokenizing, tool_calls, topk_search,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, size int, score string"


def sentence(rng, n):
    return " ".join("".join(rng.choice("abcdeghilmnorst") for _ in range(rng.randint(1, 7))) for _ in range(n))


def texts():
    """Invented texts: copies, near copies, a shared passage, long, periodic, empty and missing ones."""
    rng = random.Random(5)
    base = [sentence(rng, n) for n in (120, 120, 90, 60, 4, 1, 3000)]
    near = base[0].split(" ")
    near[60] = "changed"
    shared = sentence(rng, 60)
    return [
        *base, base[0], base[0], " ".join(near), "one " + shared + " two", "three " + shared, base[1].upper(),
        "a" * 450, "ab " * 200, "", None, "  \n\t ", "é" * 150, "x\n\nx\nx  y\x0bz",
        "a\n\nb\n\nc", "a b\n \n\t\n \na b\n\x0b\n\x0b\na b\r\na b", "İx ß 12,5 <|endoftext|> 日本",
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, [None, "a", "b"][i % 3], 1, "s") for i, t in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[0], rows[3]], SCHEMA).persist()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    words = WORD.findall((text or "").translate(lower))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(docs, no_docs):
    rows = docs.collect()
    sets = {r.doc_id: shingles(r.text) for r in rows}
    root = {i: i for i in sets}
    for _ in root:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    want = sorted((r.doc_id, len(sets[r.doc_id]), root[r.doc_id], root[r.doc_id] == r.doc_id) for r in rows)
    assert sorted(map(tuple, near_duplicates.near_duplicate_groups(docs).collect())) == want
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted({w[0] for w in want if w[3]})
    assert near_duplicates.near_duplicate_groups(no_docs).count() == 0


def test_sketches_lose_fewer_pairs_than_bands():
    bits, samples, alike = near_duplicates.SKETCH_BITS, near_duplicates.SAMPLES, 0.75
    # odd[k]: probability that k bits differ after each differing value has flipped one bit in both sketches
    odd, k, differing = np.eye(1, bits + 1)[0], np.arange(bits + 1), np.zeros(bits + 1)
    for d in range(samples + 1):
        differing += math.comb(samples, d) * (1 - alike) ** d * alike ** (samples - d) * odd
        for _ in range(2):
            odd = np.append(0, (odd * (bits - k) / bits)[:-1]) + np.append((odd * k / bits)[1:], 0)
    lost = differing[near_duplicates.largest_difference(alike - near_duplicates.MARGIN) + 1 :].sum()
    assert lost < (1 - alike**near_duplicates.BAND_SAMPLES) ** near_duplicates.BANDS


def cut_by_hand(texts, length):
    starts = collections.Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = {k for i in range(len(t) - length + 1) if starts[t[i : i + length]] > 1 for k in range(i, i + length)}
        yield bytes(b for i, b in enumerate(t) if i not in gone), sum(i - 1 not in gone for i in gone)


@pytest.mark.parametrize("limit", [2_000_000, 400])
def test_repeats_match_every_window(docs, no_docs, monkeypatch, limit):
    # a low limit sends windows through the path for very common seeds
    shared = repeat_removal.merge_and_compare
    def lowered(length):
        run = shared(length)
        def inner(frames):
            repeat_removal.WINDOWS_AT_ONCE = limit
            yield from run(frames)
        return inner
    monkeypatch.setattr(repeat_removal, "merge_and_compare", lowered)
    rows = docs.collect()
    cut = cut_by_hand([(r.text or "").encode() for r in rows], 200)
    want = sorted((r.doc_id, kept, spans) for r, (kept, spans) in zip(rows, cut))
    found = repeat_removal.find_repeats(docs).collect()
    assert sorted((r.doc_id, bytes(r.kept), len(r.removed)) for r in found) == want
    assert repeat_removal.drop_repeats(docs).columns == docs.columns
    assert repeat_removal.find_repeats(no_docs).count() == 0


@pytest.mark.parametrize("limit", [2_000_000, 400])
def test_spans_do_not_multiply_with_their_places(monkeypatch, limit):
    monkeypatch.setattr(repeat_removal, "WINDOWS_AT_ONCE", limit)
    passage = sentence(random.Random(9), 150).encode()
    _, start, windows, behind, _ = repeat_removal.anchors([passage], 200)

    def spans(n):
        frame = pd.DataFrame({
            "row_key": range(n), "text": [zstandard.compress(passage)] * n, "spans": [(start << 24) | (windows << 12) | behind] * n,
        })
        judged = repeat_removal.merge_and_compare(200)(repeat_removal.sorted_runs(200, 1)(iter([frame])))
        return sum(int(part["end"].notna().sum()) for part in judged)

    assert spans(300) == spans(3) > 0


def test_merge_runs_is_a_sort():
    rng = random.Random(1)
    words = [bytes(rng.choice(b"ab") for _ in range(rng.randint(1, 12))) for _ in range(300)]
    runs = [sorted((w, b"", [(0, 0)]) for w in words[k::7]) for k in range(7)]
    merged = list(repeat_removal.merge_runs([repeat_removal.read_run(repeat_removal.write_run(r)) for r in runs]))
    assert [s[0] for _, s in merged] == sorted(words)
    assert all(n == repeat_removal.shared_prefix(a[0], b[0], 0) for (_, a), (n, b) in zip(merged, merged[1:]))


def test_mix_meets_targets(spark, docs, no_docs):
    rows = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 10 < 6, "hot").when(F.col("id") % 10 < 8, "mid").alias("source"),
        F.repeat(F.lit("w "), (F.col("id") % 9).cast("int")).alias("text"),
    )
    found = source_mix.mix_sources(rows).join(rows.select("doc_id", "source"), "doc_id").collect()
    taken, targets = collections.Counter(), {}
    for r in found:
        assert r.taken in {r["size"] * k for k in range(4)}
        taken[r.source] += r.taken
        targets[r.source] = r.target
    assert sum(targets.values()) == pytest.approx(sum(r["size"] for r in found))
    assert all(abs(taken[s] - t) <= 8 for s, t in targets.items())
    assert source_mix.apply_mix(docs).columns == docs.columns
    assert source_mix.mix_sources(docs).count() == docs.count()
    assert source_mix.mix_sources(no_docs).count() == source_mix.apply_mix(no_docs).count() == 0


def test_text_statistics_and_learned_rules(spark, docs, no_docs):
    for r in rule_lists.text_statistics(docs).join(docs.select("doc_id", "text").distinct(), "doc_id").collect():
        words = WORD.findall(r.text or "")
        seen = collections.Counter(zip(words, words[1:], words[2:]))
        under = {i + k for i in range(len(words) - 2) if seen[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in (r.text or "").split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert (r.n_repeat_words, r.n_dup_lines) == (len(under), len(lines) - len(set(lines)))
    rng = random.Random(2)
    rows = [(i, " ".join(w + "$#" * (i % 4 == 0) for w in sentence(rng, 70).split())) for i in range(200)]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    labels = made.select("doc_id", F.when(F.col("doc_id") % 4 == 0, 0).otherwise(1).alias("quality"))
    judged = rule_lists.apply_quality_rules(made, labels).collect()
    assert all(r.kept == (r.doc_id % 4 != 0) for r in judged)
    assert rule_lists.apply_quality_rules(no_docs, labels).count() == 0


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=6).round(1)]) for i in range(60)]
    rows += [(60, None), (61, [float("nan")] * 6), (62, [None] * 6), (63, rows[0][1]), (None, rows[1][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    use = [(i, np.floor(256 * np.array(v, np.float32).astype(float))) for i, v in rows[:60] + rows[63:64]]
    want = []
    for i, v in use:
        if i % 10 == 0:
            best = sorted((-int(v @ w), j) for j, w in use if j != i)[:5]
            want += [(i, k, j, -s) for k, (s, j) in enumerate(best, 1)]
    assert sorted(map(tuple, topk_search.exact_top_k(table, F.col("vec_id") % 10 == 0, 5).collect())) == sorted(want)
    assert topk_search.exact_top_k(table.limit(0), F.lit(True), 5).count() == 0


def test_word_ids_equal_whole_encoding():
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        spec = tokenizing.read_tokenizer(name)
        whole = Tokenizer.from_str(spec)
        whole.encode_special_tokens = True
        for text in [t for t in texts() if t] + ["a  b \n c", "don't I'LL", "é ́x", "a\x1cb \x1c c", "tab\t x  ", "End.\nNew\n\nline\n", "a\0 b $$$._"]:
            assert tokenizing.word_ids(spec).encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_lines_add_no_words_to_remember():
    words = tokenizing.WordIds(tokenizing.read_tokenizer("word_bpe_49k.json"))
    words.encode("one two three")
    known = len(words)
    assert words.encode("three\none\ntwo").tolist() == words.encode("three one two").tolist()
    assert len(words) == known


def test_common_words_stay_when_memory_is_full(monkeypatch):
    monkeypatch.setattr(tokenizing, "MOST_WORDS", 20)
    monkeypatch.setattr(tokenizing, "COMMON_WORDS", 5)
    words = tokenizing.WordIds(tokenizing.read_tokenizer("word_bpe_49k.json"))
    text = "the of and to in " + " ".join("x" * k for k in range(1, 50))
    ids = words.encode(text).tolist()
    assert ids == words.tokenizer.encode(text, add_special_tokens=False).ids
    assert len(words) <= 20 and {"the", "of", "and", "to", "in"} <= words.keys()


def test_work_arrays_do_not_grow_with_the_batch():
    batch = pd.DataFrame({"row_key": range(400), "text": [sentence(random.Random(k), 1_000) for k in range(400)]})
    net = quality_network.train(["good", "bad"], [1, 0])
    steps = [
        lambda: [len(s) for s in near_duplicates.shingle_sets(batch["text"])],
        lambda: [len(f) for f in repeat_removal.anchor_rows(200)(iter([batch]))],
        lambda: net.scores(batch["text"].tolist()),
    ]
    for step in steps:
        tracemalloc.start()
        step()
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 40_000_000


def test_packing_covers_every_id_once(docs, no_docs):
    spec = tokenizing.read_tokenizer("word_bpe_49k.json")
    pieces = packing.pack_documents(docs, spec, end_id=1, length=256).collect()
    sizes = collections.Counter()
    for r in docs.collect():
        sizes[r.doc_id] += len(tokenizing.word_ids(spec).encode(r.text)) + 1
    packed, places = collections.Counter(), collections.defaultdict(list)
    for p in pieces:
        packed[p.doc_id] += p.length
        places[p.sequence_id].append((p.offset, p.length))
    assert packed == sizes
    for own in places.values():
        assert [o for o, _ in sorted(own)] == [sum(n for _, n in sorted(own)[:k]) for k in range(len(own))]
    assert len(places) == -(-sum(sizes.values()) // 256)
    assert packing.pack_documents(no_docs, spec, end_id=1).count() == 0


def test_related_documents_are_packed_together(spark, monkeypatch):
    # invented subjects of eight documents each, in a corpus of about 80 shards
    monkeypatch.setattr(packing, "SHARD_BYTES", 8_000)
    rng = random.Random(8)
    common = sentence(rng, 2000).split()
    rows = []
    for subject in range(100):
        own = sentence(rng, 25).split()
        rows += [(8 * subject + k, " ".join(rng.choice(own if rng.random() < 0.5 else common) for _ in range(150))) for k in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    pieces = packing.pack_documents(docs, tokenizing.read_tokenizer("word_bpe_49k.json"), end_id=1, length=1024).collect()
    assert {p.doc_id for p in pieces} == set(range(800))
    together = collections.defaultdict(set)
    for p in pieces:
        together[p.sequence_id].add(p.doc_id)
    met = {a for own in together.values() for a in own if any(a != b and a // 8 == b // 8 for b in own)}
    assert len(met) > 0.7 * 800


def test_token_store_round_trip(spark, docs, scratch):
    spec = tokenizing.read_tokenizer("byte_bpe_50k.json")
    token_store.write_token_store(docs, f"{scratch}/store", spec, end_id=2)
    start = 0
    found = token_store.read_token_store(spark, f"{scratch}/store").orderBy("start").collect()
    for r, d in zip(found, docs.orderBy("doc_id").collect(), strict=True):
        ids = [*tokenizing.word_ids(spec).encode(d.text).tolist(), 2]
        assert (r.doc_id, r.start, r.n_tokens) == (d.doc_id, start, len(ids))
        assert zlib.crc32(r.ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    ends = token_store.count_token(spark, f"{scratch}/store", 2).agg(F.sum("n")).first()[0]
    assert ends == docs.count()


def test_wavelet_matrix_lookups():
    values = np.random.default_rng(0).integers(0, 40, 1500).astype(np.uint16)
    matrix = token_store.WaveletMatrix.build(values, 6)
    assert (matrix.tokens() == values).all()
    assert [matrix.access(i) for i in range(0, 1500, 61)] == values[::61].tolist()
    for token in range(0, 64, 9):
        assert matrix.positions(token).tolist() == np.flatnonzero(values == token).tolist()
        assert matrix.count(token, 700) == (values[:700] == token).sum()


def test_quality_network_on_unseen_texts(spark, docs):
    rng = random.Random(4)
    made = [(sentence(rng, 80) if i % 2 else sentence(rng, 80).replace(" ", "%% ")) for i in range(160)]
    net = quality_network.train(made[:120], [i % 2 for i in range(120)])
    assert ((net.scores(made[120:]) > 0.5) == np.arange(40) % 2).all()
    assert np.isfinite(net.scores([None, "", "x", "y" * 50_000])).all()
    assert quality_network.train([], []).scores(["a"]) == pytest.approx(0.5, abs=0.01)
    # a long text is read to its end
    assert net.scores([made[1] * 20 + made[0] * 60])[0] < net.scores([made[1] * 80])[0]


def test_quality_scores_ignore_neighbours(monkeypatch):
    rng = random.Random(8)
    made = ["a", "", sentence(rng, 40) + "%", None, "é" * 300, "%% " * 90, sentence(rng, 900), "x" * 512, "y" * 513]
    net = quality_network.train([t or "" for t in made] * 4, [i % 2 for i in range(36)])
    alone = [net.scores([t])[0] for t in made]
    assert list(net.scores(made)) == alone
    assert list(net.scores(made[::-1])) == alone[::-1]
    # texts scored in several spans count every chunk once
    monkeypatch.setattr(quality_network, "SPAN", 3)
    assert net.scores(made) == pytest.approx(alone, abs=1e-6)


def test_languages(spark, no_docs):
    rng = random.Random(6)
    word = {"xa": "abcde", "yo": "mnopq"}
    say = lambda lang, n: " ".join("".join(rng.choice(word[lang]) for _ in range(5)) for _ in range(n))
    rows = [(lang, say(lang, 50)) for lang in word for _ in range(20)] + [(None, "zzz"), ("xa", None)]
    learned = language_id.learn_dictionaries(spark.createDataFrame(rows, "lang string, text string"))
    judge = language_id.Classifier(learned, 0.01)
    assert all(judge.classify(say(lang, n))[0] == lang for lang in word for n in (12, 30, 2000))
    assert [judge.classify(t)[0] for t in (None, "", "12 !")] == ["und"] * 3
    assert language_id.learn_dictionaries(no_docs) == {}


def test_copies_leave_a_language_its_sample(spark):
    one = spark.range(200_000).select(F.lit("xa").alias("lang"), F.lit("the same text").alias("text"))
    many = spark.range(400).select(F.lit("xa").alias("lang"), F.concat(F.lit("text "), F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")).alias("text"))
    learned = language_id.learn_dictionaries(one.unionByName(many))
    assert 40 < len(learned["xa"].splitlines()) < 120


def test_languages_learn_from_all_parts_of_texts(spark):
    # invented texts that all open with the same notice
    rows = [("xa", "notice " * 500 + f"word{chr(97 + i)} " * 5000) for i in range(20)]
    learned = language_id.learn_dictionaries(spark.createDataFrame(rows, "lang string, text string"))
    assert learned["xa"].count(b"word") > learned["xa"].count(b"notice")


def test_tool_calls(spark):
    # invented chat turns
    schema = "conv_id long, turn int, role string, content string, calls array<struct<id:string,name:string,arguments:string>>, call_id string"
    calls = [
        ("b", "open", '{"page": "@a"}'), ("a", "find", '{"n": 2, "text": "x"}'), ("c", "find", '{"text": 5}'),
        ("d", "open", "{"), ("e", "none", "{}"), ("f", "open", '{"page": "@f"}'), ("g", "find", '{"text": "q"}'), (None, None, None),
    ]
    answers = [(1, 3, "tool", f"r-{i}", None, i) for i in "abcdef"]
    rows = [(1, 2, "assistant", None, calls, None), *answers, (1, 9, "tool", "late", None, "a"), (None, None, None, None, None, None)]
    tools = {"find": {"text": ("string", True), "n": ("integer", False)}, "open": {"page": ("string", True)}}
    found = {r.call_id: r for r in tool_calls.link_tool_calls(spark.createDataFrame(rows, schema), tools).collect()}
    assert {k: r.status for k, r in found.items()} == {
        "a": "ok", "b": "ok", "c": "bad_arguments", "d": "bad_json", "e": "unknown_tool", "f": "unresolved", "g": "no_result", None: "bad_json",
    }
    assert (found["a"].level, found["b"].level) == (0, 1)
    assert found["a"].record == r'{"arguments":"{\"n\":2,\"text\":\"x\"}","id":"a","name":"find","result":"r-a"}'


def test_chats_keep_every_message(spark):
    # invented chat turns
    schema = "conv_id long, turn int, role string, content string, calls array<struct<id:string,name:string,arguments:string>>, call_id string"
    rows = [
        (1, 0, "system", "be brief", None, None), (1, 1, "user", "hello", None, None),
        (1, 2, "assistant", "wait", [("a", "find", "{}")], None), (1, 3, "tool", "found", None, "a"),
        (1, 4, "tool", "again", None, "a"), (1, 5, "tool", "lost", None, "z"), (1, 6, "tool", "nameless", None, None),
        (2, 0, "tool", "elsewhere", None, "a"), (None, None, None, None, None, None),
    ]
    found = tool_calls.format_chats(spark.createDataFrame(rows, schema), {"find": {}}).orderBy("conv_id", "turn", "level", "call_index").collect()
    assert [(r.conv_id, r.turn, r.call_id, r.status) for r in found] == [
        (None, None, None, "message"), (1, 0, None, "message"), (1, 1, None, "message"), (1, 2, None, "message"), (1, 2, "a", "ok"),
        (1, 4, "a", "repeated_result"), (1, 5, "z", "no_call"), (1, 6, None, "no_call"), (2, 0, "a", "no_call"),
    ]
    assert found[2].record == '{"content":"hello","role":"user"}'
    assert found[4].record == '{"arguments":"{}","id":"a","name":"find","result":"found"}'


def test_mixing_does_not_gather_a_source_in_one_task(spark):
    docs = spark.createDataFrame([(k, "a b " * k, "es"[k % 2]) for k in range(40)], "doc_id long, text string, source string")
    plan = source_mix.apply_mix(docs)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
