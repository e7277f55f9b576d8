"""The corpus operators against brute force, round trips and held-out accuracy, odd rows included."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from reelgraph.llm import chat, components, html_text, language, mixing, packing, quality, search, sharding, simhash, tokens
from reelgraph.llm.common import read

DOCS = "doc_id long, text string, lang string, source string, n_words string, doc string"
PROSE = "It was the best of the times and it was the worst of the times in the town. "
ODD = 1_000_000
# Made-up rows: nulls, empty texts, control strings, repeats and very long texts.
ODD_DOCS = [
    (ODD + 1, None, None, None, "x", "y"),
    (ODD + 2, "", "en", "a", "x", "y"),
    (ODD + 3, " \t\n ", "en", "a", "x", "y"),
    (ODD + 4, "one", "en", "a", "x", "y"),
    (ODD + 5, "a  b   c　\n\n  d<|endoftext|>e it's 12.5% \x1c\x85 naïve Ünder", "de", "b", "x", "y"),
    (ODD + 6, PROSE * 3000, "en", "b", "x", "y"),
    (ODD + 7, PROSE * 3, "en", "b", "x", "y"),
    (ODD + 7, PROSE * 3, "en", "b", "x", "y"),
    (ODD + 8, "word " * 5000, "fr", None, "x", "y"),
    (ODD + 9, "x\nx\n \n \ny\nx", "", "", "x", "y"),
    (None, "no id", "en", "b", "x", "y"),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD_DOCS, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="module")
def docs(spark, data_root):
    return read(spark, os.path.join(data_root, "sf0.001"), "documents").cache()


def tokenizer(name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


def by_id(rows):
    return sorted(map(tuple, rows), key=lambda r: [(x is not None, x) for x in r[:1]] + [str(r)])


def test_token_counts_equal_whole_text_encoding(odd, docs, empty):
    path, encoder = tokenizer("byte_bpe_50k.json")
    rows = odd.select("doc_id", "text").union(docs.select("doc_id", "text"))
    want = []
    for doc_id, text in rows.collect():
        n = len(encoder.encode(text or "", add_special_tokens=False))
        want.append((doc_id, len((text or "").encode()), n, n > 1024))
    assert by_id(tokens.count_tokens(rows, path).collect()) == by_id(want)
    assert tokens.count_tokens(empty, path).count() == 0


def test_packing_is_gapless_and_tight(odd, docs, empty):
    path, encoder = tokenizer("word_bpe_49k.json")
    rows = odd.select("doc_id", "text").union(docs.select("doc_id", "text")).where("doc_id is not null").repartition(11)
    packed = packing.pack(packing.token_pieces(rows, path).withColumn("ids_crc32", F.crc32("ids"))).collect()
    ids = defaultdict(list)
    for row in sorted(packed, key=lambda r: (r["doc_id"], r["piece"])):
        if row["doc_id"] != ODD + 7:  # the repeated row
            assert row["start"] == 4096 * row["piece"] == len(ids[row["doc_id"]])
            ids[row["doc_id"]] += np.frombuffer(row["ids"], "<u4").tolist()
    for doc_id, text in rows.where(F.col("doc_id") != ODD + 7).collect():
        assert ids[doc_id] == [*encoder.encode(text or "", add_special_tokens=False).ids, 1]
    # A checksum taken where the ids are known.
    assert all(row["ids_crc32"] == zlib.crc32(row["ids"]) for row in packed)
    places = defaultdict(list)
    for row in packed:
        places[row["sequence_id"]].append((row["offset"], row["length"]))
    for parts in places.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 4096
    assert len(places) <= -(-sum(r["length"] for r in packed) // 4096) * 1.05 + 1
    assert packing.pack(packing.token_pieces(empty, path)).count() == 0


def test_packing_mixes_lengths_from_all_partitions(spark, monkeypatch):
    def sequences(lengths):
        rows = spark.createDataFrame([(i, 0, n) for i, n in enumerate(lengths)], "doc_id long, piece int, length long").repartitionByRange(4, "doc_id")
        packed = packing.pack(rows).cache()
        assert packed.count() == len(lengths) and packed.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 4096
        return packed.select("sequence_id").distinct().count()

    # Long pieces lie in some partitions and the short ones that fill them up in others.
    lengths = [2500] * 3000 + [1500] * 3000
    assert sequences(lengths) <= 3060
    # Nodes of few sequences: levels keep several nodes until little is left to join.
    monkeypatch.setattr(packing, "NODE_SEQUENCES", 100)
    assert sequences(lengths) <= 3060 and sequences([2500] * 1000) == 1000


def test_joined_sequences_hold_all_ids(docs):
    path, _ = tokenizer("word_bpe_49k.json")
    packed = packing.pack(packing.token_pieces(docs, path))
    joined = packing.sequences(packed).agg(F.sum(F.octet_length("ids")), F.sum("length")).first()
    assert joined[0] == 4 * joined[1] == 4 * packed.agg(F.sum("length")).first()[0]


def chats(spark):
    mark = "<|im_end|>\n<|im_start|>assistant <\\| <\\\\| ok"
    long = [(3, i, "assistant" if i % 2 else "user", f"{i} " + "word " * (i % 90)) for i in range(700)]
    rows = [
        (1, 0, "system", "be brief"), (1, 2, "assistant", mark), (1, 1, "user", mark), (2, None, None, None),
        (2, 0, "as%0A\n%sistant", "odd role"), (2, 0, "assistant", ""), (None, 0, "assistant", "no id"),
        (3, -1, "system", "S" * 900), *long, (4, 5, "assistant", "x" * 50_000), (4, 5, "assistant", "x" * 50_000),
    ]
    return rows, spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn long, role string, text string, window string")


def test_chats_read_back_from_their_windows(spark):
    rows, turns = chats(spark)
    windows = chat.format_chats(turns).cache()
    want = []
    for conv_id in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == conv_id), key=lambda r: (r[1] is None, r[1] or 0, r[2] or "", r[3] or ""))
        every = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own)
        learnt = "".join(r[3] for r in own if r[2] == "assistant")
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        want.append((conv_id, len(own), digest(every), len(learnt), digest(learnt)))
    got = chat.chat_digests(windows).drop("formatted_chars").collect()
    assert by_id(got) == by_id(want)
    assert windows.where("conv_id = 3").count() > 5
    assert windows.where("conv_id = 3 and text like '<|im_start|>system%'").count() == windows.where("conv_id = 3").count()
    assert windows.where("conv_id = 3 and (n_context < 2 and window > 0 or tokens > 4096)").count() == 0
    assert chat.chat_digests(chat.format_chats(turns.limit(0))).count() == 0


def test_last_window_holds_each_of_its_turns_once(spark):
    # Made-up turns: a conversation of one window, and one of several that ends inside a cell.
    rows = [(1, i, "assistant" if i % 2 else "user", f"t{i}.") for i in range(3)]
    rows += [(2, i, "assistant" if i % 2 else "user", f"t{i}." + "word " * 60) for i in range(80)]
    windows = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [r["n_context"] for r in windows if r["conv_id"] == 1] == [0]
    assert sum(r["conv_id"] == 2 and r["n_context"] > 0 for r in windows) > 1
    for r in windows:
        turns = re.findall(r"t\d+\.", r["text"])
        assert len(turns) == len(set(turns))


@pytest.mark.parametrize("counted", [False, True])
def test_windows_keep_their_budget_in_real_tokens(spark, docs, counted):
    # Made-up turns: sentences in Korean, and passages of the documents in place of English ones.
    korean = ["오늘은 날씨가 좋아서 공원에서 자전거를 탔습니다. ", "저녁에는 가족과 함께 생일 잔치를 했어요! "]
    english = " ".join(r[0] for r in docs.where("lang = 'en' and length(text) > 500").orderBy("doc_id").select("text").limit(100).collect())
    rows = [(1, i, "assistant" if i % 2 else "user", korean[i % 2] * (1 + i % 7)) for i in range(300)]
    rows += [(2, i, "assistant" if i % 2 else "user", english[i * 500 : i * 500 + 300 + i % 200]) for i in range(len(english) // 500)]
    encode = tokenizer("byte_bpe_50k.json")[1].encode
    size = lambda text: len(encode(text, add_special_tokens=False).ids)
    rows = [(*r, size(f"<|im_start|>{r[2]}\n{r[3]}<|im_end|>\n")) for r in rows]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, `n.tokens` long")
    windows = chat.format_chats(turns, tokens="n.tokens") if counted else chat.format_chats(turns)
    sizes = defaultdict(list)
    for r in windows.orderBy("conv_id", "window").collect():
        sizes[r["conv_id"]].append(size(r["text"]))
    assert len(sizes[1]) > 3 and len(sizes[2]) > 3
    assert max(sizes[1] + sizes[2]) <= chat.BUDGET
    for conv_id in (1, 2) if counted else (2,):
        assert np.mean(sizes[conv_id][:-1]) > 0.8 * chat.BUDGET


def brute_quality(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed,
    )


def test_quality_counts_equal_brute_force(odd, docs, empty):
    rows = odd.select("doc_id", "text", "lang", "n_words").union(docs.select("doc_id", "text", "lang", F.lit("x")))
    got = quality.quality_report(rows).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"
    )
    assert by_id(got.collect()) == by_id((r[0], *brute_quality(r[1])) for r in rows.collect())
    assert quality.keep_good(empty).columns == empty.columns and quality.keep_good(empty).count() == 0


def test_quality_rules_keep_prose_and_drop_symbols(docs):
    # Made-up junk of unknown language: every word carries symbols.
    noisy = docs.withColumn("lang", F.lit(None).cast("string")).withColumn("text", F.regexp_replace("text", " ", "%%% &&& ")).withColumn("doc_id", -F.col("doc_id") - 1)
    verdicts = quality.quality_report(docs.union(noisy)).where("not base_failed")
    assert verdicts.where("doc_id < 0 and kept").count() == 0
    judged = verdicts.where("doc_id >= 0").agg(F.avg(F.col("kept").cast("int"))).first()[0]
    assert judged > 0.9


def test_clean_text_of_any_language_is_kept(spark, docs):
    # Made-up prose: Polish function words between invented ones, many texts labelled pl and one in a language of its own.
    rng = np.random.default_rng(5)
    common, rare = "i w na z do nie to jest o po za od".split(), [f"{a}{b}{c}" for a in "kmprst" for b in ("owa", "era", "ile") for c in ("nik", "ska", "cie", "ty")]
    prose = lambda: " ".join(str(rng.choice(common if rng.random() < 0.35 else rare)) for _ in range(300))
    rows = [(-i, prose(), "pl" if i < 40 else "xx") for i in range(1, 41)]
    found = quality.quality_report(docs.select("doc_id", "text", "lang").union(spark.createDataFrame(rows, "doc_id long, text string, lang string")))
    found = {r["doc_id"]: r for r in found.where("doc_id < 0").collect()}
    assert all(r["kept"] for r in found.values())
    assert found[-1]["word_distance"] is not None and found[-40]["word_distance"] is None


def test_short_lists_of_words_are_dropped(spark, docs):
    # Made-up menu-like lists: 150 different words, none of them common.
    rows = [(-i, " ".join(f"{a}{b}{c}" for a in "kmprs" for b in ("ettle", "arden", "icket", "umber", "older") for c in ("s", "y", "er", "ing", "ful", "man")), lang) for i, lang in ((1, "en"), (2, None))]
    found = quality.quality_report(docs.select("doc_id", "text", "lang").union(spark.createDataFrame(rows, "doc_id long, text string, lang string")))
    assert [(r["n_words"], r["base_failed"], r["kept"]) for r in found.where("doc_id < 0").collect()] == [(150, False, False)] * 2


def test_language_of_held_out_documents(docs, odd, empty):
    found = language.predict_languages(docs).join(docs, "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.9
    rows = {r["doc_id"]: r for r in language.predict_languages(odd).collect()}
    assert [rows[ODD + i]["lang_pred"] for i in (1, 2, 3)] == ["und"] * 3
    assert all(0 <= r["score"] <= 1 for r in rows.values())
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 4 == 2) for i, r in rows.items() if i is not None)
    assert language.keep_identified(empty).columns == empty.columns and language.keep_identified(empty).count() == 0


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(odd, docs, empty):
    rows = odd.select("doc_id", "text").union(docs.select("doc_id", "text")).where("doc_id is not null").collect()
    prints = [brute_fingerprint(r["text"]) for r in rows]
    root = [r["doc_id"] for r in rows]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            least = min(root[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4)
            changed |= least < root[i]
            root[i] = min(root[i], least)
    both = odd.select("doc_id", "text").union(docs.select("doc_id", "text")).where("doc_id is not null")
    want = [(r["doc_id"], f"{p:016x}", c) for r, p, c in zip(rows, prints, root, strict=True)]
    assert by_id(simhash.near_duplicates(both).collect()) == by_id(want)
    kept = simhash.keep_one_each(both.withColumn("component_id", F.lit("own")))
    assert {r["doc_id"] for r in kept.collect()} == set(root) and kept.columns[-1] == "component_id"
    assert simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("radius", [1, 4, 6])
def test_bit_sliced_links_connect_all_close_values(radius):
    rng = np.random.default_rng(radius)
    values = rng.integers(0, 2**63, 40).tolist()
    for value in values[:30] * 8:
        for bit in rng.choice(64, rng.integers(1, radius + 3), replace=False):
            value ^= 1 << int(bit)
        values.append(value)
    values = np.array(sorted({v - (v >> 63 << 64) for v in values}), np.int64)
    for buckets in (np.zeros(len(values), int), np.arange(len(values)) // 37):
        a, b = simhash.linked(values, buckets, radius)
        bits = values.view(np.uint64)
        close = (np.bitwise_count(bits[:, None] ^ bits[None, :]) <= radius) & (buckets[:, None] == buckets[None, :])
        assert groups(values, zip(*values[np.argwhere(close)].T, strict=True)) == groups(values, zip(a, b, strict=True))


def groups(nodes, links):
    """The smallest member of each node's component."""
    root = {int(n): int(n) for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(int(a)), find(int(b))
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in root}


def test_components_of_chains_stars_and_cycles(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(1, 2), (2, 3), (3, 1), (5, 5)]
    found = components.components(spark.createDataFrame(links, "a long, b long"))
    got = {r["node"]: r["root"] for r in found.collect()}
    want = groups({n for link in links for n in link}, links)
    assert got == {n: r for n, r in want.items() if n != r}


def test_shards_grow_without_moving_rows_between_old_ones(odd, docs, empty):
    rows = odd.select("doc_id", "text").union(docs.select("doc_id", "text"))
    placed = sharding.place_documents(rows).collect()
    slots = defaultdict(list)
    for r in placed:
        slots[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 24)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(24))
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in rows.collect()}
    assert all((r["size"], r["text_crc32"]) == (len(texts[r["doc_id"]]) + 8, zlib.crc32(texts[r["doc_id"]])) for r in placed)
    assert sharding.place_documents(empty).count() == 0


def test_grown_shard_is_where_one_shard_more_puts_a_document(docs):
    grown = sharding.place_documents(docs).select("doc_id", "grown_shard").collect()
    assert by_id(grown) == by_id(sharding.place_documents(docs, 25).select("doc_id", "shard").collect())


def test_weights_set_shares_and_confine_movement(spark):
    keys = spark.range(40_000)
    layout = [("r1", "a", 0, 1.0), ("r1", "a", 1, 3.0), ("r1", "b", 2, 2.0), ("r2", "c", 3, 2.0), ("r2", "c", 4, 0.0)]
    heavier = [*layout[:3], ("r2", "c", 3, 4.0), layout[4]]
    found = keys.select(sharding.shard_of(F.col("id"), layout).alias("a"), sharding.shard_of(F.col("id"), heavier).alias("b"))
    counts = {r["a"]: r["count"] for r in found.groupBy("a").count().collect()}
    assert 4 not in counts and all(abs(counts[s] / 40_000 - w / 8) < 0.02 for _, _, s, w in layout if w)
    assert found.where("a != b and b != 3").count() == 0


def test_mix_reaches_targets_with_whole_documents(docs, odd, empty):
    rows = docs.select("doc_id", "text", "source")
    found = mixing.mix_report(rows).join(rows, "doc_id").collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in found:
        assert r["size"] == len((r["text"] or "").split()) and r["taken"] <= 2 * r["size"]
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    names = sorted(sizes)
    want = mixing.targets([sizes[s] for s in names], [(3, 1, 2)[i % 3] for i in range(len(names))])
    assert [target[s] for s in names] == want and sum(want) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(abs(taken[s] - target[s]) <= 0.05 * target[s] + 5 for s in names)
    mixed = mixing.mix(odd)
    report = mixing.mix_report(odd)
    assert mixed.columns == odd.columns and report.count() == odd.count()
    assert mixed.count() == report.agg(F.sum(F.size("shards"))).first()[0]
    assert by_id(mixing.mix_report(odd).collect()) == by_id(report.collect())
    assert mixing.mix(empty).count() == mixing.mix_report(empty).count() == 0


def test_splitting_tree_keeps_quotas():
    quotas = np.array([1000, 3, 0, 250])
    parts = mixing.split_blocks(quotas, 7, np.random.default_rng(0))
    assert (parts.sum(axis=0) == quotas).all() and (parts >= 0).all()
    assert np.ptp(parts.sum(axis=1)) <= 3


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, rng.normal(size=9).astype("f4").tolist()) for i in range(400)]
    vectors += [(400 + i, vectors[i][1]) for i in range(60)]  # ties
    odd = [(1000, None), (1050, [None] * 9), (1100, [float("nan")] * 9), (1150, [float("inf")] * 9), (None, [1.0] * 9)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    ids = np.array([i for i, _ in vectors])
    whole = np.floor(256 * np.array([v for _, v in vectors], "f4").astype("f8")).astype("i8")
    want = []
    for i in np.flatnonzero(ids % 50 == 0):
        scores = whole @ whole[i]
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:5]
        want += [(ids[i], k + 1, ids[j], scores[j]) for k, j in enumerate(order)]
    assert sorted(map(tuple, search.top_products(table).collect())) == sorted(want)
    few = table.where("vec_id in (0, 1, 2)")
    assert search.top_products(few).count() == 2 and search.top_products(few.limit(0)).count() == 0


def test_pipeline_runs_on_odd_rows(spark, odd, docs, tmp_path):
    import corpus_pipeline

    # The odd rows have a language of their own, since a few very long repetitive texts would outweigh the small table's words.
    rows = odd.select("doc_id", "text", F.lit("xx").alias("lang"), "source", F.lit(1).cast("long").alias("n_chars")).union(docs)
    # A column whose name holds a dot and a backquote.
    rows.withColumn("meta.`url", F.lit("u")).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).cache()
    kept = packed.select("doc_id").distinct().count()
    assert docs.count() / 2 < kept <= docs.count() and packed.where("doc_id is null").count() == 0
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").count() == 0


PAGES = {
    "<title>t</title><p>one<p>two <b>bold</b>\n text<br>next": "one\n\ntwo bold text\nnext",
    "<div>a</div><div hidden>b</div><div style='display: none'>c</div><script>x='</p>'</script>d": "a\nd",
    "<ul><li>a<li>b<ol><li>c<li>d</ol><li>e</ul>": "- a\n- b\n   1. c\n   2. d\n- e",
    "<table><tr><th>Name<th>No<tr><td>long name<td>3</table>end": "Name       No\nlong name  3\n\nend",
    "<pre>a\n  b</pre>&lt;x&gt; &amp;": "a\n  b\n\n<x> &",
    "a < b <!-- never closed": "a < b",
    "<html><head>\n<title>t</title><meta charset=utf-8><p>text<p>more": "text\n\nmore",
    "<head><style>p {}</style> loose <b>text</b>": "loose text",
    "<div title='A hidden gem'>a</div><div data-x='display:none' class=hidden>b</div><div HIDDEN=''>c</div>": "a\nb",
    "<p style='background: url(a;display:none)'>a<p style='color: red; DISPLAY : none !important'>b": "a",
    "<div style='visibility: hidden'>a<b style='visibility: visible'>b</b></div><div hidden style='display: block'>c</div>": "b\nc",
    "so <math><semantics><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x = 1</annotation></semantics></math> holds": "so x=1 holds",
    "<svg><title>t</title><defs/><g> <path d='M0'/><text x=1>Jan</text><text>Feb <tspan>2</tspan></text></g></svg>end": "Jan\nFeb 2\nend",
    "<svg><path d='M0'><p>text": "text",
    "In <select><option>a<option selected>b</select>, <select><option disabled>c<option>d</select>.": "In b, d.",
    "<select multiple><optgroup label=g><option>a<option label=b>x</select>end": "g\na\nb\nend",
    "": "",
}


def test_pages_read_as_laid_out(spark):
    for page, text in PAGES.items():
        assert html_text.render(page) == text
    deep = "<div>" * 30_000 + "deep"
    assert html_text.render(deep) == "deep"
    table = spark.createDataFrame([(1, None, "u"), (2, "<p>x", "u"), (2, "<p>x", "u")], "page_id long, html string, text string")
    assert by_id(html_text.extract_text(table).collect()) == [(1, None), (2, "x"), (2, "x")]


def test_words_encode_as_the_tokenizer_has_them():
    encoder = packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # Made-up words with letters that change when normalized, marks at their ends and a control string.
    words = ["Ab", "ab.", "\u0130!", "\u0915\u093c.", "\u0958.", "\u03a3;", "don't.", "x'.", "a<|endoftext|>.", "a<|EndOfText|>.", "***", "b)*", "\ud55c.", "A" * 5_000]
    words += [f"{a}{b}" for a in ("gr\u00fcn", "Ete", "\u00df") for b in ("", "$$$", "7", ",", "\u0307")]
    whole = encoder.tokenizer.encode_batch(words, add_special_tokens=False)
    assert encoder.encode(words) == [np.array(found.ids, "<u4").tobytes() for found in whole]
