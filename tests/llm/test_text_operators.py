"""Each text operator against a brute-force version, on small rows made up for the tests."""

from __future__ import annotations

import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tablecare.llm import (chat, components, graph_index, jobs, main_text, mixing, packing, quality, repeats,
                           simhash, surrogates, tokens)

RNG = random.Random(7)
WORDS = "the of and to river stone Bright walking under seven lamp paper, house. Élan naïve straße don't 42 x1".split()


def prose(n: int) -> str:
    return " ".join(RNG.choice(WORDS) + RNG.choice(["", "", "", "s", "ing"]) for _ in range(n))


PASSAGE = prose(40)
TEXTS = [prose(120), PASSAGE, prose(30) + PASSAGE + prose(30), None, "", " \n\t ", "ab " * 200, "a" * 350,
         "é" * 80 + PASSAGE, PASSAGE, "one", "One TWO three", "one two three", "日本語のテキスト" * 30,
         "<|endoftext|> A<|endoftext|>b <|EndOfText|>", prose(3000), "line one\nline one\n\nline one"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a repeated row, and columns named like those that operators add."""
    rows = [(i, t, "en", "k", 1, 2.0) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, row int, rate double"
                                 ).repartition(3)


@pytest.fixture(scope="module")
def tokenizer_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_token_ids_of_a_slice_in_small_groups(tokenizer_path, monkeypatch):
    import numpy as np
    import pyarrow as pa
    from tokenizers import Tokenizer
    monkeypatch.setattr(tokens, "GROUP_BYTES", 16)
    monkeypatch.setattr(tokens, "REMEMBERED", 4)
    texts = ["Don't stop... 'tis", None, "", "  a\tb \n", "E\u0301t\u00c9 <|endoftext|> X", "a\x1fb \u2003 c.,", "word " * 50]
    whole = Tokenizer.from_file(tokenizer_path)
    got = tokens.token_ids(pa.array(["before", *texts, "after"]).slice(1, len(texts)), tokenizer_path)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == [
        whole.encode(text or "", add_special_tokens=False).ids for text in texts]


def test_words_given_to_the_model_alone_keep_their_ids(tokenizer_path):
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(tokenizer_path)
    encoder = tokens.PieceEncoder(tokenizer_path, tuple)
    assert encoder.plain("\u00e9t\u00e9") and not encoder.plain("\u00c9t\u00e9")
    letters = [chr(c) for c in range(0xC0, 0x100)]
    pieces = [w + end for c in letters for w in (c, "ab" + c, c + "la" + c, "a" * 300 + c) for end in ("", ".", "',", "!?>", "\u0301")]
    assert encoder.measures([p.encode() for p in pieces]) == [
        tuple(whole.encode(p, add_special_tokens=False).ids) for p in pieces]


def test_token_counts_equal_the_library(docs, tokenizer_path):
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(tokenizer_path)
    got = by_id(tokens.with_token_counts(docs, tokenizer_path, context_tokens=100))
    for i, text in enumerate(TEXTS):
        n = len(whole.encode(text or "", add_special_tokens=False).ids)
        assert (got[i]["n_tokens"], got[i]["over_limit"]) == (n, n > 100), text
        assert got[i]["n_bytes"] == len((text or "").encode())


def test_repeated_strings_equal_a_scan(docs):
    got, seen = by_id(repeats.remove_repeats(docs, threshold=100)), set()
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        covered = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                covered[at:at + 100] = True
            seen.add(data[at:at + 100])
        kept = np.frombuffer(data, np.uint8)[~covered].tobytes()
        runs = int((np.diff(covered.astype(int), prepend=0) == 1).sum())
        assert (bytes(got[i]["kept"]), got[i]["n_spans"]) == (kept, runs), i


def test_long_texts_are_hashed_in_stretches(monkeypatch):
    monkeypatch.setattr(repeats, "_STRETCH", 1000)
    repeats._tables.cache_clear()
    text = prose(2000).encode()
    rows = repeats.anchors(text, 100)
    starts = sorted(s for r in rows for s in range(r[2], r[2] + r[3] - 99))
    repeats._tables.cache_clear()
    assert starts == list(range(len(text) - 99))


def fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(docs):
    got = by_id(simhash.near_duplicate_groups(docs))
    prints = [fingerprint(t) for t in TEXTS]
    assert [got[i]["fingerprint"] % (1 << 64) for i in range(len(TEXTS))] == prints
    label = list(range(len(TEXTS)))
    for _ in label:
        label = [min(label[j] for j, y in enumerate(prints) if (x ^ y).bit_count() <= 2) for x in prints]
    assert [got[i]["component_id"] for i in range(len(TEXTS))] == label
    kept = simhash.keep_first_of_group(docs.union(docs), simhash.near_duplicate_groups(docs.union(docs)))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(label))


@pytest.mark.parametrize("crowded", [0, 32])
def test_links_join_all_near_fingerprints(spark, monkeypatch, crowded):
    """Both ways of linking, for calm and for crowded bit blocks, give the same groups."""
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    values = {RNG.getrandbits(63) for _ in range(20)}
    for v in list(values):
        for _ in range(12):
            values.add(v := v ^ (1 << RNG.randrange(63)) ^ (RNG.random() < .5) * (1 << RNG.randrange(63)))
    values = sorted(values)
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fp long"), 2)
    got = {r["node"]: r["component"] for r in components.component_labels(links).collect()}
    label = {v: v for v in values}
    while True:
        new = {v: min(label[w] for w in values if (v ^ w).bit_count() <= 2) for v in values}
        if new == label:
            break
        label = new
    assert {v: got.get(v, v) for v in values} == label


def test_quality_counts_and_verdicts(spark, docs):
    got = by_id(quality.quality_verdicts(docs))
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        counts = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        assert (got[i]["n_words"], got[i]["word_chars"], got[i]["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(covered)), text
        assert got[i]["base_failed"] == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
    assert got[16]["n_dup_lines"] == 2
    clean = [(i, prose(200), "en") for i in range(40)]
    junk = [(100, " | ".join(prose(200).split()), "en"), (101, prose(200).upper().replace(" ", "!! "), None)]
    table = spark.createDataFrame(clean + junk, "doc_id long, text string, lang string")
    assert sorted(r["doc_id"] for r in quality.keep_good_documents(table).collect()) == list(range(40))


@pytest.mark.parametrize("count", [1, 29, 30])
def test_clean_texts_stay_in_rare_and_common_languages(spark, count):
    """The Polish, Greek and shouted texts are made up for the test."""
    polish = "nie jest to że się na do rzeka kamień światło siedem lampa papier, dom. Źródło pod idąc".split()
    greek = "το ποτάμι και η πέτρα είναι στο φως, επτά λάμπες. Χαρτί σπίτι κάτω από περπατώντας".split()
    rows = [(i, prose(200), "en") for i in range(40)]
    rows += [(100 + i, " ".join(RNG.choice(polish) for _ in range(300)), "pl") for i in range(count)]
    rows += [(200 + i, " ".join(RNG.choice(greek) for _ in range(300)), "el") for i in range(count)]
    junk = [(300, prose(200).upper().replace(" ", "!! "), "xx"), (301, " ".join("| 12 # 7 $ |" for _ in range(60)), None)]
    kept = quality.keep_good_documents(spark.createDataFrame(rows + junk, "doc_id long, text string, lang string"))
    assert sorted(r["doc_id"] for r in kept.collect()) == [r[0] for r in rows]


def test_packing_fills_sequences(docs, tokenizer_path):
    rows = packing.packed_documents(docs.union(docs), tokenizer_path, capacity=256).collect()
    places: dict[int, list] = {}
    for r in rows:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for taken in places.values():
        at = 0
        for offset, length in sorted(taken):
            assert offset == at
            at += length
        assert at <= 256
    assert len(places) <= -(-sum(r["length"] for r in rows) // 256) + 1
    assert Counter(r["doc_id"] for r in rows if r["piece"] == 0) == {i: 2 for i in range(len(TEXTS))}


def test_documents_migrate_between_islands(spark, monkeypatch):
    monkeypatch.setattr(packing, "ISLAND_PIECES", 100)
    lengths = [RNG.randint(1, 900) for _ in range(500)]
    rows = packing.pack(spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length long"), 1000).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(500))
    fill = Counter()
    for r in rows:
        fill[r["sequence_id"]] += r["length"]
    assert max(fill.values()) <= 1000 and len(fill) <= len(packing.evolve(lengths, 1000)) + 2 * 5  # islands


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, v) for i, v in enumerate(rng.normal(size=(600, 16)).tolist())]
    vectors += [(600 + i, vectors[0][1]) for i in range(30)]  # a crowd of equal vectors
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0, 2.0])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    found = graph_index.search(graph_index.build_index(table), table.where("vec_id % 20 = 0"), k=10).collect()
    points, hits, total = np.array([v for _, v in vectors]), 0, 0
    for q in range(0, len(vectors), 20):
        distance = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        best = np.lexsort((np.arange(len(points)), distance))[:10].tolist()
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q)
        assert [r for r, _, _ in mine] == list(range(1, 11))
        assert all(abs(s - distance[v]) < 1e-12 for _, v, s in mine)
        hits, total = hits + len({v for _, v, _ in mine} & set(best)), total + 10
    assert hits / total >= 0.9


def test_surrogates_hide_and_keep_apart(spark):
    """All personal data and secrets here are made up for the test."""
    secrets = ["anna.smith@mail.example.com", "+1 (643) 555-5742", "4111 1111 1111 1111", "10.20.30.40",
               "123-45-6789", "GB82 WEST 1234 5698 7654 32", "0123456789abcdef0123456789abcdef01234567"]
    texts = [f"Before {s}, and {s} again." for s in secrets] + ["Mrs. Anna Kowalska met Mr. John Smith.",
                                                                "Plain 1999, 2024-01-01 and v1.2.3.", None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(surrogates.replace_entities(table, "key"))
    for i, s in enumerate(secrets):
        assert s not in got[i]["text"] and len(got[i]["entities"]) == 2
        head, first, second = re.match(r"(Before )(.+), and (.+) again\.", got[i]["text"]).groups()
        assert first == second and head == "Before "
    assert got[7]["text"].startswith("Mrs. ") and "Anna" not in got[7]["text"]
    assert got[7]["text"].split()[1] in surrogates.GIVEN_NAMES["latin_female"].split()
    assert [got[i]["text"] for i in (8, 9, 10)] == texts[8:]
    many = spark.range(3000).select(F.format_string("+1 (555) %03d-%04d", F.col("id") % 1000, F.col("id")).alias("e"))
    assert many.select(surrogates.surrogate(F.col("e"), "key").alias("s")).distinct().count() == 3000


def test_names_without_title_and_later_mentions(spark):
    """The persons here are made up for the test."""
    texts = ["John Smithers came. Then Smithers's dog left.", "Mr. John Smithers came. Smithers left, Stone stayed."]
    got = by_id(surrogates.replace_entities(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key"))
    for i in (0, 1):
        assert "Smithers" not in got[i]["text"] and "John" not in got[i]["text"] and got[i]["entities"] == ["person"]
    new = got[0]["text"].split()[1]
    assert got[0]["text"].endswith(f" came. Then {new}'s dog left.")
    assert got[1]["text"].endswith(f" {new} came. {new} left, Stone stayed.")


def test_other_words_and_numbers_stay(spark):
    """The persons and card numbers here are made up for the test."""
    texts = ["Mrs. May spoke in May. May we go?", "After Mr. Will Long came, Will he stay? A Long day.", "Sent at 1700000000000.",
             "Order 9807915762804490, paid with 4417744280351547.", "My name is Priya Raman. Contact: Wei Zhang", "Mr. Stark left the stark room. Stark!"]
    got = by_id(surrogates.replace_entities(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key"))
    assert got[0]["text"].endswith(" spoke in May. May we go?") and "Mrs. May" not in got[0]["text"]
    assert got[1]["text"].endswith(" came, Will he stay? A Long day.")
    assert got[2]["text"] == texts[2] and got[2]["entities"] == []
    assert got[3]["text"].startswith("Order 9807915762804490, paid with ") and "4417744280351547" not in got[3]["text"]
    assert got[3]["entities"] == ["card"]
    assert not {"Priya", "Raman", "Wei", "Zhang"} & set(re.findall(r"\w+", got[4]["text"]))
    assert got[4]["text"].startswith("My name is ") and ". Contact: " in got[4]["text"]
    assert got[5]["text"].endswith(" left the stark room. Stark!")


def test_main_text_of_pages(spark):
    article = "<h1>Title &amp; more</h1><p>First   paragraph, with <b>bold</b> text.<p>Second one; it is longer, too.</p>"
    page = ("<html><head><title>x</title><style>p{}</style></head><body><nav><ul><li><a href='/'>Home</a></ul></nav>"
            "<div class='ad'>Buy now, really, now.</div>BODY<div id='comments'><p>I liked it, a lot.</p></div>"
            "<script>var a='<p>no</p>';</script><footer>&copy; us</footer></body></html>")
    want = "Title & more\nFirst paragraph, with bold text.\nSecond one; it is longer, too."
    pages = [page.replace("BODY", f"<article>{article}</article>"), page.replace("BODY", f"<div>{article}</div>"), None, "", "<p",
             "<p>Only this.", page.replace("BODY", f"<article>{article}</article>")[:-30]]
    table = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    got = by_id(table.withColumn("text", main_text.extract_main_text("html")), "page_id")
    assert [got[i]["text"] for i in range(7)] == [want, want, "", "", "", "Only this.", want]


@pytest.mark.parametrize("holder", ["article", "div"])
def test_main_text_keeps_what_stands_beside_the_longest_part(holder):
    long = "A long sentence, with commas, that goes on. " * 40
    page = (f"<body><nav>Menu</nav><{holder}><h1>Title</h1><p>The lead.</p><section><p>Short one.</p></section>"
            f"<div class='body'><blockquote><p>{long}</p><p>{long}</p></blockquote></div></{holder}></body>")
    assert main_text.main_text(page).split("\n") == ["Title", "The lead.", "Short one.", long.strip(), long.strip()]


def test_main_text_of_wrapped_pages():
    prose_part = "<p>First sentence, quite long.</p><p>Second sentence, longer still.</p>"
    want = ["Title", "First sentence, quite long.", "Second sentence, longer still."]
    aside = "<div class='sidebar'><p>Read this, too.</p></div>"
    comments = "<div id='comments'><article><p>I agree.</p></article></div>"
    for page in (f"<div class='page has-sidebar'><article><header class='entry-header'><h1>Title</h1></header>{prose_part}"
                 f"</article>{aside}{comments}</div>",
                 f"<div class='content-sidebar-wrap'><div><h1>Title</h1>{prose_part}</div>{aside}</div>",
                 f"<div><h1>Title</h1>{prose_part}</div><div class='related'><article><p>Other.</p></article></div>{comments}",
                 f"<article><div class='entry-header'><h1>Title</h1></div>{prose_part}{aside}</article>{comments}"):
        assert main_text.main_text(f"<body>{page}</body>").split("\n") == want


def test_ratios_decide_on_parts_that_are_named_like_other_text(monkeypatch):
    text = "A sentence about earlier work, with commas, that goes on for a while."
    page = (f"<body><article><h1>Title</h1><p>{text}</p><h2 id='search-algorithms'>Search</h2>"
            f"<section id='related-work'><p>{text}</p><p>{text}</p></section><div class='social-history'><p>{text}</p></div>"
            "<div class='related'><ul><li><a href='/x'>Read on</a></li></ul></div><div class='share'><a href='/y'>Post</a></div>"
            "<ul><li><a href='/source'>A source</a></li></ul></article></body>")
    want = ["Title", text, "Search", text, text, text, "A source"]
    assert main_text.main_text(page).split("\n") == want
    monkeypatch.setattr(main_text, "path_ratios", lambda blocks, texts: {
        b.path: float(i % 2) for i, b in enumerate(reversed(blocks))})
    assert main_text.main_text(page).split("\n") != want


def made_up_turns(n: int) -> list[tuple]:
    """Chats made up for the test: short questions, long answers."""
    out = []
    for c in range(n):
        for t in range(8):
            asks = t % 2 == 0
            out.append((c, t, "user" if asks else "assistant", prose(6) + "?" if asks else prose(60)))
    return out


def test_chat_roles_are_recovered(spark, monkeypatch):
    turns = made_up_turns(60)
    hidden = [(c, t, None if RNG.random() < 0.3 else r, x) for c, t, r, x in turns]
    schema = "conv_id long, turn long, role string, text string"
    truth = {(c, t): r for c, t, r, _ in turns}
    for block in (512, 3):  # decoded whole, and in blocks that are chained
        monkeypatch.setattr(chat, "BLOCK_TURNS", block)
        got = chat.format_chats(spark.createDataFrame(hidden, schema)).collect()
        assert len(got) == len(turns)
        assert np.mean([r["role"] == truth[r["conv_id"], r["turn"]] for r in got]) > 0.97
    one = spark.createDataFrame([(1, 0, None, "User: Hi there\nwith a line\nAssistant: Hello"), (None, None, None, None)], schema)
    rendered = [r["rendered"] for r in chat.format_chats(one).where("conv_id = 1").orderBy("part").collect()]
    assert rendered == ["<|user|>\nHi there\nwith a line<|end|>", "<|assistant|>\nHello<|end|>"]


def test_turns_with_a_role_stay_whole(spark):
    """The turns are made up for the test."""
    answer = "Here it is.\nModel: Z-10\nAnswer: it has 8 GB."
    rows = [(1, 0, "user", "Which?"), (1, 1, "assistant", answer), (1, 2, "Tool", "{}"),
            (2, 0, None, "User: a\nBot: b"), (2, 0, None, "User: a\nBot: b")]
    got = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [(r["role"], r["rendered"]) for r in got if r["conv_id"] == 1 and r["turn"] == 1] == [
        ("assistant", f"<|assistant|>\n{answer}<|end|>")]
    assert [(r["role"], r["recovered"]) for r in got if r["turn"] == 2] == [("tool", False)]
    assert [r["role"] for r in got if r["conv_id"] == 2] == ["user", "assistant"] * 2


def test_viterbi_path_is_the_best_of_all():
    model = chat.RoleModel([(None, "user", 5), ("user", "assistant", 9), ("assistant", "user", 7)],
                           [("user", 3, 6), ("assistant", 10, 8), ("system", 12, 2)])
    for _ in range(20):
        looks = [RNG.randrange(16) for _ in range(5)]
        shown = model.emissions([RNG.choice([None, None, "user"]) for _ in looks], looks)

        def score(path):
            return model.starts[path[0]] + sum(shown[i, s] for i, s in enumerate(path)) + sum(
                model.moves[a, b] for a, b in zip(path, path[1:]))
        best = max(itertools.product(range(3), repeat=5), key=score)
        assert score(model.path(shown, None, None)) == pytest.approx(score(best))


def test_mixing_meets_targets(spark):
    rows = [(i, prose(80) + (" rotten vile" if i % 5 == 0 else ""), 1, int(i % 5 == 0)) for i in range(400)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, None), (999, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q, t) for i, _, q, t in rows[:200]] + [(None, 1, None)],
                                   "doc_id long, quality int, toxic int")
    got = mixing.mixing_rates(docs, labels, {"good": 0.9, "toxic": 0.1}).collect()
    held_out = [r for r in got if r["doc_id"] is not None and 200 <= r["doc_id"] < 400]
    assert np.mean([(r["domain"] == "toxic") == (r["doc_id"] % 5 == 0) for r in held_out]) > 0.97
    assert all(r["rate"] >= 0 for r in got)
    mass = {d: sum(r["rate"] * r["tokens"] * r["posterior"][d] for r in got) for d in ("good", "toxic")}
    assert abs(mass["toxic"] / sum(mass.values()) - 0.1) < 0.02
    assert mixing.mix_documents(docs, labels, {"good": 1.0}).where("doc_id % 5 = 0").count() == 0


def test_rare_toxic_documents_go_and_clean_ones_keep_their_rate(spark):
    """Texts and labels are made up for the test; some labels are wrong on purpose."""
    docs = spark.createDataFrame([(i, prose(80) + (" rotten vile" if i % 50 == 0 else "")) for i in range(2000)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, int(i % 50 == 0 or i % 60 == 7)) for i in range(1500)],
                                   "doc_id long, quality int, toxic int")
    for r in mixing.mixing_rates(docs, labels, jobs.TARGETS).collect():
        assert r["rate"] == 0 if r["doc_id"] % 50 == 0 else abs(r["rate"] - 1) < 0.05


def test_mixing_learns_a_wide_vocabulary(spark):
    """Insults are made up for the test; each stands in one of thirty toxic texts."""
    docs = spark.createDataFrame([(i, prose(80) + (f" vile{'abcdef'[i // 5 % 6]}{'vwxyz'[i // 30 % 5]}" if i % 5 == 0 else ""))
                                  for i in range(2400)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(1800)], "doc_id long, quality int, toxic int")
    got = mixing.mixing_rates(docs, labels, jobs.TARGETS).where("doc_id >= 1800").collect()
    assert np.mean([(r["rate"] == 0) == (r["doc_id"] % 5 == 0) for r in got]) > 0.97


def test_written_mix_meets_targets(spark):
    """Labels are made up for the test; good texts keep their tokens, poor ones need a rate of about 0.4."""
    docs = spark.createDataFrame([(i, prose(80) + (" dull" if i % 2 else "")) for i in range(2000)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(600)], "doc_id long, quality int, toxic int")
    written = mixing.mix_documents(docs, labels, {"good": 0.7, "poor": 0.3})
    poor = written.where("doc_id % 2 = 1").count() / written.count()
    assert abs(poor - 0.3) < 0.03


@pytest.mark.parametrize("targets", [[0.80, 0.15, 0.05], [0.97, 0.03, 0.0], [0.3, 0.1, 0.6]])
def test_rates_meet_targets(spark, targets):
    rng = np.random.default_rng(5)
    posterior = rng.dirichlet([0.3, 0.1, 0.05], 3000)
    posterior[posterior < 0.05] = 0
    posterior /= posterior.sum(axis=1, keepdims=True)
    size = rng.integers(1, 500, 3000)
    weighted = spark.createDataFrame([(p.tolist(), int(n)) for p, n in zip(posterior, size)],
                                     "posterior array<double>, tokens long").cache()
    moves = mixing.fit_rates(weighted, targets, tolerance=1e-4)
    rate = np.array([r[0] for r in weighted.select(mixing.rate_column(moves)).collect()])
    totals, before = (size * rate) @ posterior, size @ posterior
    wanted = before[np.argmax(targets)] / max(targets) * np.array(targets)
    used = np.array(targets) > 0
    assert (rate >= 0).all()
    assert (np.abs(totals - wanted) <= 0.01 * wanted)[used].all()
    exact = 1 + posterior @ np.linalg.solve((posterior.T * size) @ posterior, wanted - before)
    if (exact > 0.1).all():  # no step meets the bound at zero, so the result has a closed form
        assert np.abs(rate - exact).max() < 0.001


def test_mixing_counts_tokens_of_scripts_without_spaces(docs, tokenizer_path):
    labels = docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    got = by_id(mixing.mixing_rates(docs, labels, {"good": 1.0}, tokenizer_path=tokenizer_path))
    want = by_id(tokens.with_token_counts(docs, tokenizer_path))
    assert {i: r["tokens"] for i, r in got.items()} == {i: r["n_tokens"] for i, r in want.items()}
    assert got[13]["tokens"] > 30


def test_empty_tables(spark, docs, tokenizer_path):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    chats = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    for result in (tokens.with_token_counts(none, tokenizer_path), repeats.remove_repeats(none),
                   simhash.near_duplicate_groups(none), quality.quality_verdicts(none),
                   quality.keep_good_documents(none), packing.packed_documents(none, tokenizer_path),
                   surrogates.replace_entities(none, "k"), mixing.mixing_rates(none, labels, {"good": 1.0}),
                   graph_index.search(graph_index.build_index(vectors), vectors), chat.format_chats(chats)):
        assert result.count() == 0
