"""The text jobs against brute force, exact round trips and held-out accuracy. All texts
and pages are made up for the tests."""

from collections import Counter
import random
import re
import time
import zlib

import numpy as np
import pytest

from costlane.llm.decontaminate import HammingIndex, benchmark_passages, without_benchmark
from costlane.llm.language import learn_languages, letter_ngrams, tell_languages
from costlane.llm.main_text import extract_main_text, main_text
from costlane.llm.mixing import mix_amounts, mixed_documents, permuted, run_order, shard_draws, source_targets
from costlane.llm.ngram_join import one_per_group, similar_groups
from costlane.llm.quality import clean_lines, kept_documents
from costlane.llm.sharding import shard_documents
from costlane.llm.token_scan import token_counts
from costlane.llm.token_store import decode_levels, encode_levels, stored_documents, token_at, tokens_at, write_tokens
from costlane.llm.tokens import TextEncoder, tokenizer_path
from costlane.llm.url_lists import judge_captures

DOCS = "doc_id long, text string, lang string, source string, n_chars long, gram long, size int"
ODD_TEXTS = [None, "", " \n\t ", "one", "é ß \x1cx", "same words here", "same words here", "Same WORDS here"]


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice("alpha beta gamma delta river stone light cloud".split()) + str(rng.randrange(40))
                    for _ in range(words)) + "."


def documents(spark, texts):
    """Rows with columns whose names the jobs also use inside."""
    return spark.createDataFrame([(i, text, None, ("a", "b", None)[i % 3], 0, 1, 1) for i, text in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [sentence(rng, rng.choice((3, 60, 120, 400))) for _ in range(60)]
    near = []
    for text in base[:12]:
        for edits in (1, 2, 6):
            words = text.split()
            for _ in range(edits):
                words[rng.randrange(len(words))] = "edited"
            near.append(" ".join(words))
    return ODD_TEXTS + base + near + base[:9] + [base[0]] * 30


def shingle_set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_similar_groups_equal_brute_force(spark, texts, width, percent):
    sets = [shingle_set(text, width) for text in texts]
    group = list(range(len(texts)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, one in enumerate(sets):
        for j in range(i):
            if one and 100 * len(one & sets[j]) >= percent * len(one | sets[j]):
                a, b = sorted((root(i), root(j)))
                group[b] = a
    expected = [(i, len(one), root(i)) for i, one in enumerate(sets)]
    assert sorted(map(tuple, similar_groups(documents(spark, texts), width, percent).collect())) == expected


def test_one_document_of_each_group_stays(spark, texts):
    docs = documents(spark, texts)
    groups = similar_groups(docs).select("component_id").distinct().count()
    kept = one_per_group(docs)
    assert kept.columns == docs.columns and kept.count() == groups


def test_quality_counts_equal_brute_force(spark, texts):
    texts = texts + ["a b c a b c a b c", "x | y | z |\nHome > News", "Good line here.\nGood line here.\n\nno end", "w " * 60]
    for row in clean_lines(documents(spark, texts)).collect():
        text, got = row.text or "", row.quality
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (got.n_words, got.word_chars, got.n_symbols, got.n_dup_lines, got.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))
        assert got.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))


def test_failed_lines_go_and_clean_text_stays(spark):
    good = "\n".join(sentence(random.Random(i), 20) for i in range(5))
    rows = documents(spark, [good, good + "\nAll rights reserved.", "Home | News | Shop | Help |\n" * 30])
    kept = {row.doc_id: row for row in kept_documents(rows).collect()}
    assert set(kept) == {0, 1} and kept[0].text == kept[1].text == good and kept[1].n_chars == len(good)


def test_clean_texts_are_not_cut(spark):
    prose = [sentence(random.Random(i), 20) for i in range(6)]
    wrapped = ("The council met on Monday to talk about the new bridge, which the town has wanted for years and\n"
               "which would carry trams, bicycles and people across the river between the old harbour and the\n"
               "market. Its plans were released under the\nname of the architect, who had drawn them\nin one summer.\n")
    hindi = "नदी के किनारे एक छोटा सा गाँव था जहाँ लोग खेती करते थे और शाम को साथ बैठते थे।"
    urdu = "دریا کے کنارے ایک چھوٹا سا گاؤں تھا جہاں لوگ کھیتی کرتے تھے۔"
    thai = "หมู่บ้านเล็กแห่งหนึ่งตั้งอยู่ริมแม่น้ำ ผู้คนทำนาและนั่งคุยกันในตอนเย็น"
    whole = [" ".join(prose[:3] + ["They wrote a privacy policy, licensed under the old rules."] + prose[3:]),
             wrapped + "\n".join(prose), *("\n".join(" ".join(random.Random(i).sample(line[:-1].split(), 10)) + line[-1] for i in range(9)) for line in (hindi, urdu)),
             "\n".join(f"{i} {thai}" for i in range(9)) + "\nทุกวัน"]
    notices = ["© 2020 Example Ltd. All rights reserved.", "This work is licensed under the GNU General Public License, version 3.",
               "Licensed under CC BY-NC 4.0.", "Please enable JavaScript to view this page.", "Read our privacy policy.", "Contact us"]
    rows = {row.doc_id: row.quality for row in clean_lines(
        documents(spark, whole + ["\n".join([*prose, *notices])]), count_unspaced=True).collect()}
    assert [rows[i].clean_text for i in range(len(whole))] == whole
    assert rows[len(whole)].clean_text == "\n".join(prose)
    assert all(rows[i].kept and not rows[i].lost_chars for i in range(len(whole)))


def test_short_sentences_stay_and_crowded_lines_go(spark):
    prose = "\n".join(sentence(random.Random(i), 20) for i in range(6))
    short = ["No.", "Why?", "As.", '"Well..."', "(See p. 3.)", "«Non !»", "他说:“好。”"]
    crowded = ["*** ### ***", "Chapter 1 .......... 17.", "a*** b### c%%%."]
    row = clean_lines(documents(spark, ["\n".join([prose, *short, *crowded])])).first()
    assert row.quality.clean_text == "\n".join([prose, *short])


def test_words_count_in_every_script_unless_told_otherwise(spark):
    chinese = documents(spark, ["".join(f"第{i}个村庄在河边，人们在那里种田。" for i in range(30))])
    for count_unspaced in (False, True):
        judged = clean_lines(chinese, count_unspaced).first().quality
        assert (judged.n_words, judged.base_failed, judged.kept) == (1, not count_unspaced, count_unspaced)


def test_benchmark_items_are_found(spark):
    rng = random.Random(1)
    items = [sentence(rng, n) for n in (14, 30, 59)] + [None, "", "two words"]
    edited = items[2].split()
    edited[0] = "changed"
    clean = [sentence(rng, 300) for _ in range(5)]
    texts = [clean[0] + "\n" + items[0].upper() + " " + clean[1], items[1], " ".join(edited) + " " + clean[2], clean[3],
             None, "", "it has two words in it", "Two words!", " ".join(items[1].split()[:10]) + " " + clean[4]]
    benchmark = spark.createDataFrame(list(enumerate(items)) + [(1, items[1])], "item_id long, text string")
    found = benchmark_passages(documents(spark, texts), benchmark)
    assert sorted((row.doc_id, row.item_id) for row in found.collect()) == [(0, 0), (1, 1), (2, 2), (7, 5)]
    kept = without_benchmark(documents(spark, texts), benchmark)
    assert sorted(row.doc_id for row in kept.collect()) == [3, 4, 5, 6, 8]
    assert benchmark_passages(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_edited_and_shortened_items_are_all_found(spark):
    rng = random.Random(8)
    made_up = lambda n: [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]
    items = [made_up(rng.randrange(40, 60)) for _ in range(200)]
    texts = [" ".join(item[: -(-4 * (len(item) - 4) // 5) + 4]) for item in items]
    for item in items:
        start, changed = rng.randrange(200), [*item]
        changed[0] = changed[-1] = "edited"
        around = made_up(300)
        texts.append(" ".join(around[:start] + changed + around[start:]))
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = benchmark_passages(documents(spark, texts), benchmark).collect()
    assert sorted((row.doc_id, row.item_id) for row in found) == [(i, i % 200) for i in range(400)]


def test_hamming_index_finds_all_within_the_radius():
    rng = np.random.default_rng(2)
    stored = rng.integers(0, 1 << 63, 200, dtype=np.uint64)
    asked = stored[:50].copy()
    for i in range(50):
        for bit in rng.choice(64, i % 20, replace=False):
            asked[i] ^= np.uint64(1) << np.uint64(bit)
    near = np.bitwise_count(asked[:, None] ^ stored[None, :]) <= 15
    own, other = HammingIndex(stored, 15).search(asked)
    assert set(zip(own.tolist(), other.tolist())) == set(map(tuple, np.argwhere(near).tolist()))


def test_levels_give_every_id_back():
    ids = np.random.default_rng(3).choice([0, 255, 256, 65535, 65536, 1 << 31], 3000).astype(np.uint32)
    levels = encode_levels(ids)
    assert (decode_levels(levels) == ids).all() and [token_at(levels, i) for i in range(3000)] == ids.tolist()
    assert len(decode_levels(encode_levels(ids[:0]))) == 0


def test_token_store_round_trip(spark, texts, scratch_dir):
    from tokenizers import Tokenizer
    name = tokenizer_path("word_bpe_49k.json")
    texts = texts + ["It's A.B. x,y... <|endoftext|> Café, NAÏVE. 12 3.4, ﬁ"]
    write_tokens(documents(spark, texts), f"{scratch_dir}/store", name, 2)
    expected, start, ids = [], 0, []
    for doc, text in enumerate(texts):
        own = Tokenizer.from_file(name).encode(text or "", add_special_tokens=False).ids + [2]
        expected.append((doc, start, len(own), zlib.crc32(np.array(own, "<u4").tobytes())))
        start, ids = start + len(own), ids + own
    assert sorted(map(tuple, stored_documents(spark, f"{scratch_dir}/store").collect())) == expected
    places = spark.createDataFrame([(i,) for i in (0, 7, start // 2, start - 1, start)], "place long")
    assert sorted(map(tuple, tokens_at(spark, f"{scratch_dir}/store", places).collect())) == [
        (i, ids[i]) for i in (0, 7, start // 2, start - 1)]


def test_ids_equal_the_tokenizers_own():
    encoder = TextEncoder(tokenizer_path("word_bpe_49k.json"))
    rng = random.Random(1)
    marks = "aAbSsTtRrEeLlDd' ''..,;-#()12é\u0301É\u0338=≠\u0958ßİK你好ก็\u2003\xa0\x85\x1c\t\n’$`~^\"\\"
    texts = ["".join(rng.choices(marks, k=rng.randrange(25))) for _ in range(5000)]
    texts += ["", "a<|endoftext|>B", "<|EndOfText|> it's", "Word " * 1000]
    assert [own.tolist() for own in encoder.encode(texts)] == [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def test_tokenizers_that_keep_spaces_encode_whole_texts():
    encoder = TextEncoder(tokenizer_path("byte_bpe_50k.json"))
    assert not encoder.by_word
    assert encoder.encode(["two  words", None])[0].tolist() == encoder.tokenizer.encode("two  words").ids


def test_flat_files_are_split_at_the_end_id(spark, scratch_dir):
    rng = np.random.default_rng(4)
    files = {"a": rng.integers(0, 6, 5000), "b": np.array([1, 2, 3]), "c": np.zeros(0), "d": np.array([5, 5, 1, 5])}
    expected = []
    for name, ids in files.items():
        ids.astype("<u4").tofile(f"{scratch_dir}/{name}")
        start = 0
        ends = [*np.flatnonzero(ids == 5)] + ([len(ids)] if len(ids) and ids[-1] != 5 else [])
        for document, end in enumerate(ends):
            expected.append((name, document, start, end - start, bool(end < len(ids))))
            start = end + 1
    found = token_counts(spark, scratch_dir, 5, block_bytes=64)
    assert sorted((row.file[-1], *row[1:]) for row in found.collect()) == expected


def test_languages_of_held_out_texts(spark):
    words = {"en": "the house and with water through", "de": "das haus und mit wasser durch", "fr": "la maison et avec eau dans"}
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices(words[lang].split(), k=12)), lang) for i, lang in enumerate(list(words) * 40)]
    learned = learn_languages(spark.createDataFrame(rows[:60] + [(None, "x", "en"), (99, None, "de")],
                                                    "doc_id long, text string, lang string"))
    asked = spark.createDataFrame(rows[60:] + [(200, None, None), (201, "12 !?", None)], "doc_id long, text string, score string")
    told = {row.doc_id: row for row in tell_languages(asked, learned).collect()}
    assert all(told[doc].lang_pred == lang and 0 <= told[doc].score <= 1 for doc, _, lang in rows[60:])
    assert told[200].lang_pred == told[201].lang_pred == "und"


def test_ngrams_do_not_depend_on_other_texts():
    texts = ["A.", "A.", "", "b", None, "two words", "12", "A."]
    together = [grams.tolist() for grams in letter_ngrams(texts)]
    assert together == [next(letter_ngrams([text])).tolist() for text in texts]
    assert [len(grams) > 0 for grams in together] == [True, True, False, True, False, True, False, True]


def test_main_text_of_a_page(spark):
    long = "This is the first part of the story that we want to keep, and it has many words."
    html = f"""<html><head><title>No</title><script>var a = "</p>";</script></head><body><header>My site</header>
    <nav><a href="/">Home</a></nav><div class="cookie-notice">{long}</div><main><h1>A headline</h1><p>{long} &amp;&nbsp;more
    <b>bold</b><p>Short one.</p><aside>{long}</aside><form>Name <input></form><p>{long}</p></main>
    <section id="comments"><p>{long}</p></section><footer>{long}</footer></body></html>"""
    assert main_text(html) == f"A headline\n{long} & more bold\nShort one.\n{long}"
    pages = spark.createDataFrame([(1, None, html), (1, None, html), (2, "u", None), (3, "u", "")],
                                  "page_id long, url string, html string")
    assert sorted(row.n_chars for row in extract_main_text(pages).collect())[:2] == [0, 0]


def test_articles_in_other_languages_and_with_links_stay_whole():
    english = "This page is also there for readers of English who want to know what the news is about."
    russian = "Городской совет вчера решил построить новый мост через реку, который откроют через два года весной."
    menu = "<ul>" + '<li><a href="x">One of the many pages that we have on this site</a></li>' * 9 + "</ul>"
    assert main_text(f"{menu}<p>{english}</p><p>{russian}</p><p>{russian}</p>") == "\n".join([english, russian, russian])
    cited = f'See <a href="x">{english}</a> for more.'
    page = f"<article><p>{russian}</p><p>{cited}</p><p>{english}</p>{menu}</article>"
    assert main_text(page) == "\n".join([russian, f"See {english} for more.", english])


def test_deeply_nested_pages_take_linear_time():
    text = "This is the main text of the page, and it is long enough for that to be clear to all."
    n = 20_000
    page = "".join(f'<div class="menu"><p>{text}</p>' for _ in range(n)) + "</div>" * n
    started = time.process_time()
    main_text(page)
    assert time.process_time() - started < 20


def test_a_null_id_changes_no_other(spark):
    ids = [2 ** 53 + 1, None]
    pages = spark.createDataFrame([(i, "u", "<p>text</p>") for i in ids], "page_id long, url string, html string").coalesce(1)
    assert {row.page_id for row in extract_main_text(pages).collect()} == set(ids)
    docs = spark.createDataFrame([(i, "some text", "en") for i in ids + [1, 2]], "doc_id long, text string, lang string").coalesce(1)
    assert {row.doc_id for row in tell_languages(docs, learn_languages(docs)).collect()} == {*ids, 1, 2}


def test_names_of_the_layout_do_not_hide_the_main_text():
    text = "This is the story that we want to keep, and it has many words in it for the reader."
    rest = f'<div class="sidebar">{text}</div><div id="comments"><article>{text * 9}</article></div>'
    for name in ("content with-sidebar", "no-sidebar", "sidebar", "left-sidebar"):
        for tag in ("article", "main", "section"):
            assert main_text(f'<div class="{name}"><{tag}><p>{text * 3}</p></{tag}></div>{rest}') == text * 3
    assert main_text(f'<div class="entry-header"><h1>A headline</h1></div><p>{text}</p>{rest}') == f"A headline\n{text}"
    parts = "".join(f'<div class="widget"><article>{text}</article></div>' for _ in range(3))
    assert main_text(parts + rest.replace("sidebar", "footer-links")) == "\n".join([text] * 3)


@pytest.mark.parametrize("text", [
    "Старый мост через реку закрыли весной, и жители деревни теперь ездят в город по новой дороге вдоль берега.",
    "Stary most przez rzekę zamknięto wiosną, więc mieszkańcy wsi jeżdżą teraz do miasta nową drogą wzdłuż brzegu.",
    "河上的旧桥在春天关闭了，村里的居民现在沿着河岸的新路开车进城，他们希望明年能有一座新桥。"])
def test_main_text_in_other_languages(text):
    links = "".join(f'<li><a href="/{i}">{text[:9]}</a></li>' for i in range(5))
    page = f"<body><ul>{links}</ul><div><p>{text}</p><p>{text}</p></div><div class='footer'>{text[:20]}</div></body>"
    assert main_text(page) == f"{text}\n{text}"


def test_targets_stop_at_three_times_the_size():
    assert source_targets({"a": 100, "b": 100, None: 100}) == pytest.approx({"a": 50, "b": 100, None: 150})
    assert source_targets({"a": 900, "b": 90, "c": 10}) == pytest.approx({"a": 700, "b": 270, "c": 30})
    assert source_targets({}) == {}


def test_mix_meets_its_targets(spark, texts):
    rows = mix_amounts(documents(spark, texts)).collect()
    assert len(rows) == len(texts) and all(row.taken <= 3 * row.size for row in rows)
    for target in {row.target for row in rows}:
        assert sum(row.taken for row in rows if row.target == target) == pytest.approx(target, abs=40)
    mixed = mixed_documents(documents(spark, texts))
    words = sum(len(re.findall(r"[^\x20\x09-\x0D]+", row.text)) for row in mixed.collect())
    assert words == sum(row.taken for row in rows)
    assert mix_amounts(documents(spark, texts).limit(0)).count() == 0


def test_documents_of_a_source_taken_in_part_stay_whole(spark):
    texts = [" ".join(f"w{doc}_{i}" for i in range(600)) for doc in range(240)]
    docs = spark.createDataFrame([(i, text, "abc"[i % 3]) for i, text in enumerate(texts)], "doc_id long, text string, source string")
    taken = [row for row in mixed_documents(docs).collect() if row.source == "a"]
    assert sum(len(row.text.split()) for row in taken) == pytest.approx(24_000, abs=40)
    assert sum(row.text == texts[row.doc_id] for row in taken) >= 32
    for blocks in (1, 255, 256, 257, 5000):
        order = run_order(np.arange(blocks), np.full(blocks, blocks), 3)
        assert sorted(order) == list(range(blocks)) and (np.diff(order) != 1).sum() <= blocks // 256


def test_repeated_and_missing_ids_are_mixed_like_others(spark):
    texts = [" ".join(f"w{i}_{k}" for k in range(60)) for i in range(6)]
    docs = spark.createDataFrame(list(zip([1, 1, 1, None, None, 2], texts)), "doc_id long, text string").selectExpr(
        "*", "'a' source")
    assert sorted(row.text for row in mixed_documents(docs).collect()) == texts
    once = one_per_group(docs).collect()
    assert sorted(row.doc_id or 0 for row in once) == [0, 0, 1, 2] and {row.text for row in once} <= set(texts)


def test_draws_and_permutations():
    totals = np.array([100, 7, 0, 900])
    counts = [shard_draws(totals, shard, 5, 1) for shard in range(5)]
    assert (sum(own for own, _ in counts) == totals).all() and (counts[3][1] == sum(own for own, _ in counts[:3])).all()
    for size in (20, 10 ** 6, 10 ** 10):
        totals = np.array([size, 0, size])
        drawn = np.array([shard_draws(totals, 0, 2, seed)[0] for seed in range(400)])
        assert (drawn.sum(axis=1) == size).all() and (drawn <= totals).all()
        assert drawn[:, 0].std() == pytest.approx((size / 8) ** 0.5, rel=0.15)
    for n in (1, 2, 3, 100, 1025):
        assert sorted(permuted(np.arange(n), np.full(n, n), 9)) == list(range(n))


@pytest.mark.parametrize("some", [slice(None), slice(0), slice(3)])
def test_shards_are_even_and_gapless(spark, texts, some):
    rows = shard_documents(documents(spark, texts[some])).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(texts[some])))
    sizes = Counter(row.shard for row in rows)
    assert len(rows) < 8 or max(sizes.values()) - min(sizes[shard] for shard in range(8)) <= 1
    for shard, size in sizes.items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(range(size))
    for row in rows:
        text = (texts[some][row.doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (len(text) + 1, zlib.crc32(text))


def test_captures_meet_the_entries_of_their_time(spark):
    entries = spark.createDataFrame(
        [("Bad.example", "block", "spam", "2024-01-01"), ("bad.example", "allow", "cleared", "2024-03-01"),
         ("bad.example/ok", "allow", "fine", "2024-01-15"), ("x.test", "block", "a", "2024-01-01"),
         ("x.test", "allow", "b", "2024-01-01"), (None, "block", "c", "2024-01-01")],
        "pattern string, verdict string, category string, listed_at string").selectExpr(
        "pattern", "verdict", "category", "cast(listed_at as timestamp) listed_at")
    asked = [("https://www.bad.example/a?b=1", "2023-12-31", False), ("https://www.bad.example/a", "2024-01-01", True),
             ("http://sub.bad.example:80/", "2024-02-01", True), ("http://bad.example/ok/page", "2024-02-01", False),
             ("http://bad.example/okay", "2024-02-01", True), ("http://bad.example/a", "2024-03-01", False),
             ("http://notbad.example/", "2024-02-01", False), ("x.test", "2024-05-01", True), (None, "2024-02-01", False),
             ("http://x.test", None, False)]
    captures = spark.createDataFrame([(i, url, day, "") for i, (url, day, _) in enumerate(asked)] * 2,
                                     "page_id long, url string, day string, pattern string").selectExpr(
        "page_id", "url", "cast(day as timestamp) fetched_at", "pattern")
    judged = {row.page_id: row.blocked for row in judge_captures(captures, entries).collect()}
    assert judged == {i: blocked for i, (_, _, blocked) in enumerate(asked)}


def test_equal_texts_share_a_shard(spark):
    groups = [f"text number {i}" for i in range(60)]
    docs = documents(spark, groups * 4 + [f"single {i}" for i in range(160)])
    shards = {}
    for row in shard_documents(docs).join(docs.select("doc_id", "text"), "doc_id").collect():
        shards.setdefault(row.text, set()).add(row.shard)
    assert len(shards) == 220 and sum(len(shards[text]) == 1 for text in groups) >= 53  # quotas may split one for each border
