"""Corpus operators against plain recomputations on small texts made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from razao.llm import (decontamination, langid, mixing, near_duplicates, ngram_model, quality,
                       suffix_dedup, token_lengths, toxicity, wrappers)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, row string"


def sentence(rng: random.Random, words: int, stems: str = "abcdefghij") -> str:
    return " ".join("".join(rng.choice(stems) for _ in range(rng.randint(2, 7))) for _ in range(words))


def odd_texts() -> list[str | None]:
    """Null, blank, short, repeated, very long and non-Latin texts, and shared passages."""
    rng = random.Random(5)
    shared = sentence(rng, 60)
    base = sentence(rng, 80).split()
    near = base[:40] + ["changed"] + base[41:]
    long_text = sentence(rng, 6000)
    return [None, "", " \t\n", "one two", "One TWO", "aaaa " * 120, shared, f"x {shared} y", f"{shared} z",
            " ".join(base), " ".join(near), " ".join(base), long_text, long_text + " tail", "é日本 ñ " * 40,
            "line a\nline a\n\nline b\nline a", "#$% && | <x>", "a" * 450]


def make_docs(spark, texts, sources=None):
    rows = [(i, text, "en", (sources or ["s1", "s2", None])[i % 3], 0, "clash", "clash")
            for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    return make_docs(spark, odd_texts()).cache()


def words_of(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def test_mix_meets_its_targets(docs):
    rows = mixing.mix_sources(docs).collect()
    assert rows == mixing.mix_sources(docs).collect() and len(rows) == docs.count()
    sources = dict(docs.select("doc_id", "source").collect())
    size, taken, target = collections.Counter(), collections.Counter(), {}
    for row in rows:
        source = sources[row.doc_id]
        size[source] += row["size"]
        taken[source] += row.taken
        target[source] = row.target
        assert 0 <= row.taken <= 3 * row["size"]
    goal, full = {}, {}
    weights = {"s1": 1, "s2": 2, None: 3}
    while True:   # fill by weight, set aside what is full, share the rest again
        left = sum(size.values()) - sum(full.values())
        goal = {s: left * w / sum(weights[o] for o in weights if o not in full)
                for s, w in weights.items() if s not in full}
        over = {s for s, words in goal.items() if words > 3 * size[s]}
        if not over:
            break
        full |= {s: 3 * size[s] for s in over}
    for source, expected in (goal | full).items():
        assert target[source] == pytest.approx(expected)
        assert taken[source] == pytest.approx(expected, rel=0.02, abs=5)


def test_sources_smaller_than_a_block_meet_their_targets(spark):
    rng = random.Random(8)
    sources = ["large"] * 400 + ["medium"] * 60 + ["small"] * 12 + ["tiny"]
    docs = spark.createDataFrame([(i, sentence(rng, rng.randint(5, 40)), source)
                                  for i, source in enumerate(sources)], "doc_id bigint, text string, source string")
    for blocks in (5, 40, 100_000):   # a block is longer than the small sources, or one word
        rows = mixing.mix_sources(docs, blocks=blocks).collect()
        taken, target = collections.Counter(), {}
        for row in rows:
            assert 0 <= row.taken <= 3 * row["size"]
            taken[sources[row.doc_id]] += row.taken
            target[sources[row.doc_id]] = row.target
        assert len(rows) == len(sources) and target["tiny"] > 0
        assert all(abs(taken[source] - target[source]) <= 0.5 for source in target)


def test_quality_measures_match_a_recount(docs):
    texts = dict(docs.select("doc_id", "text").collect())
    for row in quality.quality_report(docs).collect():
        text = texts[row.doc_id] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        count = collections.Counter(windows)
        covered = {j for i, w in enumerate(windows) if count[w] > 1 for j in range(i, i + 8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(covered))
        assert row.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (row.kept and row.base_failed)


def test_repeated_passages_match_all_windows(docs):
    texts = {i: (t or "").encode() for i, t in docs.select("doc_id", "text").collect()}
    count = collections.Counter(b[s:s + 200] for b in texts.values() for s in range(len(b) - 199))
    for row in suffix_dedup.repeat_report(docs).collect():
        data = texts[row.doc_id]
        gone = {j for s in range(len(data) - 199) if count[data[s:s + 200]] > 1 for j in range(s, s + 200)}
        kept = bytes(byte for j, byte in enumerate(data) if j not in gone)
        runs = sum(j - 1 not in gone for j in gone)
        assert tuple(row)[1:] == (len(data), len(gone), runs, hashlib.sha256(kept).hexdigest())
    cleaned = suffix_dedup.remove_repeats(docs)
    assert cleaned.columns == docs.columns and cleaned.count() == docs.count()


def chains_and_shared_passages() -> list[str]:
    """Texts that change step by step, so that the ends differ, and unlike texts around one passage."""
    rng = random.Random(8)
    passage, texts = sentence(rng, 70), []
    for _ in range(4):
        words = sentence(rng, 120).split()
        for _ in range(9):
            texts.append(" ".join(words))
            at = rng.randrange(110)
            words[at:at + 5] = sentence(rng, 5).split()
    texts += [f"{sentence(rng, 20)} {passage} {sentence(rng, 20)}" for _ in range(40)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("block", [3, 1000])
def test_only_documents_that_share_a_key_are_compared(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", block)
    test_near_duplicates_match_all_pairs(make_docs(spark, chains_and_shared_passages()))


def test_near_duplicates_match_all_pairs(docs):
    sets = {}
    for i, text in docs.select("doc_id", "text").collect():
        words = words_of(text)
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    lowest = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    lowest[a] = min(lowest[a], lowest[b])
    rows = near_duplicates.near_duplicates(docs).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in rows} == {
        (i, len(s), lowest[i], lowest[i] == i) for i, s in sets.items()}
    assert near_duplicates.drop_near_duplicates(docs).count() == sum(lowest[i] == i for i in lowest)


def test_repeated_rows_keep_one_whole_text(spark):
    rng = random.Random(12)
    twice, unnamed, other, near = (sentence(rng, 90) for _ in range(4))
    rows = [(1, twice), (1, twice), (None, unnamed), (None, unnamed), (None, unnamed), (2, other), (None, other),
            (3, near), (3, near + " tail"), (4, "first text"), (4, "second one"), (5, None), (5, None), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = suffix_dedup.remove_repeats(near_duplicates.drop_near_duplicates(docs)).collect()
    found = collections.Counter((row.doc_id, row.text) for row in kept)
    ends = [text for text in (near, near + " tail") if found.pop((3, text), 0) == 1]
    assert len(ends) == 1   # either of two near-duplicates with one doc_id
    assert found == collections.Counter([(1, twice), (None, unnamed), (2, other), (4, "first text"),
                                         (4, "second one"), (5, None), (6, None)])


def test_changed_details_do_not_hide_a_question(spark):
    question = "A train leaves at 9 hours and returns at 9 hours, how far is the town that it visits on the way?"
    items = spark.createDataFrame([(7, question), (8, None), (9, "too short")], "item_id bigint, text string")
    texts = [f"intro words here. {question} bye", question.replace("9", "14"),
             question.replace("9", "14", 1), "nothing of the kind stands in this text about other matters", None]
    found = decontamination.find_leaks(make_docs(spark, texts), items).collect()
    shares = {row.doc_id: (row.item_id, row.verbatim) for row in found}
    assert shares[0] == (7, True) and shares[1] == (7, False)
    assert set(shares) == {0, 1}   # one value that stands for two is another question
    assert decontamination.drop_leaks(make_docs(spark, texts), items).count() == 3


def test_changed_names_at_the_start_of_sentences_do_not_hide_a_question(spark):
    question = "Tom has 5 apples. Tom buys 3 more. Tom eats 2 of them. How many does Tom have?"
    items = spark.createDataFrame([(7, question)], "item_id bigint, text string")
    texts = [question, question.replace("Tom", "Ann"), question.lower().replace("tom", "Tom")]
    found = {row.doc_id: (row.share, row.verbatim)
             for row in decontamination.find_leaks(make_docs(spark, texts), items).collect()}
    assert found[0] == (1, True) and found[1] == (1, False) and 2 in found


def test_short_questions_are_found_word_for_word(spark):
    asked = ["What is the capital of France?", "Is 12 + 30 = 42 or 43 or 44 or 45?", "Why not?", "", None]
    items = spark.createDataFrame(list(enumerate(asked)), "item_id bigint, text string")
    texts = [f"Question: {asked[0]} Paris", "what is THE capital, of france", "What is the capital of", "of France?",
             f"so {asked[1]}", asked[1].replace("43", "47"), "Why not?", None, ""]
    found = {tuple(row) for row in decontamination.find_leaks(make_docs(spark, texts), items).collect()}
    assert found == {(0, 0, 1.0, True), (1, 0, 1.0, True), (4, 1, 1.0, True)}


def test_page_text_leaves_out_the_surroundings(spark):
    def page(title: str, *paragraphs: str) -> str:
        body = "".join(f"<p>{p}" for p in paragraphs)
        return (f"<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><a>menu {title}</a></nav>"
                f"<div class='ad'>buy</div><article><h1>{title}</h1>{body}</article>"
                f"<div class=comments><p>first!</div><footer>end</footer></body></html>")
    rows = [(1, "http://a.example/1", page("One &amp; all", "a  b\n<b>c</b>", "d")),
            (2, "http://a.example/2", page("Two", "e")), (3, None, None), (4, "http://b.example/", "")]
    texts = {r.page_id: (r.text, r.n_chars) for r in wrappers.extract_main_text(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert texts == {1: ("One & all\na b c\nd", 17), 2: ("Two\ne", 5), 3: ("", 0), 4: ("", 0)}


def test_hosts_with_two_templates_keep_all_texts(spark):
    rows = [(1, "http://a.example/1", "<body><nav>menu</nav><article><p>framed</p></article><p>around</p></body>"),
            (2, "http://a.example/2", "<body><nav>menu</nav><div><p>not framed</p></div></body>")]
    texts = dict(wrappers.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
                 .select("page_id", "text").collect())
    assert texts == {1: "framed", 2: "not framed"}


def test_classes_of_enclosing_elements_do_not_hide_the_text():
    article = "<article><h1>Title</h1><p>one two three</p></article>"
    side = "<nav>menu</nav><div class='sidebar'><p>links</p></div>"
    for page in (f"<body class='has-sidebar'>{side}{article}</body>",
                 f"<body><form id=page>{side}{article}</form></body>",
                 f"<body><div class='no-sidebar'>{article}</div>{side}</body>",
                 f"<body class='no-sidebar'>{side}<div><h1>Title</h1><p>one two three</p></div></body>"):
        assert wrappers.main_text(page, set()) == "Title\none two three"


def test_wrapper_of_a_host_tells_its_sidebars(spark):
    page = "<body><div class=text><p>%s</p></div><div class=sidebar><p>%s</p></div></body>"
    texts = [("long story " * 30, "links"), ("another story " * 30, "links"), ("short", "many links " * 30)]
    rows = [(number, "http://a.test/", page % text) for number, text in enumerate(texts)]
    found = wrappers.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    assert {row.page_id: row.text for row in found.collect()} == {
        number: text.strip() for number, (text, _) in enumerate(texts)}


def test_wrapper_folds_repeats_and_marks_optional_parts():
    wrapper = wrappers.infer_wrapper(["<ul><li>a</li><li>b</li></ul><i>x</i>", "<ul><li>c</li><li>d</li></ul>"])
    assert wrappers.Group(("<li>", "ul/li", "</li>"), "+") in wrapper
    assert wrappers.Group(("<i>", "i", "</i>"), "?") in wrapper


def test_base_score_and_counts_match_a_recount(docs):
    texts = dict(docs.select("doc_id", "text").collect())
    tokens = {i: [*words_of(text), None] for i, text in texts.items()}
    count = collections.Counter(t for i, own in tokens.items() if i % 4 for t in own)
    total, types = sum(count.values()), len(count)
    for row in ngram_model.score_texts(docs, F.col("doc_id") % 4 != 0, block_bytes=5000).collect():
        own = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(count[t] > 0 for t in own), total)
        assert row.base_score == pytest.approx(sum(math.log10((count[t] + 1) / (total + types + 1)) for t in own))
        assert row.score <= 0


def test_pairs_of_words_raise_held_out_scores(spark):
    rng = random.Random(1)
    follows = {w: rng.sample(range(60), 3) for w in range(60)}
    texts = []
    for _ in range(200):
        word, text = rng.randrange(60), []
        for _ in range(50):
            word = rng.choice(follows[word])
            text.append(f"w{word}")
        texts.append(" ".join(text))
    rows = ngram_model.score_texts(make_docs(spark, texts), F.col("doc_id") % 5 != 0).where("doc_id % 5 = 0").collect()
    assert sum(r.score for r in rows) > 0.6 * sum(r.base_score for r in rows)


def test_sentences_explain_document_labels():
    rng = random.Random(2)
    texts, labels = [], []
    for k in range(600):   # "grumblefoo" stands for an insult made up for the test
        sentences = [sentence(rng, 8, "abc") for _ in range(6)]
        if k % 3 == 0:
            sentences[k % 6] += " grumblefoo"
        texts.append(". ".join(sentences) + ".")
        labels.append(int(k % 3 == 0))
    model = toxicity.fit(pa.array(texts[:450]), labels[:450])
    for text, label in zip(texts[450:], labels[450:]):
        for _, _, data, offsets in toxicity.pieces(pa.array([text])):
            bags = toxicity.sentence_bags(data, offsets)
            logits = model.sentence_logits(bags)
            assert (model.harmless_log(bags, logits)[0] < math.log(0.5)) == bool(label)
            if label:
                a, b = bags.spans[logits.argmax()]
                assert "grumblefoo" in text[a:b]


def test_languages_are_told_apart_by_their_letters(spark):
    rng = random.Random(3)
    kinds = {"aa": "abcdeft", "bb": "abcxyzk"}
    texts = [(k, sentence(rng, 60, kinds["aa" if k % 2 else "bb"]), "aa" if k % 2 else "bb") for k in range(200)]
    network = langid.fit([t for _, t, _ in texts[:150]], [lang for _, _, lang in texts[:150]], steps=300)
    rows = [*texts[150:], (900, None, None), (901, "12 %", "aa")]
    found = {r.doc_id: r for r in langid.identify_languages(
        spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), network).collect()}
    assert all(found[i].lang_pred == lang and 0 <= found[i].score <= 1 for i, _, lang in texts[150:])
    assert found[900].lang_pred == found[901].lang_pred == "und"


def test_context_limits_match_truncated_sums(docs):
    ranks = {bytes([b]): b for b in range(256)}   # every byte is a token
    limits = token_lengths.context_limits(token_lengths.length_histogram(docs, ranks)).collect()
    lengths = [len((text or "").encode()) for text, in docs.select("text").collect()]
    assert {r.n_tokens for r in limits} == set(lengths)
    for row in limits:
        assert row.tokens_kept == sum(min(n, row.n_tokens) for n in lengths)
        assert row.docs_longer == sum(n > row.n_tokens for n in lengths)
        assert row.tokens_total == sum(lengths)


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    items = spark.createDataFrame([], "item_id bigint, text string")
    for result in (mixing.mix_sources(none), quality.quality_report(none), suffix_dedup.repeat_report(none),
                   near_duplicates.near_duplicates(none), decontamination.find_leaks(none, items),
                   ngram_model.score_texts(none, F.lit(True)), langid.identify_languages(none, langid.train(none)),
                   toxicity.score_documents(none, toxicity.train(none, labels)),
                   wrappers.extract_main_text(spark.createDataFrame([], "page_id bigint, url string, html string"))):
        assert result.count() == 0


def test_very_long_white_space_is_encoded_exactly():
    encoding = tiktoken.Encoding("bytes", pat_str=token_lengths.SPLIT_PATTERN, special_tokens={},
                                 mergeable_ranks={bytes([b]): b for b in range(256)} | {b"  ": 256, b" a": 257})
    rng = random.Random(3)
    for _ in range(500):
        text = "".join(rng.choice(["  ", "\n", " ", "a", "b1", "'s", "　", "\x1c"]) for _ in range(12))
        assert token_lengths.encoded_length(encoding, text, 2) == len(encoding.encode_ordinary(text))
    assert token_lengths.encoded_length(encoding, "a" + " " * 2_000_001 + "a") == 1_000_002
